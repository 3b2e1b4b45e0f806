"""Jobs over the stored alarm document collection (``alarm_docs``).

Read jobs search and reshape documents; change jobs return the collection
after a bulk change.  Jobs that must persist their result take an optional
``target`` folder and write the new collection there as a new table
version, never over the table they read.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from herdlake.operators import changes as C
from herdlake.operators import documents as D
from herdlake.operators.nested import choose_fields
from herdlake.session import fresh_dir
from herdlake.sources.tables import read_table
from herdlake.sources.versions import compare_versions, write_comparable, write_next_version, write_version

LOG = logging.getLogger(__name__)

# Defaults of the expiry purge: a week without posting, as of the end of May 2024 (UTC).
PURGE_AS_OF = "2024-05-31T00:00:00Z"
PURGE_MAX_AGE_S = 604800
# Defaults of the history retention: thirty days before the same instant.
RETENTION_AS_OF = "2024-05-31T00:00:00Z"
RETENTION_DAYS = 30
# What the registry does not need of an unposted document.
UNPOSTED_LEAVE_OUT = ("posted", "metadata.id", "metadata.imageId", "events.exitcode")
# History cap used by the capped-push jobs.
HISTORY_CAP = 5


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alarm_docs")


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alarm_events")


_ELEM = "{'event': additionalData.event, 'exitcode': additionalData.exitCode, 'severity': severity, 'eventTimestamp': eventTimestamp}"


def alarm_doc_find(spark: SparkSession, root: str, kind: str = "oom") -> DataFrame:
    """Documents whose history holds an element of event kind ``kind``."""
    return D.find_with_event(_docs(spark, root), kind)


ALARM_DOC_FIND_SQL = "SELECT * FROM alarm_docs WHERE len(list_filter(events, lambda e: e.event = 'oom')) > 0"


def alarm_doc_match_examples(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose (container, image) equals any pair seen in the alarm events."""
    examples = _events(spark, root).where(F.col("additionalData").isNotNull()).select(
        F.col("additionalData.container").alias("container"), F.col("additionalData.image").alias("image"))
    return D.match_examples(_docs(spark, root), examples,
                            {"metadata.container": "container", "metadata.image": "image"})


ALARM_DOC_MATCH_EXAMPLES_SQL = """SELECT d._id, count(*)::BIGINT AS n_examples FROM alarm_docs d
JOIN (SELECT DISTINCT additionalData.container AS c, additionalData.image AS i FROM alarm_events
      WHERE additionalData IS NOT NULL) x
  ON d.metadata.container IS NOT DISTINCT FROM x.c AND d.metadata.image IS NOT DISTINCT FROM x.i
GROUP BY d._id"""


def alarm_doc_match_any_fields(spark: SparkSession, root: str) -> DataFrame:
    """How many examples each document matches, where every failure names other fields and one example names none."""
    events = _events(spark, root).where("additionalData IS NOT NULL AND additionalData.event IN ('die', 'oom', 'kill')")
    fails = events.select("additionalData.*").unionByName(spark.createDataFrame([("any",)], "event STRING"), allowMissingColumns=True)
    names = {"_id": ("id", ["die"]), "metadata.container": ("container", ["oom"]), "metadata.image": ("image", ["oom", "kill"]), "metadata.exitCode": ("exitCode", ["kill"])}
    return D.match_any_fields(_docs(spark, root), fails, {path: C.to_set(F.col(field), F.col("event").isin(*kinds)) for path, (field, kinds) in names.items()})


ALARM_DOC_MATCH_ANY_FIELDS_SQL = """WITH a AS (SELECT additionalData AS a FROM alarm_events WHERE additionalData IS NOT NULL),
  d AS (SELECT _id, metadata.container AS c, metadata.image AS i, metadata.exitCode AS x FROM alarm_docs),
  m AS (SELECT d._id FROM d JOIN (SELECT DISTINCT a.id AS id FROM a WHERE a.event = 'die') e ON d._id IS NOT DISTINCT FROM e.id
    UNION ALL SELECT d._id FROM d JOIN (SELECT DISTINCT a.container AS c, a.image AS i FROM a WHERE a.event = 'oom') e
      ON d.c IS NOT DISTINCT FROM e.c AND d.i IS NOT DISTINCT FROM e.i
    UNION ALL SELECT d._id FROM d JOIN (SELECT DISTINCT a.image AS i, a.exitCode AS x FROM a WHERE a.event = 'kill') e
      ON d.i IS NOT DISTINCT FROM e.i AND d.x IS NOT DISTINCT FROM e.x
    UNION ALL SELECT _id FROM d)
SELECT _id, count(*)::BIGINT AS n_examples FROM m GROUP BY _id"""


def alarm_doc_project(spark: SparkSession, root: str) -> DataFrame:
    """Posted documents as id, container name, image and capture time."""
    return D.project_posted(_docs(spark, root))


ALARM_DOC_PROJECT_SQL = """SELECT _id, CASE WHEN metadata IS NULL THEN NULL
  ELSE {'container': metadata.container, 'image': metadata.image} END AS metadata, captured_at
FROM alarm_docs WHERE posted"""


def alarm_history_slice(spark: SparkSession, root: str) -> DataFrame:
    """First 3, last 5, and skip-2-take-4 elements of every history."""
    return D.history_slices(_docs(spark, root))


ALARM_HISTORY_SLICE_SQL = """SELECT _id, events[1:3] AS head, events[greatest(len(events) - 4, 1):] AS tail,
  events[3:6] AS "window" FROM alarm_docs"""


def alarm_history_explode(spark: SparkSession, root: str) -> DataFrame:
    """One row per history element with its position."""
    return D.explode_history(_docs(spark, root))


ALARM_HISTORY_EXPLODE_SQL = """SELECT _id, (pos - 1)::INT AS pos, e.event, e.exitcode, e.severity, e.eventTimestamp
FROM (SELECT _id, unnest(events) AS e, generate_subscripts(events, 1) AS pos FROM alarm_docs)"""


def alarm_history_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Histories without repeated elements, first occurrences kept in order."""
    return D.dedup_history(_docs(spark, root))


def alarm_history_age_retention(spark: SparkSession, root: str) -> DataFrame:
    """Histories without elements older than thirty days before the end of May 2024."""
    return D.retain_recent(_docs(spark, root), RETENTION_AS_OF, RETENTION_DAYS)


def alarm_docs_encode_json(spark: SparkSession, root: str) -> DataFrame:
    """Every document, nested history included, as one JSON text."""
    return D.encode_documents(_docs(spark, root))


def alarm_doc_insert_absent(spark: SparkSession, root: str) -> DataFrame:
    """The collection plus a new document for every container not yet stored; how many were refused goes to the log."""
    collection, candidates = C.insert_absent(_docs(spark, root), _events(spark, root))
    LOG.info("insert of absent documents: %s", C.insert_report(candidates))
    return collection


ALARM_DOC_INSERT_ABSENT_SQL = f"""SELECT * FROM alarm_docs UNION ALL
SELECT id AS _id, arg_min(additionalData, seq) AS metadata, [arg_min({_ELEM}, seq)] AS events,
  NULL::BOOLEAN AS posted, NULL::TIMESTAMPTZ AS captured_at
FROM (SELECT *, additionalData.id AS id FROM alarm_events)
WHERE additionalData IS NOT NULL AND id IS NOT NULL AND id NOT IN (SELECT _id FROM alarm_docs)
GROUP BY id"""


def alarm_history_push(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Each alarm appended to the first document whose container name matches, written as the next table version under ``target``.

    How many documents were modified and how many alarms matched none goes to the log.
    """
    report = Observation()
    pushed = write_next_version(C.push_alarms(_docs(spark, root), _events(spark, root), report), target or fresh_dir(spark, "alarm_docs_pushed"))
    LOG.info("alarm history push: %s", report.get)
    return pushed.select("_id", "events")


ALARM_HISTORY_PUSH_SQL = f"""WITH ch AS (SELECT additionalData.container AS c, list({_ELEM} ORDER BY seq) AS new
    FROM (SELECT DISTINCT ON (seq) * FROM alarm_events) WHERE additionalData.container IS NOT NULL GROUP BY 1),
  tgt AS (SELECT metadata.container AS c, min(_id) AS _id FROM alarm_docs WHERE metadata.container IS NOT NULL GROUP BY 1)
SELECT d._id, CASE WHEN p.new IS NULL THEN d.events ELSE list_concat(coalesce(d.events, []), p.new) END AS events
FROM alarm_docs d LEFT JOIN (SELECT tgt._id, ch.new FROM ch JOIN tgt USING (c)) p USING (_id)"""


def alarm_metadata_set(spark: SparkSession, root: str) -> DataFrame:
    """Metadata image fields set from each container's latest alarm, with a changed flag."""
    return C.set_image(_docs(spark, root), _events(spark, root))


def alarm_doc_set_fields(spark: SparkSession, root: str, report: Observation | None = None) -> DataFrame:
    """Documents with the fields that their alarms set: image, exit code, posting and last health check.

    ``report`` observes how many documents were modified and how many ids matched none.
    """
    changed = C.set_from_alarms(_docs(spark, root), _events(spark, root), report)
    return changed.select("_id", "metadata", "posted", "last_check", "modified")


ALARM_DOC_SET_FIELDS_SQL = """WITH ch AS (SELECT additionalData.id AS _id, additionalData.event AS kind, seq, additionalData AS a, eventTimestamp AS ts
    FROM alarm_events WHERE additionalData.id IS NOT NULL),
  l AS (SELECT _id, arg_max({'image': a.image, 'imageId': a.imageId}, seq) FILTER (kind = 'start') AS started,
      arg_max({'code': a.exitCode}, seq) FILTER (kind IN ('die', 'oom')) AS failed,
      arg_max({'ts': ts}, seq) FILTER (kind = 'health_status') AS checked FROM ch GROUP BY 1),
  n AS (SELECT d._id, d.metadata AS m, d.posted AS was, started IS NULL AND failed IS NULL AS kept,
      CASE WHEN started IS NULL THEN d.metadata.image ELSE started.image END AS image,
      CASE WHEN started IS NULL THEN d.metadata.imageId ELSE started.imageId END AS imageId,
      CASE WHEN failed IS NULL THEN d.metadata.exitCode ELSE failed.code END AS code,
      CASE WHEN failed IS NULL THEN d.posted ELSE false END AS posted, checked.ts AS last_check
    FROM alarm_docs d LEFT JOIN l USING (_id))
SELECT _id, CASE WHEN m IS NOT NULL OR NOT kept THEN {'event': m.event, 'container': m.container, 'image': image,
    'exitCode': code, 'id': m.id, 'imageId': imageId} END AS metadata, posted, last_check,
  posted IS DISTINCT FROM was OR last_check IS NOT NULL OR image IS DISTINCT FROM m.image
    OR imageId IS DISTINCT FROM m.imageId OR code IS DISTINCT FROM m.exitCode AS modified FROM n"""


def alarm_history_capped(spark: SparkSession, root: str, cap: int = HISTORY_CAP) -> DataFrame:
    """Touched histories sorted by time descending and cut to ``cap`` elements."""
    return C.push_capped(_docs(spark, root), _events(spark, root), C.TIME_DESC, cap)


def alarm_history_capped_multi(spark: SparkSession, root: str, cap: int = HISTORY_CAP) -> DataFrame:
    """Touched histories sorted by severity, then time descending, cut to ``cap`` elements."""
    return C.push_capped(_docs(spark, root), _events(spark, root), C.SEVERITY_THEN_TIME, cap)


_CAPPED_SQL = """WITH ch AS (SELECT additionalData.id AS _id, {elem} AS e
    FROM (SELECT DISTINCT ON (seq) * FROM alarm_events) WHERE additionalData.id IS NOT NULL),
  allx AS (SELECT d._id, unnest(d.events) AS e FROM alarm_docs d WHERE d._id IN (SELECT _id FROM ch)
           UNION ALL SELECT * FROM ch WHERE _id IN (SELECT _id FROM alarm_docs)),
  capped AS (SELECT _id, list(e ORDER BY {order}) AS events FROM (
     SELECT *, row_number() OVER (PARTITION BY _id ORDER BY {order}) AS r FROM allx) WHERE r <= 5 GROUP BY _id)
SELECT d._id, CASE WHEN d._id IN (SELECT _id FROM ch) THEN coalesce(c.events, []) ELSE d.events END AS events
FROM alarm_docs d LEFT JOIN capped c USING (_id)"""
ALARM_HISTORY_CAPPED_SQL = _CAPPED_SQL.format(
    elem=_ELEM, order="e.eventTimestamp DESC NULLS LAST, e.event DESC NULLS LAST, e.exitcode DESC NULLS LAST, "
                      "e.severity DESC NULLS LAST")
ALARM_HISTORY_CAPPED_MULTI_SQL = _CAPPED_SQL.format(
    elem=_ELEM, order="e.severity ASC NULLS FIRST, e.eventTimestamp DESC NULLS LAST, e.event ASC NULLS FIRST, "
                      "e.exitcode ASC NULLS FIRST")


def alarm_history_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The collection with all alarm events folded in, written as the next table version under ``target``.

    How many documents were inserted, modified and left alone goes to the log.
    """
    docs = _docs(spark, root)
    merged = write_next_version(C.upsert_history(docs, _events(spark, root)), target or fresh_dir(spark, "alarm_docs_upserted"))
    LOG.info("alarm history upsert: %s", C.change_summary(docs, merged).first().asDict())
    return merged


ALARM_HISTORY_UPSERT_SQL = f"""WITH f AS (SELECT additionalData.id AS _id, arg_min(additionalData, seq) AS meta,
      list({_ELEM} ORDER BY seq) AS new
    FROM (SELECT DISTINCT ON (seq) * FROM alarm_events)
    WHERE additionalData IS NOT NULL AND additionalData.id IS NOT NULL GROUP BY 1)
SELECT coalesce(d._id, f._id) AS _id, CASE WHEN d._id IS NOT NULL THEN d.metadata ELSE f.meta END AS metadata,
  CASE WHEN f.new IS NULL THEN d.events ELSE list_concat(coalesce(d.events, []), f.new) END AS events,
  d.posted, d.captured_at
FROM alarm_docs d FULL OUTER JOIN f ON d._id = f._id"""


def alarm_purge_expired(spark: SparkSession, root: str, as_of: str = PURGE_AS_OF,
                        max_age_s: int = PURGE_MAX_AGE_S, target: str | None = None) -> DataFrame:
    """Documents left after deleting those unposted for longer than ``max_age_s``.

    They are written as the next table version under ``target``, the ids of
    the deleted ones as the next version under ``<target>/deleted``.
    """
    target = target or fresh_dir(spark, "alarm_docs_purged")
    kept, deleted = C.purge_expired(_docs(spark, root), as_of, max_age_s)
    LOG.info("expiry purge: %s", C.delete_report(write_next_version(deleted, f"{target}/deleted")))
    return write_next_version(kept, target)


ALARM_PURGE_EXPIRED_SQL = """SELECT * FROM alarm_docs
WHERE (posted = false AND captured_at < TIMESTAMPTZ '2024-05-31 00:00:00+00' - INTERVAL 604800 SECONDS) IS NOT TRUE"""


def alarm_doc_delete_first(spark: SparkSession, root: str) -> DataFrame:
    """The collection without the smallest-id document whose metadata event is 'die'; whether there was one goes to the log."""
    docs = _docs(spark, root)
    kept = C.delete_first(docs, F.col("metadata.event") == F.lit("die"))
    LOG.info("delete first: %s", C.delete_first_report(docs, kept))
    return kept


ALARM_DOC_DELETE_FIRST_SQL = """SELECT * FROM alarm_docs WHERE _id IS DISTINCT FROM
  (SELECT min(_id) FROM alarm_docs WHERE metadata.event = 'die')"""


def alarm_doc_delete_where(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The collection without documents whose metadata exit code is known and not '0'.

    The ids of the deleted ones are written as the next version under ``<target>/deleted``.
    """
    kept, deleted = C.delete_where(_docs(spark, root), F.col("metadata.exitCode") != F.lit("0"))
    listed = write_next_version(deleted, f"{target or fresh_dir(spark, 'alarm_docs_deleted')}/deleted")
    LOG.info("delete by exit code: %s", C.delete_report(listed))
    return kept


ALARM_DOC_DELETE_WHERE_SQL = "SELECT * FROM alarm_docs WHERE (metadata.exitCode <> '0') IS NOT TRUE"


def alarm_doc_delete_all(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Empty the collection (an empty version with the same schema) and count what was removed."""
    docs = _docs(spark, root)
    write_version(docs.limit(0), target or fresh_dir(spark, "alarm_docs_emptied"), 1)
    return docs.agg(F.count(F.lit(1)).alias("deleted")).select("deleted", F.lit(0).cast("bigint").alias("remaining"))


ALARM_DOC_DELETE_ALL_SQL = "SELECT count(*)::BIGINT AS deleted, 0::BIGINT AS remaining FROM alarm_docs"


def alarm_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Inserted, modified, deleted and unchanged counts after the upsert and the expiry purge."""
    return C.upsert_purge_summary(_docs(spark, root), _events(spark, root), PURGE_AS_OF, PURGE_MAX_AGE_S)


def alarm_docs_version_diff(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """What the alarm upsert and the expiry purge change in the collection, so that a copy elsewhere can follow.

    Both versions are stored under ``target``; ``versions.compare_versions`` takes any two stored there.
    """
    target, docs = target or fresh_dir(spark, "alarm_docs_compared"), _docs(spark, root)
    after, _ = C.purge_expired(C.upsert_history(docs, _events(spark, root)), PURGE_AS_OF, PURGE_MAX_AGE_S)
    for version, rows in ((1, docs), (2, after)):
        write_comparable(rows.select(*C.DOC_COLUMNS), target, version, "_id")
    return compare_versions(spark, target, 1, 2, "_id")


ALARM_DOCS_VERSION_DIFF_SQL = f"""WITH u AS ({ALARM_HISTORY_UPSERT_SQL}),
  n AS (SELECT * FROM u WHERE (posted = false AND captured_at < TIMESTAMPTZ '2024-05-31 00:00:00+00' - INTERVAL 604800 SECONDS) IS NOT TRUE)
SELECT coalesce(d._id, n._id) AS _id, CASE WHEN d._id IS NULL THEN 'inserted' WHEN n._id IS NULL THEN 'deleted' ELSE 'modified' END AS change,
  n.metadata, n.events, n.posted, n.captured_at
FROM alarm_docs d FULL OUTER JOIN n ON d._id = n._id
WHERE d._id IS NULL OR n._id IS NULL OR d.events IS DISTINCT FROM n.events"""


def alarm_unposted_export(spark: SparkSession, root: str, predicate: Column | None = None, keep: list[str] | None = None,
                          leave_out: tuple[str, ...] = UNPOSTED_LEAVE_OUT) -> DataFrame:
    """Documents still to be forwarded, in reduced form; any filter and any choice of fields can be given.

    By default those not posted whose history holds a critical alarm.
    """
    if predicate is None:
        critical = F.exists("events", lambda e: F.lower(F.btrim(e["severity"], F.lit(" "))) == F.lit("critical"))
        predicate = ~F.coalesce(F.col("posted"), F.lit(False)) & critical
    return choose_fields(_docs(spark, root).where(predicate), keep, leave_out)


ALARM_UNPOSTED_EXPORT_SQL = """SELECT _id,
  CASE WHEN metadata IS NOT NULL THEN {'event': metadata.event, 'container': metadata.container,
    'image': metadata.image, 'exitCode': metadata.exitCode} END AS metadata,
  list_transform(events, lambda e: {'event': e.event, 'severity': e.severity, 'eventTimestamp': e.eventTimestamp}) AS events,
  captured_at
FROM alarm_docs WHERE posted IS NOT TRUE AND len(list_filter(events, lambda e: lower(trim(e.severity, ' ')) = 'critical')) > 0"""
