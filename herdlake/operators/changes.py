"""Bulk changes to the keyed document collection.

Each change takes the stored collection and a DataFrame of changes (or a
predicate) and returns the new collection; a whole batch of changes is one
join, never one lookup per change.  Results equal applying the changes one
at a time in ``seq`` order.  Changes never write over their input: callers
persist the result as a new table version (``sources.versions``).

Arrays are built by collecting (seq, element) pairs and sorting them, since
``collect_list`` alone has no order.  Where only the first N elements of a
history survive, changes are cut to N per document before collecting, so a
container sending a large share of all alarms never builds a large array.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdlake.operators.documents import element_of_event

#: Shares into which the events of one container are dealt before its history is cut.
PUSH_SHARES = 64
#: A segment of a history covers so many consecutive arrival numbers.
SEGMENT_SPAN = 1 << 16
DOC_COLUMNS = ("_id", "metadata", "events", "posted", "captured_at")


def _changes(events: DataFrame, key: str = "additionalData.id") -> DataFrame:
    """One row per seq with a non-NULL key: (seq, key, element, additionalData)."""
    return (events.dropDuplicates(["seq"])
            .where(F.col("additionalData").isNotNull() & F.col(key).isNotNull())
            .select("seq", F.col(key).alias("_key"), element_of_event().alias("element"),
                    "additionalData"))


def _segment() -> Column:
    return F.floor(F.col("seq") / SEGMENT_SPAN).cast("bigint")


def _append(stored: Column, new: Column) -> Column:
    return F.concat(F.coalesce(stored, F.array()), new)


def insert_absent(docs: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add a document per unseen container; the first write (smallest seq) wins, nothing is overwritten.

    Returns (collection, candidates) where candidates flags each winning
    candidate ``inserted`` or refused (id already stored).
    """
    cand = _changes(events)
    doc = F.struct(F.col("_key").alias("_id"), F.col("additionalData").alias("metadata"),
                   F.array("element").alias("events"))
    first = cand.groupBy("_key").agg(F.min_by(doc, "seq").alias("d"), F.count(F.lit(1)).alias("n_candidates"))
    fresh = first.join(docs.select(F.col("_id").alias("_key")), "_key", "left_anti")
    new_docs = fresh.select("d._id", "d.metadata", "d.events",
                            F.lit(None).cast("boolean").alias("posted"),
                            F.lit(None).cast("timestamp").alias("captured_at"))
    flagged = first.join(fresh.select("_key", F.lit(True).alias("inserted")), "_key", "left")
    report = flagged.select("_key", "n_candidates", F.coalesce("inserted", F.lit(False)).alias("inserted"))
    return docs.select(*DOC_COLUMNS).unionByName(new_docs), report


def insert_report(report: DataFrame) -> dict:
    row = report.agg(F.sum(F.when(F.col("inserted"), 1).otherwise(0)).alias("inserted"),
                     F.sum("n_candidates").alias("candidates")).first()
    inserted = row["inserted"] or 0
    return {"inserted": inserted, "refused": (row["candidates"] or 0) - inserted}


def push_elements(docs: DataFrame, changes: DataFrame, match: str, array: str, key: str = "_id",
                  report: Observation | None = None) -> DataFrame:
    """Append elements to ``array`` of the first document (smallest ``key``) whose field ``match`` fits.

    Each change has ``to`` (the value to match), ``segment`` and ``place`` (unique
    together; pushes happen in their order) and ``element``.  Segments are put in
    order by many tasks, so the one that builds a busy document's array only joins
    them; keep each of bounded size.  An array that is NULL or missing is
    created; NULL matches nothing and no document is created.  ``report``
    observes how many documents were ``modified`` and how many changes were
    ``unmatched``; without it those are dropped before anything is collected.
    """
    targets = docs.where(F.col(match).isNotNull()).groupBy(F.col(match).alias("to")).agg(F.min(key).alias("_target"))
    found = F.col("_target").isNotNull()
    segments = changes.join(targets, "to", "left" if report else "inner").groupBy("_target", "segment").agg(
        F.array_sort(F.collect_list(F.when(found, F.struct("place", "element")))).alias("placed"), F.count_if(~found).alias("_lost"))
    elements = F.transform("placed", lambda p: p["element"]).alias("elements")
    sent = segments.groupBy("_target").agg(F.array_sort(F.collect_list(F.when(found, F.struct("segment", elements)))).alias("_pushed"), F.sum("_lost").alias("_lost"))
    merged = docs.withColumn("_stored", F.lit(True)).join(sent, F.col(key) == F.col("_target"), "full_outer" if report else "left")
    if report:
        merged = merged.observe(report, F.count_if(found).alias("modified"), F.coalesce(F.sum("_lost"), F.lit(0)).alias("unmatched"))
    new = F.flatten(F.transform("_pushed", lambda s: s["elements"]))
    stored = F.col(array) if array in docs.columns else F.lit(None)
    grown = _append(F.col(array), new) if array in docs.columns else new
    return merged.where("_stored").withColumn(array, F.when(found, grown).otherwise(stored)).drop("_stored", "_target", "_pushed", "_lost")


def push_alarms(docs: DataFrame, events: DataFrame, report: Observation | None = None) -> DataFrame:
    """Append each alarm to the history of the first document with its container's name."""
    rows = _changes(events, "additionalData.container").select(
        F.col("_key").alias("to"), _segment().alias("segment"), F.col("seq").alias("place"), "element")
    return push_elements(docs, rows, "metadata.container", "events", report=report)


def to_set(value: Column, when: Column) -> Column:
    """The value that a change gives a field where ``when`` holds; elsewhere the change does not name the field."""
    return F.when(when, F.struct(value.alias("to")))


def set_fields(docs: DataFrame, changes: DataFrame, key_of_change: Column, fields: dict[str, Column], order: str = "seq",
               key: str = "_id", report: Observation | None = None) -> DataFrame:
    """Set any fields of documents by id, and add whether that ``modified`` a document.

    ``fields`` maps the path of a field, nested or new, to what each change
    sets it to (see ``to_set``).  Changes apply in ``order``, so the last one that
    names a field wins.  NULL can be set; a NULL record in which a field is set
    becomes a record with its other fields NULL.  ``report`` observes how many
    documents were ``modified`` and how many ids were ``unmatched``.
    """
    named = changes.where(key_of_change.isNotNull()).select(
        key_of_change.alias("_to"), F.col(order).alias("_order"), *(v.alias(f"_set{i}") for i, v in enumerate(fields.values())))
    sets = {path: F.col(f"_set{i}") for i, path in enumerate(fields)}
    any_set = reduce(or_, (v.isNotNull() for v in sets.values()))
    latest = named.where(any_set).groupBy("_to").agg(
        *(F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_order"))).alias(name) for name in named.columns[2:]))
    merged = docs.withColumn("_stored", F.lit(True)).join(latest, F.col(key) == F.col("_to"), "full_outer" if report else "left")
    old = {path: F.col(path) if _has_field(docs.schema, path) else F.lit(None) for path in fields}
    differs = reduce(or_, (v.isNotNull() & ~old[path].eqNullSafe(v["to"]) for path, v in sets.items()))
    merged = merged.withColumn("modified", F.col("_stored").isNotNull() & differs)
    if report:
        merged = merged.observe(report, F.count_if("modified").alias("modified"), F.count_if(F.col("_stored").isNull()).alias("unmatched"))
    parts = _by_first_name(sets)
    columns = [_with_sets(F.col(f.name), f.dataType, parts[f.name]).alias(f.name) if f.name in parts else F.col(f.name) for f in docs.schema]
    added = [_with_sets(F.lit(None), None, parts[name]).alias(name) for name in parts if name not in docs.columns]
    return merged.where("_stored").select(*columns, *added, "modified")


def _has_field(kind: T.DataType | None, path: str) -> bool:
    for name in path.split("."):
        if not isinstance(kind, T.StructType) or name not in kind.names:
            return False
        kind = kind[name].dataType
    return True


def _by_first_name(sets: dict[str, Column]) -> dict[str, dict[str, Column]]:
    parts: dict[str, dict[str, Column]] = {}
    for path, value in sets.items():
        name, _, rest = path.partition(".")
        parts.setdefault(name, {})[rest] = value
    return parts


def _with_sets(value: Column, kind: T.DataType | None, sets: dict[str, Column]) -> Column:
    """``value`` with what ``sets`` holds for it (path '') or for fields within it."""
    if "" in sets:
        return F.when(sets[""].isNotNull(), sets[""]["to"]).otherwise(value)
    known = {f.name: f.dataType for f in kind} if isinstance(kind, T.StructType) else {}
    parts = _by_first_name(sets)
    fields = []
    for name in dict.fromkeys([*known, *parts]):
        old = value[name] if name in known else F.lit(None)
        fields.append((_with_sets(old, known.get(name), parts[name]) if name in parts else old).alias(name))
    return F.when(value.isNotNull() | reduce(or_, (v.isNotNull() for v in sets.values())), F.struct(*fields))


def set_image(docs: DataFrame, events: DataFrame) -> DataFrame:
    """Set metadata.image and imageId from each container's latest alarm (largest seq)."""
    latest = {f"metadata.{name}": to_set(F.col(f"additionalData.{name}"), F.lit(True)) for name in ("image", "imageId")}
    return set_fields(docs, events, F.col("additionalData.id"), latest).select("_id", "metadata", F.col("modified").alias("changed"))


def set_from_alarms(docs: DataFrame, events: DataFrame, report: Observation | None = None) -> DataFrame:
    """Set what each kind of alarm tells: the image at a start, exit code and posting at a failure, the last health check."""
    kind, failed = F.col("additionalData.event"), F.col("additionalData.event").isin("die", "oom")
    fields = {
        "metadata.image": to_set(F.col("additionalData.image"), kind == "start"),
        "metadata.imageId": to_set(F.col("additionalData.imageId"), kind == "start"),
        "metadata.exitCode": to_set(F.col("additionalData.exitCode"), failed),
        "posted": to_set(F.lit(False), failed),
        "last_check": to_set(F.col("eventTimestamp"), kind == "health_status"),
    }
    return set_fields(docs, events, F.col("additionalData.id"), fields, report=report)


def compare_elements(fields: list[tuple[str, bool]]):
    """Comparator for ``array_sort``: by ``fields`` (name, ascending), NULL below any text."""
    def cmp(left: Column, right: Column) -> Column:
        out = F.lit(0)
        for name, asc in reversed(fields):
            a, b = left[name], right[name]
            lt, gt = (F.lit(-1), F.lit(1)) if asc else (F.lit(1), F.lit(-1))
            out = (F.when(a.isNull() & b.isNull(), out).when(a.isNull(), lt).when(b.isNull(), gt)
                   .when(a < b, lt).when(a > b, gt).otherwise(out))
        return out
    return cmp


def _sort_columns(fields: list[tuple[str, bool]]) -> list[Column]:
    return [F.col(f"element.{n}").asc_nulls_first() if asc else F.col(f"element.{n}").desc_nulls_last()
            for n, asc in fields]


def push_capped(docs: DataFrame, events: DataFrame, sort: list[tuple[str, bool]], cap: int) -> DataFrame:
    """Push events into their documents' histories, sort each touched history and cut it to ``cap``.

    A positive cap keeps the first elements, a negative one the last, and zero
    empties the history.  Only that many new elements per document can
    survive, so changes are cut to as many in each of ``PUSH_SHARES`` shares of
    a key, then in the whole key: no task sorts all events of a busy container.
    Untouched documents keep their array as stored.
    """
    rows, size = _changes(events), abs(cap)
    order = _sort_columns(sort if cap >= 0 else [(name, not ascending) for name, ascending in sort])
    share = F.pmod(F.xxhash64("seq"), F.lit(PUSH_SHARES))
    best = rows
    for group in ([F.col("_key"), share], [F.col("_key")]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        best = best.withColumn("_r", rank).where(F.col("_r") <= max(size, 1)).drop("_r")
    per_doc = best.groupBy(F.col("_key").alias("_id")).agg(F.collect_list("element").alias("_new"))
    merged = docs.join(per_doc, "_id", "left")
    combined = F.array_sort(_append(F.col("events"), F.col("_new")), compare_elements(sort))
    first = F.lit(1) if cap > 0 else F.greatest(F.size(combined) - size + 1, F.lit(1))
    capped = F.slice(combined, first, F.lit(size)) if cap else F.slice(combined, 1, 0)
    events_col = F.when(F.col("_new").isNull(), F.col("events")).otherwise(capped)
    return merged.select("_id", events_col.alias("events"))


# History order of the single-field capped push: time descending, the rest descending as tie-breaks.
TIME_DESC = [("eventTimestamp", False), ("event", False), ("exitcode", False), ("severity", False)]
# History order of the multi-field capped push: severity ascending, then time descending.
SEVERITY_THEN_TIME = [("severity", True), ("eventTimestamp", False), ("event", True), ("exitcode", True)]


def _collected(rows: DataFrame) -> DataFrame:
    """Segments of histories from rows with ``_id``, ``seq``, ``element`` and ``metadata``; rows repeated within a segment count once."""
    return rows.groupBy("_id", _segment().alias("segment")).agg(
        F.array_sort(F.collect_set(F.struct("seq", "element"))).alias("elements"), F.min(F.struct("seq", "metadata")).alias("first"))


def _alarm_rows(events: DataFrame) -> DataFrame:
    return events.where("additionalData.id IS NOT NULL").select(
        F.col("additionalData.id").alias("_id"), "seq", element_of_event().alias("element"), F.col("additionalData").alias("metadata"))


def history_segments(events: DataFrame) -> DataFrame:
    """Alarms as segments of their containers' histories.

    A segment holds what a container sent within ``SEGMENT_SPAN`` arrival numbers, so however many
    alarms a container sends, its segments stay small and are built and stored by many tasks.  Each has
    ``_id``, ``segment``, the ``elements`` in order of seq, and in ``first`` the metadata of its first alarm.
    """
    return _collected(_alarm_rows(events))


def merge_segments(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Stored segments with more alarms in them; those already there, and their order of arrival, change nothing."""
    kept = stored.select("_id", "first", F.inline("elements")).select("_id", "seq", "element", F.when(F.col("seq") == F.col("first.seq"), F.col("first.metadata")).alias("metadata"))
    return _collected(kept.unionByName(_alarm_rows(events)))


def with_histories(docs: DataFrame, segments: DataFrame) -> DataFrame:
    """Documents with the elements of all their segments after the stored ones.

    A container without a document gets one, with the metadata of its first alarm.
    """
    whole = segments.groupBy("_id").agg(F.array_sort(F.collect_list(F.struct("segment", "elements"))).alias("_segments"), F.min("first").alias("_first"))
    merged = docs.withColumn("_stored", F.lit(True)).join(whole, "_id", "full_outer")
    new = F.transform(F.flatten(F.transform("_segments", lambda s: s["elements"])), lambda p: p["element"])
    return merged.select(
        "_id", F.when(F.col("_stored"), F.col("metadata")).otherwise(F.col("_first.metadata")).alias("metadata"),
        F.when(F.col("_segments").isNull(), F.col("events")).otherwise(_append(F.col("events"), new)).alias("events"), "posted", "captured_at")


def upsert_history(docs: DataFrame, events: DataFrame) -> DataFrame:
    """Fold events into one document per container and merge with the stored collection.

    Known containers get their new elements appended in seq order; unknown
    ones become new documents whose metadata are their first event's record.
    """
    return with_histories(docs, history_segments(events))


def delete_first(docs: DataFrame, predicate: Column) -> DataFrame:
    """Remove at most one matching document: the one with the smallest _id."""
    first = docs.where(F.coalesce(predicate, F.lit(False))).agg(F.min("_id").alias("_id"))
    # One row at most: broadcasting it is always safe.
    return docs.join(F.broadcast(first.where(F.col("_id").isNotNull())), "_id", "left_anti")


def delete_first_report(before: DataFrame, after: DataFrame) -> str:
    """'1 document deleted' or 'document not found', from the sizes before and after."""
    return "1 document deleted" if before.count() > after.count() else "document not found"


def delete_where(docs: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """(kept, deleted ids): only rows where the predicate is true are deleted; NULL keeps the row."""
    hit = F.coalesce(predicate, F.lit(False))
    return docs.where(~hit), docs.where(hit).select("_id")


def expired(as_of: str, max_age_s: int) -> Column:
    """Not posted and captured more than ``max_age_s`` seconds before ``as_of`` (UTC)."""
    limit = F.lit(as_of).cast("timestamp") - F.make_dt_interval(secs=F.lit(max_age_s))
    return (F.col("posted") == F.lit(False)) & (F.col("captured_at") < limit)


def purge_expired(docs: DataFrame, as_of: str = "2024-05-31T00:00:00Z",
                  max_age_s: int = 604800) -> tuple[DataFrame, DataFrame]:
    return delete_where(docs, expired(as_of, max_age_s))


def delete_report(deleted: DataFrame) -> str:
    n = deleted.count()
    return f"{n} documents deleted" if n else "no documents matched; nothing deleted"


def change_summary(before: DataFrame, after: DataFrame) -> DataFrame:
    """Counts of inserted, modified, deleted and unchanged documents, matched by _id."""
    cols = [c for c in DOC_COLUMNS if c != "_id"]
    b = before.select("_id", F.struct(*cols).alias("_b"))
    a = after.select("_id", F.struct(*cols).alias("_a"))
    joined = b.join(a, "_id", "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"_b.{c}").eqNullSafe(F.col(f"_a.{c}"))
    return joined.agg(
        F.count_if(F.col("_b").isNull()).alias("inserted"),
        F.count_if(F.col("_b").isNotNull() & F.col("_a").isNotNull() & ~same).alias("modified"),
        F.count_if(F.col("_a").isNull()).alias("deleted"),
        F.count_if(F.col("_b").isNotNull() & F.col("_a").isNotNull() & same).alias("unchanged"))


def upsert_purge_summary(docs: DataFrame, events: DataFrame, as_of: str, max_age_s: int) -> DataFrame:
    """The ``change_summary`` of an upsert of alarms followed by an expiry purge, without building a history.

    An alarm always lengthens its document's history, and a new document is never posted nor expired.
    """
    touched = events.where("additionalData.id IS NOT NULL").select(F.col("additionalData.id").alias("_id")).distinct().withColumn("_touched", F.lit(True))
    stored = docs.select("_id", F.coalesce(expired(as_of, max_age_s), F.lit(False)).alias("_expired"))
    joined, known = stored.join(touched, "_id", "full_outer"), F.col("_expired").isNotNull()
    return joined.agg(
        F.count_if(~known).alias("inserted"), F.count_if(known & ~F.col("_expired") & F.col("_touched").isNotNull()).alias("modified"),
        F.count_if(known & F.col("_expired")).alias("deleted"), F.count_if(known & ~F.col("_expired") & F.col("_touched").isNull()).alias("unchanged"))
