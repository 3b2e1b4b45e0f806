"""Reading the keyed document collection: one row per container, nested history.

A document is ``_id``, ``metadata`` (the container record), ``events`` (an
array of alarm elements) and bookkeeping columns.  Searches are Spark
predicates over nested fields and arrays; element-level work uses
higher-order functions on the array, so a document is processed in place
without exploding and regrouping it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlake.functions.times import event_time

ELEMENT_FIELDS = ("event", "exitcode", "severity", "eventTimestamp")


def element_of_event(df_prefix: str = "additionalData") -> Column:
    """The history element an alarm event becomes."""
    return F.struct(F.col(f"{df_prefix}.event").alias("event"),
                    F.col(f"{df_prefix}.exitCode").alias("exitcode"),
                    F.col("severity").alias("severity"),
                    F.col("eventTimestamp").alias("eventTimestamp"))


def find_with_event(docs: DataFrame, kind: str) -> DataFrame:
    """Documents whose history holds an element with ``event == kind`` (exact text)."""
    return docs.where(F.exists("events", lambda e: e["event"] == F.lit(kind)))


def match_examples(docs: DataFrame, examples: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Match by example: documents equal to any example on ``fields`` (NULL equals NULL).

    ``fields`` maps a document column path to an example column.  Examples
    are deduplicated first, so a repeated example (a hot container) adds no
    join work; the null-safe equi-join lets Spark hash or broadcast it.
    """
    ex = examples.select(*[F.col(c).alias(f"_ex{i}") for i, c in enumerate(fields.values())]).distinct()
    left = docs.select("_id", *[F.col(p).alias(f"_doc{i}") for i, p in enumerate(fields)])
    cond = None
    for i in range(len(fields)):
        term = F.col(f"_doc{i}").eqNullSafe(F.col(f"_ex{i}"))
        cond = term if cond is None else cond & term
    joined = left.join(ex, cond)
    return joined.groupBy("_id").agg(F.count(F.lit(1)).alias("n_examples"))


def match_any_fields(docs: DataFrame, examples: DataFrame, fields: dict[str, Column], key: str = "_id") -> DataFrame:
    """How many different examples each document matches, where every example names its own fields.

    ``fields`` maps the path of a document field to what an example wants there, as a
    record ``to`` that is NULL where the example does not name the field (``changes.to_set``).
    An example matches if all fields it names are equal, NULL to NULL; one that names none matches all.
    Examples are grouped by the fields they name.  Within a group a document can
    match only one, so each group is one hash join that adds at most a mark.
    """
    wanted = examples.select(*(v.alias(f"_w{i}") for i, v in enumerate(fields.values()))).distinct()
    named = [F.col(f"_w{i}").isNotNull() for i in range(len(fields))]
    found = docs.select(F.col(key), *(F.col(path).alias(f"_f{i}") for i, path in enumerate(fields)))
    marks = F.lit(0).cast("bigint")
    for group, row in enumerate(wanted.select(*(n.alias(f"n{i}") for i, n in enumerate(named))).distinct().collect()):
        used = [i for i, is_named in enumerate(row) if is_named]
        if not used:
            marks = marks + 1
            continue
        those = wanted.where(reduce(and_, (n == F.lit(is_named) for n, is_named in zip(named, row))))
        those = those.select(*(F.col(f"_w{i}.to").alias(f"_g{group}_{i}") for i in used), F.lit(1).alias(f"_m{group}"))
        found = found.join(those, reduce(and_, (F.col(f"_f{i}").eqNullSafe(F.col(f"_g{group}_{i}")) for i in used)), "left").drop(*(f"_g{group}_{i}" for i in used))
        marks = marks + F.coalesce(f"_m{group}", F.lit(0))
    return found.select(key, marks.alias("n_examples")).where("n_examples > 0")


def project_posted(docs: DataFrame) -> DataFrame:
    """Posted documents reduced to id, container name and image, and capture time."""
    slim = F.when(F.col("metadata").isNull(), F.lit(None)).otherwise(
        F.struct(F.col("metadata.container").alias("container"), F.col("metadata.image").alias("image")))
    return docs.where(F.col("posted") == F.lit(True)).select("_id", slim.alias("metadata"), "captured_at")


def head(arr: Column, n: int) -> Column:
    return F.slice(arr, 1, n)


def tail(arr: Column, n: int) -> Column:
    """The last ``n`` elements in stored order; shorter arrays are returned whole."""
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), n)


def skip_take(arr: Column, skip: int, take: int) -> Column:
    return F.slice(arr, skip + 1, take)


def history_slices(docs: DataFrame, first: int = 3, last: int = 5, skip: int = 2, take: int = 4) -> DataFrame:
    ev = F.col("events")
    return docs.select("_id", head(ev, first).alias("head"), tail(ev, last).alias("tail"),
                       skip_take(ev, skip, take).alias("window"))


def explode_history(docs: DataFrame) -> DataFrame:
    exploded = docs.select("_id", F.posexplode("events").alias("pos", "e"))
    return exploded.select("_id", F.col("pos").cast("int").alias("pos"),
                           *[F.col(f"e.{f}").alias(f) for f in ELEMENT_FIELDS])


def dedup_history(docs: DataFrame) -> DataFrame:
    """Histories without repeated elements, first occurrences kept in order.

    Elements are compared as text, which Spark does by hashing; records it would compare pair by pair.
    """
    texts = F.array_distinct(F.transform("events", lambda e: F.to_json(e, {"ignoreNullFields": "false"})))
    read = F.transform(texts, lambda t: F.from_json(t, docs.schema["events"].dataType.elementType))
    kept = F.when(F.size(texts) < F.size("events"), read).otherwise(F.col("events"))
    removed = F.when(F.col("events").isNull(), F.lit(0)).otherwise(F.size("events") - F.size(kept))
    return docs.select("_id", kept.alias("events"), removed.cast("int").alias("n_removed"))


def retain_recent(docs: DataFrame, as_of: str, keep_days: int) -> DataFrame:
    """Histories without elements older than ``keep_days`` before ``as_of`` (UTC).

    Elements at the limit or without a readable time stay.
    """
    limit = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(keep_days))
    kept = F.filter("events", lambda e: F.coalesce(event_time(e["eventTimestamp"]) >= limit, F.lit(True)))
    dropped = F.when(F.col("events").isNull(), F.lit(0)).otherwise(F.size("events") - F.size(kept))
    return docs.select("_id", kept.alias("events"), dropped.cast("int").alias("n_dropped"))


def encode_documents(docs: DataFrame) -> DataFrame:
    """Each document as one JSON text; NULLs written as null, times as UTC with microseconds."""
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    body = F.struct("_id", "metadata", "events", "posted", "captured_at")
    return docs.select("_id", F.to_json(body, options).alias("json"))
