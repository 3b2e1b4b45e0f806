"""Work on the message log: payload text, replays, offsets, formats, validation.

A message is identified by its log position (topic, partition, offset);
a redelivery after a consumer restart is an exact copy at the same position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdlake.functions.payloads import MEASURES, cell_ok, decode_reading, payload_format, split_cells, strict_json
from herdlake.functions.text import assigned_tag, utf8_text
from herdlake.functions.times import compact_day, reading_day, utc_date

POSITION = ["topic", "partition", "offset"]
BEHAVIOR_TOPIC = "herd.behavior"
ALARM_TOPIC = "herd.alarms"


def payload_text(log: DataFrame) -> DataFrame:
    return log.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                      utf8_text("value").alias("payload"))


def replay_dedup(log: DataFrame) -> DataFrame:
    """One copy of each log position; equal payloads at other offsets all stay."""
    return log.dropDuplicates(POSITION).select(*POSITION, "key", "value", "timestamp", "timestampType")


def offset_audit(log: DataFrame, late_after_s: int = 3600, bucket_size: int = 100_000) -> DataFrame:
    """Per topic partition: volume, offset range and gaps, replays, and late messages.

    A message is late when its timestamp is more than ``late_after_s``
    behind the newest timestamp at any smaller offset.  That running maximum
    is computed per block of ``bucket_size`` offsets plus the maximum of all
    earlier blocks, so one busy partition is scanned by many tasks.
    """
    totals = log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("offset").alias("n_distinct"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
    msgs = (log.dropDuplicates(POSITION).select(*POSITION, "timestamp")
            .withColumn("_block", F.floor(F.col("offset") / F.lit(bucket_size))))
    inner = (Window.partitionBy("topic", "partition", "_block").orderBy("offset")
             .rowsBetween(Window.unboundedPreceding, -1))
    msgs = msgs.withColumn("_before_in", F.max("timestamp").over(inner))
    blocks = msgs.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_block_max"))
    earlier = (Window.partitionBy("topic", "partition").orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("topic", "partition", "_block", F.max("_block_max").over(earlier).alias("_before_blocks"))
    flagged = msgs.join(blocks, ["topic", "partition", "_block"])
    newest_before = F.greatest("_before_in", "_before_blocks")
    late = flagged.where(F.col("timestamp") < newest_before - F.make_dt_interval(secs=F.lit(late_after_s)))
    n_late = late.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n_late"))
    out = totals.join(n_late, ["topic", "partition"], "left")
    return out.select("topic", "partition", "n_rows", "n_distinct",
                      (F.col("n_rows") - F.col("n_distinct")).alias("n_replayed"),
                      "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_distinct")).alias("n_gaps"),
                      F.coalesce("n_late", F.lit(0)).cast("bigint").alias("n_late"))


def _with_json(log: DataFrame) -> DataFrame:
    """Add the payload as ``_text`` and, if it is JSON, as ``_json``; of a key given twice the last value counts."""
    log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return log.withColumn("_text", utf8_text("value")).withColumn("_json", strict_json("_text"))


def with_format(log: DataFrame) -> DataFrame:
    read = _with_json(log)
    return read.withColumn("format", payload_format("_text", F.col("_json"))).drop("_text", "_json")


def route_by_format(log: DataFrame, target: str) -> None:
    """Write each payload format to its own table under ``target`` (one folder per format)."""
    with_format(log).write.mode("overwrite").partitionBy("format").parquet(target)


def validate_alarms(log: DataFrame) -> DataFrame:
    """Alarm messages checked as JSON; the container id and event extracted from valid ones."""
    msgs = log.where(F.col("topic") == F.lit(ALARM_TOPIC)).dropDuplicates(["partition", "offset"])
    msgs = _with_json(msgs)
    text, parsed = F.col("_text"), F.col("_json")
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    data = F.variant_get(parsed, "$.additionalData", "variant")
    data_is_object = F.coalesce(F.schema_of_variant(data).startswith("OBJECT"), F.lit(False))
    id_v = F.variant_get(parsed, "$.additionalData.id", "variant")
    id_ok = (F.coalesce(F.schema_of_variant(id_v) == F.lit("STRING"), F.lit(False))
             & (F.length(F.variant_get(parsed, "$.additionalData.id", "string")) > 0))
    event_v = F.variant_get(parsed, "$.additionalData.event", "variant")
    event = F.when(F.schema_of_variant(event_v) == F.lit("STRING"),
                   F.variant_get(parsed, "$.additionalData.event", "string"))
    error = (F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit("missing"))
             .when(~is_object, F.lit("not_json"))
             .when(~(data_is_object & F.coalesce(id_ok, F.lit(False))), F.lit("no_id")))
    checked = msgs.select("partition", "offset", text.alias("payload"), error.alias("error"),
                          F.variant_get(parsed, "$.additionalData.id", "string").alias("_id"),
                          event.alias("_event"))
    valid = F.col("error").isNull()
    return checked.select("partition", "offset", valid.alias("valid"), "error",
                          F.when(valid, F.col("_id")).alias("id"), F.when(valid, F.col("_event")).alias("event"),
                          "payload")


def sample_messages(log: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible sample: a message is kept when a hash of (seed, position) falls below ``fraction``.

    The choice depends only on the seed and the message, so copies of one
    message agree; filtering before dropping copies keeps the dedup small.
    """
    scale = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), "topic", "partition", "offset"), F.lit(scale))
    kept = log.where(h < F.lit(int(fraction * scale)))
    return kept.dropDuplicates(POSITION).select(*POSITION, "value", "timestamp")


def decoded_behavior(log: DataFrame, trim: str = " ") -> DataFrame:
    """Behavior messages decoded by position, with status and the rejected text."""
    msgs = log.where(F.col("topic") == F.lit(BEHAVIOR_TOPIC))
    return msgs.select("partition", "offset", F.col("timestamp").alias("ts"),
                       decode_reading(utf8_text("value"), trim=trim).alias("r")).select(
        "partition", "offset", "ts", "r.*")


def late_readings(log: DataFrame, min_lag_days: int = 1) -> DataFrame:
    """Ok readings published more than ``min_lag_days`` after the day they describe."""
    msgs = log.where(F.col("topic") == F.lit(BEHAVIOR_TOPIC)).dropDuplicates(["partition", "offset"])
    rows = decoded_behavior(msgs).where(F.col("status") == F.lit("ok"))
    rows = rows.withColumn("day_date", compact_day("day")).where(F.col("day_date").isNotNull())
    lag = F.datediff(utc_date("ts"), F.col("day_date"))
    return (rows.withColumn("lag_days", lag.cast("int")).where(F.col("lag_days") > min_lag_days)
            .select("partition", "offset", "animal", F.col("day_date").alias("day"), "ts", "lag_days"))


def merge_readings(table: DataFrame, log: DataFrame) -> DataFrame:
    """Daily behavior table keyed by (day, animal) with newer topic readings merged in.

    Base: the row with the largest (src_file, line_no) per key.  A topic
    reading (ok payload, largest (timestamp, partition, offset) per key)
    replaces the nine measures; keys seen only on the topic are inserted.
    Both sides are reduced to one row per key by partial aggregation before
    the single full outer join.
    """
    key = ["day", "animal"]
    measures = F.struct(*MEASURES)
    base = (table.where(F.col("day").isNotNull() & F.col("animal").isNotNull())
            .groupBy(*key).agg(F.max_by(measures, F.struct("src_file", "line_no")).alias("_file")))
    changes = (decoded_behavior(log).where(F.col("status") == F.lit("ok"))
               .groupBy(*key).agg(F.max_by(measures, F.struct("ts", "partition", "offset")).alias("_topic")))
    merged = base.join(changes, key, "full_outer")
    won = F.col("_topic").isNotNull()
    chosen = F.when(won, F.col("_topic")).otherwise(F.col("_file"))
    return merged.select(*key, *[chosen[m].alias(m) for m in MEASURES],
                         F.when(won, F.lit("topic")).otherwise(F.lit("file")).alias("source"))


def reconcile_readings(table: DataFrame, log: DataFrame) -> DataFrame:
    """Per tag and day, how many different readings the files hold, the topic holds, and both.

    ``status`` is lost (none on the topic), unknown (none in the files), same or changed.  Readings
    without a readable day or an assigned tag are left out.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(assigned_tag("animal").alias("tag"), reading_day("day").alias("day"), *MEASURES, F.lit(name).alias("side")).dropna(subset=["tag", "day"])

    both = side(table, "file").unionByName(side(decoded_behavior(log).where("status = 'ok'"), "topic"))
    seen = both.groupBy("tag", "day", *MEASURES).agg(F.bool_or(F.col("side") == "file").alias("in_file"), F.bool_or(F.col("side") == "topic").alias("in_topic"))
    counts = seen.groupBy("tag", "day").agg(F.count_if("in_file").alias("n_file"), F.count_if("in_topic").alias("n_topic"), F.count_if(F.col("in_file") & F.col("in_topic")).alias("n_same"))
    agrees = (F.col("n_file") == F.col("n_same")) & (F.col("n_topic") == F.col("n_same"))
    status = F.when(F.col("n_topic") == 0, "lost").when(F.col("n_file") == 0, "unknown").when(agrees, "same").otherwise("changed")
    return counts.withColumn("status", status)


def recover_readings(log: DataFrame) -> DataFrame:
    """Rejected behavior messages, once each, read as far as their last eleven cells allow.

    ``recovered`` says whether a line has a real day, a tag and at least one measure; a missing or
    unreadable order number or measure is then NULL.  ``payload`` is the text, ``ts`` the message time.
    """
    rejected = decoded_behavior(log.dropDuplicates(POSITION)).where("status = 'malformed'").select("partition", "offset", "ts", F.col("bad_payload").alias("payload"))
    names = ("order_id", "day", "animal", *MEASURES)
    number = lambda cell, kind: F.when(cell_ok(cell, kind), cell.try_cast(kind))

    def read(lines: Column) -> Column:
        cells = [F.btrim(F.coalesce(lines["full"][f"c{i + 1}"], lines["short"][f"c{i}"]), F.lit(" ")) for i in range(11)]
        order = F.btrim(lines["full"]["c0"], F.lit(" "))
        return F.struct(number(order, "INT").alias("order_id"), cells[0].alias("day"), cells[1].alias("animal"), *(number(c, "DOUBLE").alias(m) for c, m in zip(cells[2:], MEASURES, strict=True)))

    def judge(r: Column) -> Column:
        usable = F.coalesce(compact_day(r["day"]).isNotNull() & (r["animal"] != "") & F.coalesce(*(r[m] for m in MEASURES)).isNotNull(), F.lit(False))
        return F.struct(usable.alias("recovered"), *(F.when(usable, r[n]).alias(n) for n in names))

    # As the argument of a function a parsed line is one value; written out in every cell it would be parsed for each.
    lines = F.struct(*(split_cells(F.col("payload"), n).alias(name) for n, name in ((12, "full"), (11, "short"))))
    found = F.transform(F.transform(F.array(lines), read), judge)[0]
    return rejected.withColumn("r", found).select("partition", "offset", "r.*", "ts", "payload")
