"""Event-time windows over streams: hourly topic counts, sliding alarm rates, alarm bursts.

Each aggregation runs in append mode behind a watermark, so a window is
written once, after it closes, and its state is then dropped.  The delay
must cover how late data arrives (days for this log), so nothing is lost.

A bounded replay ends before the last windows close.  ``run_windowed`` then
closes them: windows that end after the final watermark were never written.
They are computed from the source rows ``since`` which they can begin, and
added to the written ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlake.functions.payloads import decode_reading
from herdlake.functions.text import assigned_tag, normalize_severity, utf8_text
from herdlake.functions.times import event_time
from herdlake.operators.topic import BEHAVIOR_TOPIC
from herdlake.streaming.runner import StreamTarget, last_watermark, run, written

FAILURE_EVENTS = ("die", "oom", "kill")


def _before(time: str, span: str) -> Column:
    return F.lit(time).cast("timestamp") - F.expr(f"INTERVAL '{span}'")


def hourly_counts(log: DataFrame, delay: str = "7 days", watermark: bool = True, since: str | None = None) -> DataFrame:
    """Messages per topic and UTC hour (redeliveries counted), plus empty payloads; whole for hours that end after ``since``."""
    src = log.withWatermark("timestamp", delay) if watermark else log
    if since:
        src = src.where(F.col("timestamp") >= _before(since, "1 hour"))
    empty = F.col("value").isNull() | (F.length("value") == 0)
    agg = src.groupBy("topic", F.window("timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(empty).alias("n_empty"))
    return agg.select("topic", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "n_messages", "n_empty")


def _timed_alarms(events: DataFrame, delay: str | None) -> DataFrame:
    rows = events.withColumn("t", event_time("eventTimestamp")).where(F.col("t").isNotNull())
    if delay:
        rows = rows.withWatermark("t", delay).dropDuplicatesWithinWatermark(["seq"])
    else:
        rows = rows.dropDuplicates(["seq"])
    return rows


def severity_sliding(events: DataFrame, delay: str | None = "14 days", since: str | None = None) -> DataFrame:
    """Alarms per normalized severity in one-hour windows starting every quarter hour; whole for those that end after ``since``."""
    if since:
        events = events.where(event_time("eventTimestamp") >= _before(since, "1 hour"))
    rows = _timed_alarms(events, delay).withColumn("severity", normalize_severity("severity"))
    agg = rows.groupBy(F.window("t", "1 hour", "15 minutes"), "severity").agg(F.count(F.lit(1)).alias("n"))
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "severity", "n")


def _session_end(time: str, gap: str) -> Column:
    """The end of a session as an aggregate: Spark would apply a filter on the window's own end before events are joined to sessions."""
    return F.max(time) + F.expr(f"INTERVAL '{gap}'")


def alarm_sessions(events: DataFrame, gap: str = "30 minutes", delay: str | None = "14 days", since: str | None = None) -> DataFrame:
    """Per container, bursts of alarms separated by quiet gaps longer than ``gap``; all of those that end after ``since``."""
    if since:
        recent = events.where(event_time("eventTimestamp") >= _before(since, gap)).select("additionalData.id").distinct()
        events = events.join(recent, F.col("additionalData.id") == F.col("id"), "left_semi")
    rows = (_timed_alarms(events, delay)
            .where(F.col("additionalData").isNotNull() & F.col("additionalData.id").isNotNull())
            .select(F.col("additionalData.id").alias("id"), "t", F.col("additionalData.event").alias("event")))
    agg = rows.groupBy("id", F.session_window("t", gap)).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event").isin(*FAILURE_EVENTS)).alias("n_failures"), _session_end("t", gap).alias("session_end"))
    return agg.select("id", F.col("session_window.start").alias("session_start"), "session_end", "n_events", "n_failures")


def silences(log: DataFrame, gap: str = "7 days", delay: str | None = "7 days", since: str | None = None) -> DataFrame:
    """Per collar, times without a readable message for longer than ``gap``: since when, and when the alert is due.

    A collar's messages form a session that ends when nothing came for so long, so the passing of
    time ends it, not the collar's next message.  With ``since``, those due after that time.
    """
    rows = log.where(F.col("topic") == BEHAVIOR_TOPIC).select("timestamp", "value")
    if delay:
        rows = rows.withWatermark("timestamp", delay)
    heard = rows.select("timestamp", decode_reading(utf8_text("value")).alias("r")).where("r.status = 'ok'").select("timestamp", assigned_tag("r.animal").alias("tag")).where("tag IS NOT NULL")
    if since:
        heard = heard.join(heard.where(F.col("timestamp") >= _before(since, gap)).select("tag").distinct(), "tag", "left_semi")
    sessions = heard.groupBy("tag", F.session_window("timestamp", gap)).agg(F.max("timestamp").alias("silent_since"), _session_end("timestamp", gap).alias("alert_at"))
    return sessions.select("tag", "silent_since", "alert_at")


def run_windowed(stream_result: DataFrame, batch_result: Callable[[str | None], DataFrame], end_col: str, target: StreamTarget) -> DataFrame:
    """Run a windowed stream to completion and return its final result.

    ``batch_result`` computes the same windows in batch, those that end after a given time.
    """
    watermark = last_watermark(run(stream_result, target))
    rest = batch_result(watermark)
    if watermark is None:
        return rest
    return written(stream_result, target.path).unionByName(rest.where(F.col(end_col) > F.lit(watermark).cast("timestamp")))
