"""Analytics over daily behavior readings (one row per animal and file line).

Per-animal time series work first aggregates to one row per (animal, day),
which bounds every window partition by the number of calendar days: the
unassigned-collar tag, which repeats within files and holds a large share of
all rows, costs no more than any other tag once its rows are pre-aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdlake.functions.payloads import MEASURES
from herdlake.functions.text import csv_cell, decimal_text, normalize_tag, tag_is_valid
from herdlake.functions.times import compact_day, reading_day

ROW_KEY = ["src_file", "line_no"]
WIRE_FIELDS = ["day", "animal", *MEASURES]


def dealt_by_file(df: DataFrame, shares: int = 200) -> DataFrame:
    """The rows in shares of whole files.

    A task that aggregates rows keeps them in memory, and one that reads a large part of a table
    would keep all of that.  Spark writes up to 200 shares without holding or sorting their rows.
    """
    return df.hint("rebalance", shares, F.col("src_file"))


def distinct_readings(df: DataFrame, *columns: str) -> DataFrame:
    """Drop copies from files delivered twice: (src_file, line_no) identifies a row.

    Copies are equal in every column, so whole rows are compared, which Spark
    does by hashing.  With ``columns`` only these and the row's key are read.
    """
    return dealt_by_file(df.select(*ROW_KEY, *columns) if columns else df).distinct()


def with_herd_day(df: DataFrame) -> DataFrame:
    """Add ``herd`` (src_file before its first '/') and ``day_date`` (day read as a date)."""
    return (df.withColumn("herd", F.substring_index("src_file", "/", 1))
              .withColumn("day_date", reading_day("day")))


def herd_daily_stats(df: DataFrame) -> DataFrame:
    rows = distinct_readings(df, "day", "animal", "lie", "ruminate", "active", "highActive")
    rows = with_herd_day(rows).where(F.col("day_date").isNotNull())
    return (rows.groupBy("herd", F.col("day_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("animal").alias("n_animals"),
                 F.avg("lie").alias("mean_lie"),
                 F.avg("ruminate").alias("mean_ruminate"),
                 F.avg("active").alias("mean_active"),
                 F.avg("highActive").alias("mean_high_active")))


def herd_rollup(df: DataFrame) -> DataFrame:
    """Rumination at (herd, day), herd and whole-table level in one grouping-sets pass."""
    rows = with_herd_day(distinct_readings(df, "day", "ruminate")).where(F.col("day_date").isNotNull())
    agg = (rows.rollup("herd", F.col("day_date").alias("day"))
           .agg(F.grouping_id().alias("_gid"),
                F.count(F.lit(1)).alias("n_rows"),
                F.sum("ruminate").alias("sum_ruminate"),
                F.avg("ruminate").alias("mean_ruminate")))
    level = (F.when(F.col("_gid") == 0, F.lit("herd_day"))
             .when(F.col("_gid") == 1, F.lit("herd")).otherwise(F.lit("all")))
    return agg.select(level.alias("level"), "herd", "day", "n_rows", "sum_ruminate", "mean_ruminate")


def activity_rank(df: DataFrame, top: int = 3) -> DataFrame:
    """Animals ranked by high activity within herd and day; ties share a rank.

    The ``rank() <= top`` filter lets Spark insert a group limit before the
    shuffle, so each task forwards at most a few rows per (herd, day).
    """
    rows = (with_herd_day(df)
            .where(F.col("animal").isNotNull() & F.col("highActive").isNotNull()
                   & F.col("day_date").isNotNull())
            .groupBy("herd", F.col("day_date").alias("day"), "animal")
            .agg(F.max("highActive").alias("value")))
    w = Window.partitionBy("herd", "day").orderBy(F.col("value").desc())
    return (rows.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)
            .select("herd", "day", "animal", "value", F.col("rank").cast("int").alias("rank")))


def animal_days(df: DataFrame, measure: str) -> DataFrame:
    """Mean of ``measure`` per (animal, day) over rows where both are known."""
    rows = (distinct_readings(df, "day", "animal", measure).withColumn("day_date", reading_day("day"))
            .where(F.col("animal").isNotNull() & F.col(measure).isNotNull()
                   & F.col("day_date").isNotNull()))
    return (rows.groupBy("animal", F.col("day_date").alias("day"))
            .agg(F.avg(measure).alias("value"))
            .withColumn("_d", F.unix_date("day")))


def trailing_means(df: DataFrame, days: int = 7) -> DataFrame:
    daily = animal_days(df, "ruminate")
    w = Window.partitionBy("animal").orderBy("_d").rangeBetween(-(days - 1), 0)
    return daily.select(
        "animal", "day", F.col("value").alias("ruminate_day"),
        F.avg("value").over(w).alias("ruminate_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_days"))


def day_over_day(df: DataFrame) -> DataFrame:
    daily = animal_days(df, "active")
    w = Window.partitionBy("animal").orderBy("_d")
    prev_day = F.lag("day").over(w)
    prev_active = F.lag("value").over(w)
    return daily.select(
        "animal", "day", F.col("value").alias("active_day"),
        prev_day.alias("prev_day"), prev_active.alias("prev_active"),
        (F.col("value") - prev_active).alias("change"))


def rumination_drop(df: DataFrame, days: int = 7, min_days: int = 3, ratio: float = 0.7) -> DataFrame:
    """Days whose mean rumination is below ``ratio`` of the animal's prior-days baseline."""
    daily = animal_days(df, "ruminate")
    w = Window.partitionBy("animal").orderBy("_d").rangeBetween(-days, -1)
    scored = daily.select(
        "animal", "day", F.col("value").alias("ruminate_day"),
        F.avg("value").over(w).alias("baseline"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_base"))
    scored = scored.withColumn("ratio", F.col("ruminate_day") / F.col("baseline"))
    return scored.where((F.col("n_base") >= min_days) & (F.col("baseline") > 0)
                        & (F.col("ratio") < ratio))


def day_gaps(df: DataFrame) -> DataFrame:
    """Calendar days with no reading between an animal's first and last reading days."""
    days = (df.select("animal", reading_day("day").alias("day"))
            .where(F.col("animal").isNotNull() & F.col("day").isNotNull())
            .distinct())
    w = Window.partitionBy("animal").orderBy("day")
    gaps = (days.withColumn("_next", F.lead("day").over(w))
            .where(F.datediff("_next", "day") > 1))
    return gaps.select(
        "animal",
        F.explode(F.sequence(F.date_add("day", 1), F.date_sub("_next", 1))).alias("missing_day"))


def latest_per_animal(df: DataFrame) -> DataFrame:
    """Whole most recent row per tag as written; recency is (day, src_file, line_no)."""
    columns = ["src_file", "line_no", "day", *MEASURES]
    order = F.struct(reading_day("day"), F.col("src_file"), F.col("line_no"))
    picked = (dealt_by_file(df).select("animal", F.struct(*columns).alias("_row"), order.alias("_ord"))
              .groupBy("animal").agg(F.max_by("_row", "_ord").alias("_row")))
    return picked.select("animal", "_row.*")


def minutes_check(df: DataFrame) -> DataFrame:
    """Every distinct row with the minutes ``observed``, whether it is ``valid`` and the first rule it breaks."""
    rows = distinct_readings(df)
    m = {name: F.col(name) for name in MEASURES}
    observed = m["lie"] + m["stand"] + m["walk"]
    any_null = F.lit(False)
    any_negative = F.lit(False)
    for c in m.values():
        any_null = any_null | c.isNull()
        any_negative = any_negative | (c < 0)
    mismatch = ((F.abs(m["ruminate"] + m["grazing"] + m["nothing"] - observed) > 1)
                | (F.abs(m["inactive"] + m["active"] + m["highActive"] - observed) > 1))
    reason = (F.when(any_null, F.lit("null_measure"))
              .when(any_negative, F.lit("negative"))
              .when(observed > 1440, F.lit("over_1440"))
              .when(mismatch, F.lit("mismatch"))
              .when(compact_day("day").isNull(), F.lit("bad_day")))
    return rows.select("*", observed.alias("observed"), reason.isNull().alias("valid"), reason.alias("reason"))


def split_checked(checked: DataFrame, target: str) -> None:
    """Write valid rows to ``<target>/clean`` and rejected ones, with their reason, to ``<target>/quarantine``."""
    checked.where("valid").drop("observed", "valid", "reason").write.mode("overwrite").parquet(f"{target}/clean")
    checked.where("NOT valid").drop("observed", "valid").write.mode("overwrite").parquet(f"{target}/quarantine")


def encode_line(cells: list) -> F.Column:
    """Comma-joined CSV line: measures as plain decimals, NULL as an empty cell."""
    parts = []
    for c in cells:
        parts.append(csv_cell(c))
    return F.concat_ws(",", *parts)


def wire_cells() -> list:
    return [F.col("day"), F.col("animal"), *[decimal_text(F.col(m)) for m in MEASURES]]


def encode_delimited(df: DataFrame) -> DataFrame:
    return df.select("src_file", "line_no", encode_line(wire_cells()).alias("line"))


def file_publish_lines(df: DataFrame) -> DataFrame:
    """Number each file's lines from zero in line order and build the wire message.

    Copies of a row share its line number and so its position.  A file holds
    one herd's day, which bounds each window.
    """
    position = F.dense_rank().over(Window.partitionBy("src_file").orderBy("line_no")) - 1
    ranked = df.withColumn("order_id", position.cast("bigint"))
    return ranked.select("src_file", "line_no", "order_id", encode_line([F.col("order_id").cast("string"), *wire_cells()]).alias("value"))


def tag_spellings(df: DataFrame) -> DataFrame:
    counts = df.where(F.col("animal").isNotNull()).groupBy(F.col("animal").alias("raw")).count()
    tag = normalize_tag("raw")
    return counts.select("raw", tag.alias("tag"), tag_is_valid(tag).alias("valid"),
                         F.col("count").alias("n_rows"))
