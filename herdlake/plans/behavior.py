"""Jobs over the daily behavior table (``behavior_daily``).

Each job takes a session and the folder holding the tables and returns the
result DataFrame; nothing is collected.  SQL constants beside a job state
the same result in portable SQL over the tables registered as views, and
the tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlake.functions.payloads import MEASURES
from herdlake.operators import behavior as B
from herdlake.operators import learning, sketches
from herdlake.operators.records import with_ordinal
from herdlake.session import fresh_dir
from herdlake.sources.tables import read_table
from herdlake.sources.topic import as_messages, publish

LOG = logging.getLogger(__name__)


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "behavior_daily")


# Day text read as a date, the way every job here reads it.
_DAY_SQL = """CASE WHEN regexp_full_match(day, '[0-9]{8}') THEN try_strptime(day, '%Y%m%d')::DATE
     WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(day, '%Y-%m-%d')::DATE END"""
_DISTINCT_SQL = "(SELECT DISTINCT ON (src_file, line_no) * FROM behavior_daily)"


def behavior_file_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Behavior rows with copies from twice-delivered files removed; how many goes to the log."""
    rows = _readings(spark, root)
    LOG.info("repeated rows of files: %s", dedup_report(rows))
    return B.distinct_readings(rows)


def dedup_report(df: DataFrame) -> dict:
    """How many repeated rows a dedup removes (for job logs)."""
    counts = df.agg(F.count(F.lit(1)).alias("n"),
                    F.count_distinct("src_file", "line_no").alias("d")).first()
    return {"rows": counts["n"], "distinct": counts["d"], "removed": counts["n"] - counts["d"]}


BEHAVIOR_FILE_DEDUP_SQL = f"SELECT * FROM {_DISTINCT_SQL}"


def behavior_wire_fields(spark: SparkSession, root: str) -> DataFrame:
    """The eleven reading fields in wire order; file bookkeeping dropped."""
    return _readings(spark, root).select(*B.WIRE_FIELDS)


BEHAVIOR_WIRE_FIELDS_SQL = (
    "SELECT day, animal, lie, stand, walk, ruminate, grazing, nothing, inactive, active, highActive "
    "FROM behavior_daily")


def behavior_row_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free zero-based number of every row in file order across all files."""
    numbered = with_ordinal(_readings(spark, root).select("src_file", "line_no"), ["src_file", "line_no"])
    return numbered.select("order_id", "src_file", "line_no")


BEHAVIOR_ROW_ORDINAL_SQL = """SELECT (row_number() OVER (ORDER BY src_file, line_no) - 1)::BIGINT AS order_id,
       src_file, line_no FROM behavior_daily"""


def herd_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Readings, animals and mean minutes per herd and day."""
    return B.herd_daily_stats(_readings(spark, root))


HERD_DAILY_STATS_SQL = f"""SELECT split_part(src_file, '/', 1) AS herd, {_DAY_SQL} AS day,
  count(*)::BIGINT AS n_rows, count(DISTINCT animal)::BIGINT AS n_animals,
  avg(lie) AS mean_lie, avg(ruminate) AS mean_ruminate, avg(active) AS mean_active,
  avg(highActive) AS mean_high_active
FROM {_DISTINCT_SQL} WHERE {_DAY_SQL} IS NOT NULL GROUP BY 1, 2"""


def behavior_herd_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Rumination rolled up from herd-day to herd to everything."""
    return B.herd_rollup(_readings(spark, root))


BEHAVIOR_HERD_ROLLUP_SQL = f"""SELECT CASE grouping(herd, day) WHEN 0 THEN 'herd_day' WHEN 1 THEN 'herd' ELSE 'all' END AS level,
  herd, day, count(*)::BIGINT AS n_rows, sum(ruminate) AS sum_ruminate, avg(ruminate) AS mean_ruminate
FROM (SELECT split_part(src_file, '/', 1) AS herd, {_DAY_SQL} AS day, ruminate FROM {_DISTINCT_SQL})
WHERE day IS NOT NULL GROUP BY ROLLUP (herd, day)"""


def behavior_activity_rank(spark: SparkSession, root: str) -> DataFrame:
    """Top three high-activity ranks per herd and day, ties included."""
    return B.activity_rank(_readings(spark, root))


BEHAVIOR_ACTIVITY_RANK_SQL = f"""SELECT herd, day, animal, value, rank::INT AS rank FROM (
  SELECT herd, day, animal, value, rank() OVER (PARTITION BY herd, day ORDER BY value DESC) AS rank FROM (
    SELECT split_part(src_file, '/', 1) AS herd, {_DAY_SQL} AS day, animal, max(highActive) AS value
    FROM behavior_daily WHERE animal IS NOT NULL AND highActive IS NOT NULL AND {_DAY_SQL} IS NOT NULL
    GROUP BY 1, 2, 3)) WHERE rank <= 3"""


_ANIMAL_DAY_SQL = """(SELECT animal, {day} AS day, avg({m}) AS v FROM {src}
  WHERE animal IS NOT NULL AND {m} IS NOT NULL AND {day} IS NOT NULL GROUP BY 1, 2)"""


def _animal_day_sql(measure: str) -> str:
    return _ANIMAL_DAY_SQL.format(day=_DAY_SQL, m=measure, src=_DISTINCT_SQL)


def behavior_trailing_means(spark: SparkSession, root: str) -> DataFrame:
    """Daily rumination per animal with its trailing seven-calendar-day mean."""
    return B.trailing_means(_readings(spark, root))


BEHAVIOR_TRAILING_MEANS_SQL = f"""SELECT animal, day, v AS ruminate_day,
  avg(v) OVER w AS ruminate_7d, (count(*) OVER w)::INT AS n_days
FROM {_animal_day_sql('ruminate')}
WINDOW w AS (PARTITION BY animal ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""


def behavior_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """Each observed day's activity against the animal's previous observed day."""
    return B.day_over_day(_readings(spark, root))


BEHAVIOR_DAY_OVER_DAY_SQL = f"""SELECT animal, day, v AS active_day, lag(day) OVER w AS prev_day,
  lag(v) OVER w AS prev_active, v - lag(v) OVER w AS change
FROM {_animal_day_sql('active')} WINDOW w AS (PARTITION BY animal ORDER BY day)"""


def rumination_drop_alert(spark: SparkSession, root: str) -> DataFrame:
    """Days where rumination falls below 70% of the animal's prior-week baseline."""
    return B.rumination_drop(_readings(spark, root))


RUMINATION_DROP_ALERT_SQL = f"""SELECT * FROM (
  SELECT animal, day, v AS ruminate_day, avg(v) OVER w AS baseline, (count(*) OVER w)::INT AS n_base,
         v / avg(v) OVER w AS ratio
  FROM {_animal_day_sql('ruminate')}
  WINDOW w AS (PARTITION BY animal ORDER BY day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING))
WHERE n_base >= 3 AND baseline > 0 AND ratio < 0.7"""


def behavior_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days without readings inside each animal's reading span."""
    return B.day_gaps(_readings(spark, root))


BEHAVIOR_DAY_GAPS_SQL = f"""WITH d AS (SELECT DISTINCT animal, {_DAY_SQL} AS day FROM behavior_daily
           WHERE animal IS NOT NULL AND {_DAY_SQL} IS NOT NULL),
 span AS (SELECT animal, min(day) AS lo, max(day) AS hi FROM d GROUP BY animal)
SELECT s.animal, g.missing_day::DATE AS missing_day
FROM span s, LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 DAY)) AS missing_day) g
WHERE g.missing_day::DATE > s.lo AND g.missing_day::DATE < s.hi
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.animal = s.animal AND d.day = g.missing_day::DATE)"""


def behavior_latest_per_animal(spark: SparkSession, root: str) -> DataFrame:
    """The whole most recent row of each collar tag as written."""
    return B.latest_per_animal(_readings(spark, root))


BEHAVIOR_LATEST_PER_ANIMAL_SQL = f"""SELECT animal, src_file, line_no, day, lie, stand, walk, ruminate, grazing,
  nothing, inactive, active, highActive FROM (
  SELECT *, row_number() OVER (PARTITION BY animal ORDER BY {_DAY_SQL} DESC NULLS LAST,
     src_file DESC, line_no DESC) AS rn FROM behavior_daily) WHERE rn = 1"""


def behavior_minutes_check(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validity of each row against the minutes-per-day rules, with the failing rule.

    Valid and rejected rows are also written to tables of their own under ``target``.
    """
    checked = B.minutes_check(_readings(spark, root))
    B.split_checked(checked, target or fresh_dir(spark, "behavior_checked"))
    return checked.select(*B.ROW_KEY, "observed", "valid", "reason")


BEHAVIOR_MINUTES_CHECK_SQL = f"""SELECT src_file, line_no, lie + stand + walk AS observed, reason IS NULL AS valid, reason FROM (
  SELECT *, CASE
    WHEN lie IS NULL OR stand IS NULL OR walk IS NULL OR ruminate IS NULL OR grazing IS NULL
      OR nothing IS NULL OR inactive IS NULL OR active IS NULL OR highActive IS NULL THEN 'null_measure'
    WHEN lie < 0 OR stand < 0 OR walk < 0 OR ruminate < 0 OR grazing < 0 OR nothing < 0
      OR inactive < 0 OR active < 0 OR highActive < 0 THEN 'negative'
    WHEN lie + stand + walk > 1440 THEN 'over_1440'
    WHEN abs(ruminate + grazing + nothing - (lie + stand + walk)) > 1
      OR abs(inactive + active + highActive - (lie + stand + walk)) > 1 THEN 'mismatch'
    WHEN day IS NULL OR NOT regexp_full_match(day, '[0-9]{{8}}') OR try_strptime(day, '%Y%m%d') IS NULL THEN 'bad_day'
  END AS reason FROM {_DISTINCT_SQL})"""


def behavior_encode_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Every row as one quoted CSV line of its eleven reading fields."""
    return B.encode_delimited(_readings(spark, root))


def herd_file_publish(spark: SparkSession, root: str, target: str | None = None, fmt: str = "parquet",
                      options: dict | None = None, topic: str = "herd.behavior") -> DataFrame:
    """Each file's rows numbered in line order and encoded as behavior-topic messages.

    Every value is published in bulk as one message without a key, to a live topic
    (``fmt="kafka"``) or to the topic-shaped table ``target``.
    """
    lines = B.file_publish_lines(_readings(spark, root))
    publish(as_messages(lines, "value", topic), target or fresh_dir(spark, "herd_file_publish"), fmt, options)
    return lines


def animal_tag_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Every raw tag spelling with its canonical tag, validity and row count."""
    return B.tag_spellings(_readings(spark, root))


ANIMAL_TAG_NORMALIZE_SQL = """SELECT raw, tag, regexp_full_match(tag, '[A-Z]{2}[0-9]{12} [0-9]{1,4}') AS valid, n_rows FROM (
  SELECT animal AS raw,
    translate(regexp_replace(regexp_replace(animal, '^[ \\t\\xA0]+|[ \\t\\xA0]+$', '', 'g'), '[ \\t\\xA0]+', ' ', 'g'),
              'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tag,
    count(*)::BIGINT AS n_rows
  FROM behavior_daily WHERE animal IS NOT NULL GROUP BY animal)"""


def behavior_distinct_animals_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tags per day (HyperLogLog, 1% standard error)."""
    return sketches.distinct_animals_per_day(_readings(spark, root))


def behavior_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated 10th, 50th and 90th percentile of rumination per day."""
    return sketches.rumination_quantiles(_readings(spark, root))


def behavior_l2_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Each complete row's nine measures scaled to unit Euclidean length."""
    return learning.l2_normalize(_readings(spark, root))


_NORM_SQL = "sqrt(" + " + ".join(f"{m}*{m}" for m in MEASURES) + ")"
BEHAVIOR_L2_NORMALIZE_SQL = ("SELECT src_file, line_no, " + ", ".join(
    f"CASE WHEN n = 0 THEN 0.0 ELSE {m} / n END AS u_{m}" for m in MEASURES)
    + f" FROM (SELECT *, {_NORM_SQL} AS n FROM {_DISTINCT_SQL} WHERE "
    + " AND ".join(f"{m} IS NOT NULL" for m in MEASURES) + ")")


def behavior_standard_scale(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Each complete row in standard units of the fitted per-measure mean and deviation, which are stored at ``model_path``."""
    return learning.standard_scale(_readings(spark, root), model_path or fresh_dir(spark, "behavior_scale"))


def behavior_kmeans_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Four behavior profiles by k-means from the first four distinct rows."""
    return learning.kmeans_profiles(_readings(spark, root))


def behavior_anomaly_score(spark: SparkSession, root: str) -> DataFrame:
    """Unusualness of each animal-day against its herd that day and its own past."""
    return learning.anomaly_scores(_readings(spark, root))


def behavior_anomaly_score_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every animal-day scored for unusual behavior, beside what the farm's log of ill and calving cows says.

    The log plays no part in the score; how well the two agree goes to the job log.
    """
    scored = learning.with_known_days(learning.unusual_days(_readings(spark, root)), read_table(spark, root, "abnormal_days"))
    LOG.info("unusual days against known ones: %s", learning.ranking_precision(scored))
    return scored


#: Lengths in days of the spans for which collars are counted.
SPAN_DAYS = (7, 28)


def collar_count_spans_approx(spark: SparkSession, root: str, spans: DataFrame | None = None, target: str | None = None) -> DataFrame:
    """Estimated number of different collars in every span of days, from stored daily summaries.

    ``spans`` has ``first_day`` and ``last_day``; by default the 7 and the 28 days that end on each day with
    readings.  The summaries are added to those under ``target``, so a further batch of readings costs no more than itself.
    """
    target = target or fresh_dir(spark, "daily_collars")
    sketches.daily_collars(_readings(spark, root)).write.mode("append").parquet(target)
    daily = spark.read.schema("day DATE, collars BINARY").parquet(target)
    if spans is None:
        length = F.explode(F.array(*map(F.lit, SPAN_DAYS)))
        spans = daily.select("day", length.alias("n")).select(F.date_sub("day", F.col("n") - 1).alias("first_day"), F.col("day").alias("last_day"))
    return sketches.collars_in_spans(daily, spans)
