"""Rule-based judgments: latest load decision, probe and room analysis, request totals."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlens.functions.parse import clean_double, hour_start
from wattlens.functions.rules import HIGH_KW, load_action, load_confidence, load_label, load_priority, reading_advice, room_advice
from wattlens.plans.common import SERIES_CTE, meter_series
from wattlens.session import checkpoint_dir
from wattlens.sources.requests import explode_rooms, parse_requests
from wattlens.sources.sinks import write_json_report, write_table
from wattlens.sources.tables import read_table

# |z| above this marks a probe or room as anomalous.
Z_THRESHOLD = 2.0
# Added to the sd when judging rooms, so a flat history still gives a z-score.
ROOM_SD_EPS = 1e-9


def meter_baseline(series: DataFrame) -> DataFrame:
    """Mean and sample sd of each meter's cleaned series (one row per meter)."""
    return series.groupBy("meter_id").agg(F.avg("power_kw").alias("mean"), F.stddev_samp("power_kw").alias("sd"))


def with_decision(df: DataFrame, power: str = "power") -> DataFrame:
    p = F.col(power)
    return (
        df.withColumn("label", load_label(p))
        .withColumn("priority", load_priority(p))
        .withColumn("confidence", load_confidence(p))
    )


def latest_load_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's latest cleaned reading with its four-band load decision."""
    series = meter_series(spark, data_dir)
    last = series.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("meter_id"))).where(
        F.col("idx") == F.col("_n") - 1
    )
    return with_decision(last.select("meter_id", "ts", F.col("power_kw").alias("power"))).select(
        "meter_id", "ts", "power", "label", "priority", "confidence"
    )


def judge_probes(probes: DataFrame, baseline: DataFrame) -> DataFrame:
    """z-score against the meter's history, anomaly flag, load band and advice per probe.

    The baseline has one row per meter; adaptive execution picks a broadcast
    join when its measured size is small and a shuffle join otherwise, and
    splits a meter that carries a large share of the probes.
    """
    usable = probes.select("probe_id", "meter_id", clean_double(F.col("power_kw")).alias("power")).where(
        F.col("power").isNotNull()
    )
    joined = usable.join(baseline, "meter_id", "left")
    ok = F.col("sd").isNotNull() & (F.col("sd") != 0)
    z = (F.col("power") - F.col("mean")) / F.col("sd")
    judged = (
        joined.withColumn("baseline_mean", F.when(ok, F.col("mean")))
        .withColumn("_z", F.when(ok, z))
        .withColumn("z", F.round(F.col("_z"), 3))
        .withColumn("anomaly", F.abs(F.col("_z")) > Z_THRESHOLD)
        .withColumn("advice", reading_advice(F.col("power")))
    )
    return with_decision(judged).select(
        "probe_id", "meter_id", "power", "baseline_mean", "z", "anomaly", "label", "priority", "confidence", "advice"
    )


def analyze_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge each power probe against its meter's cleaned hourly history."""
    baseline = meter_baseline(meter_series(spark, data_dir))
    return judge_probes(read_table(spark, data_dir, "power_probes"), baseline)


def judge_rooms(rooms: DataFrame, baseline: DataFrame) -> DataFrame:
    """Room rows judged against the home meter's history (divisor ``sd + 1e-9``)."""
    joined = rooms.join(baseline, "meter_id", "left")
    z = (F.col("power") - F.col("mean")) / (F.col("sd") + F.lit(ROOM_SD_EPS))
    judged = (
        joined.withColumn("_z", z)
        .withColumn("z", F.round(F.col("_z"), 3))
        .withColumn("anomaly", F.abs(F.col("_z")) > Z_THRESHOLD)
        .withColumn("label", load_label(F.col("power")))
        .withColumn("advice", room_advice(F.col("power")))
    )
    return judged


def parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every room request with its ``valid`` flag and ``rooms``.

    Reading the JSON bodies takes far longer than reading the file, so requests
    are dealt out first: a file of one row group would leave them to one task.
    """
    requests = read_table(spark, data_dir, "room_requests").select("request_id", "meter_id", "body")
    return parse_requests(requests.repartition("request_id")).drop("body")


def request_totals(parsed: DataFrame) -> DataFrame:
    """Per request: validity, room count, total and mean of the rounded room powers (4 places)."""
    rooms = explode_rooms(parsed, ["request_id"])
    sums = rooms.groupBy("request_id").agg(F.sum("power").alias("_total"))
    n = F.size("rooms").cast("int")
    total = F.round(F.coalesce(F.col("_total"), F.lit(0.0)), 4)
    return (
        parsed.select("request_id", "valid", n.alias("rooms"))
        .join(sums, "request_id", "left")
        .select(
            "request_id",
            "valid",
            "rooms",
            F.when(F.col("rooms") > 0, total).otherwise(F.lit(0.0)).alias("total_power"),
            F.when(F.col("rooms") > 0, F.round(total / F.col("rooms"), 4)).otherwise(F.lit(0.0)).alias("avg_power"),
        )
    )


def analyze_rooms(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unnest room requests and judge each room against the home meter's history.

    With ``out_dir`` the per-request totals and one nested JSON record per
    request are written as well.
    """
    baseline = meter_baseline(meter_series(spark, data_dir))
    parsed = parsed_requests(spark, data_dir)
    if out_dir:  # several tables are made from the parsed requests and the judged rooms
        checkpoint_dir(spark)
        parsed = parsed.checkpoint()
    judged = judge_rooms(explode_rooms(parsed, ["request_id", "meter_id"]), baseline)
    result = judged.select("request_id", "position", "name", "power", "z", "anomaly", "label", "advice")
    if out_dir:
        result = result.checkpoint()
        totals = spark.read.parquet(write_table(request_totals(parsed), os.path.join(out_dir, "room_totals")))
        nested = (
            result.groupBy("request_id")
            .agg(F.sort_array(F.collect_list(F.struct("position", "name", "power", "z", "anomaly", "label", "advice"))).alias("results"))
            .join(totals, "request_id", "right")
        )
        write_json_report(nested, os.path.join(out_dir, "room_reports"))
    return result


def room_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room request: valid flag, number of rooms, total and mean room power."""
    return request_totals(parsed_requests(spark, data_dir))


def load_episodes(series: DataFrame, high: float = HIGH_KW) -> DataFrame:
    """Each unbroken stretch of rows at or above ``high`` per meter, as one row.

    A stretch ends at a lower row and at a clock hour without a row. The runs
    are numbered in the order in which the series is already sorted.
    """
    ordered = Window.partitionBy("meter_id").orderBy("ts")
    rows = series.select("meter_id", "ts", "power_kw", (F.col("power_kw") >= high).alias("_high"), hour_start(F.col("ts")).alias("_hour"))
    follows = F.lag("_high").over(ordered) & (F.timestamp_diff("HOUR", F.lag("_hour").over(ordered), F.col("_hour")) <= 1)
    rows = rows.withColumn("_begins", F.when(F.col("_high") & ~F.coalesce(follows, F.lit(False)), 1).otherwise(0))
    rows = rows.withColumn("_run", F.sum("_begins").over(ordered)).where("_high")
    episodes = rows.groupBy("meter_id", "_run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("readings"), F.avg("power_kw").alias("mean_kw"), F.max("power_kw").alias("peak_kw")
    )
    labelled = episodes.withColumn("label", load_label(F.col("peak_kw"), high=high))
    return labelled.withColumn("action", load_action(F.col("label"))).drop("_run")


def high_load_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One case for each stretch of high load of a meter: its span, level, peak and what to do."""
    return load_episodes(meter_series(spark, data_dir))


_LABEL_SQL = """CASE WHEN {p} IS NULL THEN NULL WHEN {p} >= 4.0 THEN 'CRITICAL' WHEN {p} >= 2.5 THEN 'HIGH'
  WHEN {p} <= 0.3 THEN 'LOW' ELSE 'NORMAL' END"""
_PRIORITY_SQL = """CASE WHEN {p} IS NULL THEN NULL WHEN {p} >= 4.0 THEN 3 WHEN {p} >= 2.5 THEN 2
  WHEN {p} <= 0.3 THEN 0 ELSE 1 END"""
_CONFIDENCE_SQL = """CASE WHEN {p} IS NULL THEN NULL WHEN {p} >= 4.0 THEN least(100, CAST(trunc({p} / 6.0 * 100.0) AS INTEGER))
  WHEN {p} >= 2.5 THEN CAST(trunc(({p} - 2.5) / 1.5 * 100.0) AS INTEGER)
  WHEN {p} <= 0.3 THEN CAST(trunc((1.0 - {p} / 0.3) * 100.0) AS INTEGER) ELSE 90 END"""


def decision_sql(p: str) -> str:
    """Reference SQL (DuckDB) for the label, priority and confidence of power ``p``."""
    return (
        f"{_LABEL_SQL.format(p=p)} AS label, CAST({_PRIORITY_SQL.format(p=p)} AS INTEGER) AS priority, "
        f"CAST({_CONFIDENCE_SQL.format(p=p)} AS INTEGER) AS confidence"
    )


LATEST_LOAD_DECISION_SQL = SERIES_CTE + """,
last AS (SELECT meter_id, arg_max(ts, idx) AS ts, arg_max(power_kw, idx) AS power FROM series GROUP BY meter_id)
SELECT meter_id, ts, power, """ + decision_sql("power") + """
FROM last
"""

ANALYZE_PROBES_SQL = SERIES_CTE + """,
b AS (SELECT meter_id, avg(power_kw) AS mu, stddev_samp(power_kw) AS sd FROM series GROUP BY meter_id),
p AS (SELECT probe_id, meter_id, power_kw AS power FROM power_probes WHERE power_kw IS NOT NULL AND NOT isnan(power_kw)),
j AS (
  SELECT p.*, CASE WHEN b.sd IS NOT NULL AND b.sd <> 0 THEN b.mu END AS baseline_mean,
         CASE WHEN b.sd IS NOT NULL AND b.sd <> 0 THEN (p.power - b.mu) / b.sd END AS zz
  FROM p LEFT JOIN b USING (meter_id)
)
SELECT probe_id, meter_id, power, baseline_mean, round(zz, 3) AS z, abs(zz) > 2 AS anomaly,
       """ + decision_sql("power") + """,
       CASE WHEN power > 2.5 THEN 'reduce_heavy_loads' WHEN power < 0.3 THEN 'check_standby' ELSE 'optimal' END AS advice
FROM j
"""

# Reference SQL for the unnested rooms: rooms(request_id, meter_id, position, name, power).
_POWER_TEXT = "trim(json_extract_string(e, '$.power'))"
ROOMS_CTE = """
parsed_req AS (
  SELECT request_id, meter_id, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM room_requests
),
listed AS (
  SELECT request_id, meter_id, j, json_array_length(j, '$.rooms') AS n
  FROM parsed_req WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.rooms') = 'ARRAY'
),
elems AS (
  SELECT request_id, meter_id, pos, json_extract(j, '$.rooms[' || pos || ']') AS e
  FROM listed, range(0, 100000) t(pos) WHERE pos < n
),
rooms AS (
  SELECT request_id, meter_id, CAST(pos AS INTEGER) AS position,
         coalesce(CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.name') END, 'Unknown') AS name,
         round(CAST(CAST(coalesce(CASE WHEN json_type(e) = 'OBJECT'
              AND regexp_full_match(""" + _POWER_TEXT + """, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(""" + _POWER_TEXT + """ AS DOUBLE))
              THEN TRY_CAST(""" + _POWER_TEXT + """ AS DOUBLE) END, 0.0) AS VARCHAR) AS DECIMAL(38, 12)), 4)::DOUBLE AS power
  FROM elems
)
"""

ANALYZE_ROOMS_SQL = SERIES_CTE + """,
b AS (SELECT meter_id, avg(power_kw) AS mu, stddev_samp(power_kw) AS sd FROM series GROUP BY meter_id),
""" + ROOMS_CTE + """,
j AS (SELECT r.*, (r.power - b.mu) / (b.sd + 1e-9) AS zz FROM rooms r LEFT JOIN b ON r.meter_id = b.meter_id)
SELECT request_id, position, name, power, round(zz, 3) AS z, abs(zz) > 2 AS anomaly,
       """ + _LABEL_SQL.format(p="power") + """ AS label,
       CASE WHEN power > 2.5 THEN 'reduce_load' WHEN power <= 0.3 THEN 'no_action' ELSE 'maintain' END AS advice
FROM j
"""

ROOM_TOTALS_SQL = "WITH " + ROOMS_CTE + """,
flags AS (
  SELECT request_id,
         coalesce(json_type(j) = 'OBJECT' AND (json_type(j, '$.rooms') = 'ARRAY' OR NOT list_contains(json_keys(j), 'rooms')), false) AS valid
  FROM parsed_req
),
sums AS (SELECT request_id, count(*) AS k, sum(power) AS total FROM rooms GROUP BY request_id),
tot AS (
  SELECT f.request_id, f.valid, CAST(coalesce(s.k, 0) AS INTEGER) AS rooms,
         round(CAST(CAST(s.total AS VARCHAR) AS DECIMAL(38, 12)), 4)::DOUBLE AS total
  FROM flags f LEFT JOIN sums s USING (request_id)
)
SELECT request_id, valid, rooms,
       CASE WHEN rooms > 0 THEN total ELSE 0.0 END AS total_power,
       CASE WHEN rooms > 0 THEN round(CAST(CAST(total / rooms AS VARCHAR) AS DECIMAL(38, 12)), 4)::DOUBLE ELSE 0.0 END AS avg_power
FROM tot
"""

HIGH_LOAD_EPISODES_SQL = SERIES_CTE + """,
steps AS (
  SELECT *, power_kw >= 2.5 AS high, lag(power_kw >= 2.5) OVER w AS was_high,
         date_diff('hour', lag(ts) OVER w, ts) AS hours
  FROM series WINDOW w AS (PARTITION BY meter_id ORDER BY ts)
),
runs AS (
  SELECT *, sum(CASE WHEN high AND NOT coalesce(was_high AND hours <= 1, false) THEN 1 ELSE 0 END) OVER (PARTITION BY meter_id ORDER BY ts) AS run
  FROM steps
)
SELECT meter_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, avg(power_kw) AS mean_kw, max(power_kw) AS peak_kw,
       CASE WHEN max(power_kw) >= 4.0 THEN 'CRITICAL' ELSE 'HIGH' END AS label,
       CASE WHEN max(power_kw) >= 4.0 THEN 'shed load now' ELSE 'reduce load' END AS action
FROM runs WHERE high GROUP BY meter_id, run
"""
