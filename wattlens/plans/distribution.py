"""Distribution jobs: per-meter statistics, z-score flags, histograms, box plots, densities, smoothing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.functions.parse import clean_double
from wattlens.functions.rules import load_label
from wattlens.operators import stats
from wattlens.operators.windows import centered_mean
from wattlens.plans.common import SERIES_CTE, meter_series
from wattlens.sources.sinks import write_table
from wattlens.sources.tables import read_table

KEYS = ["meter_id"]

# Metric names of the distribution report, in report order.
REPORT_METRICS = ["N", "Mean", "Median", "Std Dev", "Min", "Max", "Q1", "Q3", "Anomalies", "Anomaly %"]

# Probabilities of the fleet-wide quantile report.
FLEET_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def meter_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meter n, mean, extremes, sample sd, median and interquartile range of hourly power."""
    s = stats.summary_stats(meter_series(spark, data_dir))
    return s.select("meter_id", "n", "mean", "max", "min", "sd", "median", (F.col("q3") - F.col("q1")).alias("iqr"))


def zscore_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly readings with their z-score against the meter and a flag beyond 3 sample sds."""
    return stats.zscores(meter_series(spark, data_dir)).select("meter_id", "ts", "power_kw", "z", "flag")


def distribution_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten metric rows per meter: N, mean, median, sd, extremes, quartiles and z-score anomalies.

    With ``out_dir`` the histogram, box-plot, density, centred-mean and
    downsampled side tables are written as well.
    """
    series = meter_series(spark, data_dir)
    flagged = stats.zscores(series)
    s = stats.summary_stats(series)
    anomalies = flagged.groupBy(*KEYS).agg(F.count_if("flag").cast("double").alias("anomalies"))
    wide = s.join(anomalies, KEYS)
    values = [
        F.col("n").cast("double"),
        F.col("mean"),
        F.col("median"),
        F.col("sd"),
        F.col("min"),
        F.col("max"),
        F.col("q1"),
        F.col("q3"),
        F.col("anomalies"),
        F.col("anomalies") * 100.0 / F.col("n"),
    ]
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in zip(REPORT_METRICS, values)])
    report = wide.select(*KEYS, F.explode(entries).alias("_e")).select(*KEYS, "_e.metric", "_e.value")
    if out_dir:
        write_table(stats.histogram(series, bins=60), os.path.join(out_dir, "histogram"))
        write_table(stats.boxplot_stats(series), os.path.join(out_dir, "boxplot"))
        write_table(stats.kernel_density(series), os.path.join(out_dir, "density"))
        write_table(centered_mean(series), os.path.join(out_dir, "centered_mean"))
        write_table(stats.downsample_even(series), os.path.join(out_dir, "downsampled"))
    return report


def power_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meter 60-bin equal-width histogram between the meter's minimum and maximum."""
    return stats.histogram(meter_series(spark, data_dir), bins=60)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meter Tukey hinges, median, whiskers and outlier count."""
    return stats.boxplot_stats(meter_series(spark, data_dir))


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meter Gaussian kernel density on 512 even points from the minimum to the maximum."""
    return stats.kernel_density(meter_series(spark, data_dir))


def load_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter, readings and share in each load band that occurs."""
    return stats.label_mix(meter_series(spark, data_dir), load_label(F.col("power_kw")))


def approx_fleet_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of hourly power over all meters (rank error at most N / accuracy)."""
    series = meter_series(spark, data_dir)
    q = series.agg(F.percentile_approx("power_kw", FLEET_PROBABILITIES, accuracy).alias("q"))
    probs = F.array(*[F.lit(p) for p in FLEET_PROBABILITIES])
    return q.select(F.arrays_zip(probs.alias("p"), F.col("q").alias("value")).alias("z")).select(
        F.explode("z").alias("e")
    ).select(F.col("e.p").alias("p"), F.col("e.value").alias("value"))


def centered_moving_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred moving mean of each meter's hourly power with window ``max(1, n // 200)``."""
    return centered_mean(meter_series(spark, data_dir)).select("meter_id", "ts", "power_kw", "w", "smooth")


def downsample_even(spark: SparkSession, data_dir: str, k: int = 5000) -> DataFrame:
    """Per meter, at most ``k`` evenly spaced readings for display."""
    return stats.downsample_even(meter_series(spark, data_dir), k=k).select("meter_id", "idx", "ts", "power_kw")


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meter count, mean, extremes and sample sd of the raw feed rows complete in every column."""
    feed = read_table(spark, data_dir, "interval_readings")
    complete = feed.where(clean_double(F.col("power_kw")).isNotNull())
    for name in feed.columns:
        complete = complete.where(F.col(name).isNotNull())
    return complete.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("power_kw").alias("mean"),
        F.max("power_kw").alias("max"),
        F.min("power_kw").alias("min"),
        F.stddev_samp("power_kw").alias("sd"),
    )


METER_STATS_SQL = SERIES_CTE + """
SELECT meter_id, count(*) AS n, avg(power_kw) AS mean, max(power_kw) AS max, min(power_kw) AS min,
       stddev_samp(power_kw) AS sd, quantile_cont(power_kw, 0.5) AS median,
       quantile_cont(power_kw, 0.75) - quantile_cont(power_kw, 0.25) AS iqr
FROM series GROUP BY meter_id
"""

ZSCORE_FLAGS_SQL = SERIES_CTE + """,
m AS (SELECT meter_id, avg(power_kw) AS mu, stddev_samp(power_kw) AS sd FROM series GROUP BY meter_id),
z AS (
  SELECT s.meter_id, s.ts, s.power_kw,
         CASE WHEN m.sd IS NOT NULL AND m.sd <> 0 THEN (s.power_kw - m.mu) / m.sd END AS z
  FROM series s JOIN m USING (meter_id)
)
SELECT meter_id, ts, power_kw, z, coalesce(abs(z) > 3, false) AS flag FROM z
"""

DISTRIBUTION_REPORT_SQL = "WITH flags AS (" + ZSCORE_FLAGS_SQL + "), " + SERIES_CTE.strip()[len("WITH "):] + """,
agg AS (
  SELECT meter_id, count(*) AS n, avg(power_kw) AS mean, quantile_cont(power_kw, 0.5) AS median,
         stddev_samp(power_kw) AS sd, min(power_kw) AS mn, max(power_kw) AS mx,
         quantile_cont(power_kw, 0.25) AS q1, quantile_cont(power_kw, 0.75) AS q3
  FROM series GROUP BY meter_id
),
an AS (SELECT meter_id, sum(CASE WHEN flag THEN 1 ELSE 0 END)::DOUBLE AS anomalies FROM flags GROUP BY meter_id),
w AS (SELECT * FROM agg JOIN an USING (meter_id))
SELECT meter_id, metric, value FROM (
  SELECT meter_id, 'N' AS metric, n::DOUBLE AS value FROM w UNION ALL
  SELECT meter_id, 'Mean', mean FROM w UNION ALL
  SELECT meter_id, 'Median', median FROM w UNION ALL
  SELECT meter_id, 'Std Dev', sd FROM w UNION ALL
  SELECT meter_id, 'Min', mn FROM w UNION ALL
  SELECT meter_id, 'Max', mx FROM w UNION ALL
  SELECT meter_id, 'Q1', q1 FROM w UNION ALL
  SELECT meter_id, 'Q3', q3 FROM w UNION ALL
  SELECT meter_id, 'Anomalies', anomalies FROM w UNION ALL
  SELECT meter_id, 'Anomaly %', anomalies * 100.0 / n FROM w
)
"""

POWER_HISTOGRAM_SQL = SERIES_CTE + """,
r AS (SELECT meter_id, min(power_kw) AS lo, max(power_kw) AS hi, count(*) AS n FROM series GROUP BY meter_id),
b AS (
  SELECT s.meter_id,
         CASE WHEN r.hi = r.lo THEN 0 ELSE least(59, CAST(floor((s.power_kw - r.lo) / ((r.hi - r.lo) / 60)) AS INTEGER)) END AS bin
  FROM series s JOIN r USING (meter_id)
),
c AS (SELECT meter_id, bin, count(*) AS cnt FROM b GROUP BY 1, 2),
sk AS (
  SELECT meter_id, lo, hi, unnest(CASE WHEN hi = lo THEN [0] ELSE range(0, 60) END) AS bin FROM r
)
SELECT sk.meter_id, CAST(sk.bin AS INTEGER) AS bin, sk.lo + sk.bin * ((sk.hi - sk.lo) / 60) AS lower,
       sk.lo + (sk.bin + 1) * ((sk.hi - sk.lo) / 60) AS upper, coalesce(c.cnt, 0)::BIGINT AS count
FROM sk LEFT JOIN c ON sk.meter_id = c.meter_id AND sk.bin = c.bin
"""

BOXPLOT_STATS_SQL = SERIES_CTE + """,
rk AS (SELECT meter_id, power_kw AS x, row_number() OVER (PARTITION BY meter_id ORDER BY power_kw) AS r,
              count(*) OVER (PARTITION BY meter_id) AS n FROM series),
h AS (SELECT DISTINCT meter_id, n, floor((n + 3) / 2) / 2 AS h FROM rk),
hinges AS (
  SELECT h.meter_id,
    (max(CASE WHEN rk.r = floor(h.h) THEN x END) + max(CASE WHEN rk.r = ceil(h.h) THEN x END)) / 2 AS lower_hinge,
    (max(CASE WHEN rk.r = floor((h.n + 1) / 2) THEN x END) + max(CASE WHEN rk.r = ceil((h.n + 1) / 2) THEN x END)) / 2 AS median,
    (max(CASE WHEN rk.r = h.n + 1 - floor(h.h) THEN x END) + max(CASE WHEN rk.r = h.n + 1 - ceil(h.h) THEN x END)) / 2 AS upper_hinge
  FROM rk JOIN h USING (meter_id) GROUP BY h.meter_id
)
SELECT hinges.meter_id, lower_hinge, median, upper_hinge,
  min(CASE WHEN x >= lower_hinge - 1.5 * (upper_hinge - lower_hinge) THEN x END) AS low_whisker,
  max(CASE WHEN x <= upper_hinge + 1.5 * (upper_hinge - lower_hinge) THEN x END) AS high_whisker,
  sum(CASE WHEN x < lower_hinge - 1.5 * (upper_hinge - lower_hinge) OR x > upper_hinge + 1.5 * (upper_hinge - lower_hinge) THEN 1 ELSE 0 END)::BIGINT AS outliers
FROM rk JOIN hinges USING (meter_id)
GROUP BY hinges.meter_id, lower_hinge, median, upper_hinge
"""

KERNEL_DENSITY_SQL = SERIES_CTE + """,
m AS (
  SELECT meter_id, count(*) AS n, stddev_samp(power_kw) AS sd,
         quantile_cont(power_kw, 0.75) - quantile_cont(power_kw, 0.25) AS iqr,
         min(power_kw) AS lo, max(power_kw) AS hi, arg_min(power_kw, idx) AS first_x
  FROM series GROUP BY meter_id
),
bw AS (
  SELECT *, 0.9 * (CASE WHEN least(sd, iqr / 1.34) <> 0 THEN least(sd, iqr / 1.34)
                        WHEN sd <> 0 THEN sd WHEN abs(first_x) <> 0 THEN abs(first_x) ELSE 1.0 END) * pow(n, -0.2) AS h
  FROM m WHERE n >= 2 AND hi > lo
),
grid AS (SELECT meter_id, n, h, j, lo + j * (hi - lo) / 511 AS x FROM bw, range(0, 512) t(j))
SELECT g.meter_id, CAST(g.j AS INTEGER) AS j, g.x,
       sum(exp(-pow((g.x - s.power_kw) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN series s USING (meter_id)
GROUP BY g.meter_id, g.j, g.x, g.n, g.h
"""

LOAD_BAND_MIX_SQL = SERIES_CTE + """,
l AS (SELECT meter_id, CASE WHEN power_kw >= 4.0 THEN 'CRITICAL' WHEN power_kw >= 2.5 THEN 'HIGH'
                           WHEN power_kw <= 0.3 THEN 'LOW' ELSE 'NORMAL' END AS label FROM series),
c AS (SELECT meter_id, label, count(*) AS readings FROM l GROUP BY 1, 2)
SELECT meter_id, label, readings, readings / sum(readings) OVER (PARTITION BY meter_id) AS share FROM c
"""

CENTERED_MOVING_MEAN_SQL = SERIES_CTE + """,
n AS (SELECT meter_id, count(*) AS n, greatest(1, floor(count(*) / 200))::INTEGER AS w FROM series GROUP BY meter_id)
SELECT s.meter_id, s.ts, s.power_kw, n.w,
  CASE WHEN s.idx - floor((n.w - 1) / 2) >= 0 AND s.idx + floor(n.w / 2) <= n.n - 1 THEN
    (SELECT avg(t.power_kw) FROM series t WHERE t.meter_id = s.meter_id
       AND t.idx BETWEEN s.idx - floor((n.w - 1) / 2) AND s.idx + floor(n.w / 2)) END AS smooth
FROM series s JOIN n USING (meter_id)
"""

DOWNSAMPLE_EVEN_SQL = SERIES_CTE + """,
n AS (SELECT meter_id, count(*) AS n, least(5000, count(*)) AS k FROM series GROUP BY meter_id),
picks AS (
  SELECT meter_id, CASE WHEN k = 1 THEN 0 ELSE (j * (n - 1)) // (k - 1) END AS idx
  FROM n, range(0, 5000) t(j) WHERE j < k
)
SELECT DISTINCT s.meter_id, s.idx, s.ts, s.power_kw FROM series s JOIN picks USING (meter_id, idx)
"""

TABLE_STATS_SQL = """
SELECT meter_id, count(*) AS count, avg(power_kw) AS mean, max(power_kw) AS max, min(power_kw) AS min,
       stddev_samp(power_kw) AS sd
FROM interval_readings
WHERE interval_id IS NOT NULL AND meter_id IS NOT NULL AND ts IS NOT NULL AND power_kw IS NOT NULL
  AND voltage_v IS NOT NULL AND received_at IS NOT NULL AND NOT isnan(power_kw)
GROUP BY meter_id
"""
