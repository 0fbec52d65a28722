"""Analysis and data-quality jobs over the feature table and the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalcast.operators import quality, stats
from signalcast.operators.features import FEATURE_COLUMNS
from signalcast.plans import inputs
from signalcast.plans.features import ROWS_PER_BLOCK
from signalcast.plans.forecasts import DENSITY_SQL_TEMPLATE, HISTOGRAM_SQL_TEMPLATE
from signalcast.session import materialize

TARGET = "price_change"
TARGET_BINS = 80
DENSITY_POINTS = 200
CORRELATION_COLUMNS = [*FEATURE_COLUMNS, TARGET]
# The exploration's small matrix: the target, the previous change and the percent change.
EDA_COLUMNS = [TARGET, "data_change_prev_day", "data_pct_change"]
TARGET_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99)


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.feature_table_written(spark, tables_dir, rows_per_block=ROWS_PER_BLOCK)


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair among the nine features and the target."""
    return stats.correlation_pairs(_features(spark, tables_dir), CORRELATION_COLUMNS)


def eda_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exploration's 3x3 correlation of price change, previous change and percent change."""
    return stats.correlation_pairs(_features(spark, tables_dir), EDA_COLUMNS)


def target_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width 80-bin histogram of the price change over all series."""
    return stats.histogram(_features(spark, tables_dir), [], TARGET, TARGET_BINS)


def target_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of the price change over all series, scaled to the 80-bin histogram."""
    return stats.kernel_density(
        _features(spark, tables_dir), [], TARGET, points=DENSITY_POINTS, bins=TARGET_BINS
    )


def target_summary_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, spread, extremes and exact quartiles of each series' price change."""
    return stats.describe(_features(spark, tables_dir), ["series_id"], TARGET)


def approx_target_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price-change quantiles per series from bounded sketches."""
    return stats.approx_quantiles(_features(spark, tables_dir), ["series_id"], TARGET, TARGET_PROBABILITIES)


def change_correlation_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, how the signal's previous change moves with the price change, and the fitted line."""
    fit = stats.line_fit(_features(spark, tables_dir), ["series_id"], "data_change_prev_day", TARGET)
    return fit.select("series_id", "n", fit["r"].alias("corr"), "slope", "intercept")


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, rows that arrived more than two days after their time, and the worst delay."""
    return quality.late_arrivals(inputs.signal_rows(spark, tables_dir))


def duplicate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, times delivered more than once, split into re-sends and corrections."""
    return quality.duplicate_observations(inputs.signal_rows(spark, tables_dir))


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, the observed range, the number of times and how many carry no value."""
    return quality.series_coverage(inputs.clean_signal(spark, tables_dir))


def calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, calendar days without observations between its first and last day."""
    return quality.calendar_gaps(
        inputs.clean_signal(spark, tables_dir),
        rows_per_block=ROWS_PER_BLOCK,
        stage=lambda df: materialize(spark, df, "observed_days"),
    )


def price_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, missing, NaN, repeated and corrected rows of the price feed."""
    return quality.price_quality(inputs.raw_prices(spark, tables_dir))


# Reference SQL (DuckDB) over the raw tables, compared with these jobs by the tests.
_FEATURES_SQL = inputs.with_ctes(inputs.CLEAN_SIGNAL_CTES, inputs.CLEAN_PRICES_CTES, inputs.FEATURE_TABLE_CTES)


def _pairs_sql(cols: list[str]) -> str:
    finite = {c: f"CASE WHEN isfinite({c}) THEN {c} END" for c in cols}
    parts = []
    for a in cols:
        for b in cols:
            x, y = finite[a], finite[b]
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({y}, {x}) AS n_pairs, "
                f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
                f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS corr "
                "FROM feature_table"
            )
    return _FEATURES_SQL + "\nUNION ALL\n".join(parts)


FEATURE_CORRELATIONS_SQL = _pairs_sql(CORRELATION_COLUMNS)
EDA_CORRELATIONS_SQL = _pairs_sql(EDA_COLUMNS)
TARGET_HISTOGRAM_SQL = _FEATURES_SQL.rstrip() + HISTOGRAM_SQL_TEMPLATE.format(
    keys="g", keys_out="", col="price_change", source="(SELECT 0 AS g, * FROM feature_table)", bins=80
)
TARGET_DENSITY_SQL = _FEATURES_SQL.rstrip() + DENSITY_SQL_TEMPLATE.format(
    keys="g", keys_out="", col="price_change", source="(SELECT 0 AS g, * FROM feature_table)", bins=80
)
TARGET_SUMMARY_BY_SERIES_SQL = _FEATURES_SQL + """
SELECT series_id, count(*) AS count, avg(price_change) AS mean, stddev_samp(price_change) AS std,
       min(price_change) AS min, quantile_cont(price_change, 0.25) AS q1,
       quantile_cont(price_change, 0.5) AS median, quantile_cont(price_change, 0.75) AS q3,
       max(price_change) AS max
FROM feature_table GROUP BY series_id"""
CHANGE_CORRELATION_BY_SERIES_SQL = _FEATURES_SQL + """
SELECT series_id, count(*) AS n,
       CASE WHEN count(*) >= 2 AND regr_sxx(price_change, data_change_prev_day) > 0
                 AND regr_syy(price_change, data_change_prev_day) > 0
            THEN regr_sxy(price_change, data_change_prev_day)
                 / sqrt(regr_sxx(price_change, data_change_prev_day) * regr_syy(price_change, data_change_prev_day))
       END AS corr,
       CASE WHEN count(*) >= 2 AND regr_sxx(price_change, data_change_prev_day) > 0
            THEN regr_slope(price_change, data_change_prev_day) END AS slope,
       CASE WHEN count(*) >= 2 AND regr_sxx(price_change, data_change_prev_day) > 0
            THEN regr_intercept(price_change, data_change_prev_day) END AS intercept
FROM feature_table GROUP BY series_id"""
LATE_ARRIVAL_REPORT_SQL = inputs.with_ctes(inputs.CLEAN_SIGNAL_CTES) + """
SELECT series_id, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 2 * 86400 * 1000000::BIGINT) AS late_rows,
       floor(max(epoch_us(ingested_at) - epoch_us(ts)) / 1000000)::BIGINT AS max_delay_seconds
FROM signal_rows GROUP BY series_id"""
DUPLICATE_OBSERVATIONS_SQL = inputs.with_ctes(inputs.CLEAN_SIGNAL_CTES) + """
SELECT series_id, count(*) FILTER (WHERE r > 1) AS repeated_times,
       sum(r - d)::BIGINT AS resend_rows, sum(d - 1)::BIGINT AS correction_rows
FROM (SELECT series_id, ts, count(*) AS r,
             count(DISTINCT (coalesce(data::VARCHAR, '<null>'), ingested_at)) AS d
      FROM signal_rows GROUP BY series_id, ts)
GROUP BY series_id"""
SERIES_COVERAGE_SQL = inputs.with_ctes(inputs.CLEAN_SIGNAL_CTES) + """
SELECT series_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_times,
       count(*) FILTER (WHERE data IS NULL) AS n_missing
FROM clean_signal GROUP BY series_id"""
CALENDAR_GAPS_SQL = inputs.with_ctes(inputs.CLEAN_SIGNAL_CTES) + """
SELECT series_id, count(*) AS n_days, count(*) FILTER (WHERE diff > 1) AS n_gaps,
       coalesce(sum(diff - 1) FILTER (WHERE diff > 1), 0)::BIGINT AS missing_days,
       max(diff)::BIGINT AS longest_gap_days
FROM (SELECT series_id, day, day - lag(day) OVER (PARTITION BY series_id ORDER BY day) AS diff
      FROM (SELECT DISTINCT series_id, CAST(ts AS DATE) AS day FROM clean_signal))
GROUP BY series_id"""
PRICE_QUALITY_REPORT_SQL = """
WITH exact AS (
  SELECT series_id, ts, price, ingested_at, count(*) AS c FROM price_points GROUP BY ALL
),
per_time AS (
  SELECT series_id, ts, sum(c) AS r, count(*) AS d,
         sum(CASE WHEN isnan(price) THEN c ELSE 0 END) AS nan_rows,
         sum(CASE WHEN price IS NULL THEN c ELSE 0 END) AS null_rows
  FROM exact GROUP BY series_id, ts
)
SELECT series_id, sum(r)::BIGINT AS n_rows, sum(nan_rows)::BIGINT AS n_nan, sum(null_rows)::BIGINT AS n_null,
       count(*) AS n_times, sum(r - d)::BIGINT AS resend_rows, sum(d - 1)::BIGINT AS correction_rows
FROM per_time GROUP BY series_id"""
