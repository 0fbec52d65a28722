"""Clean inputs read from a folder of raw tables, shared by all jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.operators.features import build_features, filled_signal
from signalcast.sources.prices import load_prices
from signalcast.sources.signal import latest_signal_values, load_signal
from signalcast.session import materialize
from signalcast.sources.tables import read_table


def raw_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "signal_points")


def raw_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_points")


def signal_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed signal rows whose time reads, repeats kept."""
    return load_signal(raw_signal(spark, tables_dir))


def clean_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current signal value per (series_id, ts)."""
    return latest_signal_values(signal_rows(spark, tables_dir))


def clean_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current price per (series_id, ts)."""
    return load_prices(raw_prices(spark, tables_dir))


def clean_signal_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean signal written once as a table, for jobs that read it several times."""
    return materialize(spark, clean_signal(spark, tables_dir), "clean_signal")


def feature_table(spark: SparkSession, tables_dir: str, **kwargs) -> DataFrame:
    """The feature table of the signal and price feeds in ``tables_dir``.

    The aligned and the filled rows are written as intermediate tables, because the
    block-wise ordering reads each of them several times.
    """
    return build_features(
        clean_signal(spark, tables_dir),
        clean_prices(spark, tables_dir),
        stage=lambda df, name: materialize(spark, df, name),
        **kwargs,
    )


def feature_table_written(spark: SparkSession, tables_dir: str, **kwargs) -> DataFrame:
    """The feature table written once, for jobs that read it more than once."""
    return materialize(spark, feature_table(spark, tables_dir, **kwargs), "features")


def filled_clean_signal(spark: SparkSession, tables_dir: str, **kwargs) -> DataFrame:
    """Clean signal with ``x`` filled and ``position`` set; series without values are left out."""
    filled = filled_signal(clean_signal_table(spark, tables_dir).select("series_id", "ts", "data"), **kwargs)
    return filled.filter(F.col("x").isNotNull())


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as an independent
# statement of the cleaning and feature rules.  Each constant is a list of WITH-clause entries.
CLEAN_SIGNAL_CTES = r"""
trimmed_signal AS (
  SELECT series_id, obs_date, data, ingested_at,
         regexp_replace(obs_date, '^\s+|\s+$', '', 'g') AS t,
         regexp_replace(data, '^\s+|\s+$', '', 'g') AS v
  FROM signal_points
),
typed_signal AS (
  SELECT *,
    CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
              AND (length(t) = 10 OR (substr(t, 12, 2) < '24' AND substr(t, 15, 2) < '60'
                                      AND substr(t, 18, 2) < '60'))
         THEN try_strptime(substr(t, 1, 10), '%Y-%m-%d')
              + to_microseconds(CASE WHEN length(t) > 10 THEN
                    CAST(substr(t, 12, 2) AS BIGINT) * 3600000000
                    + CAST(substr(t, 15, 2) AS BIGINT) * 60000000
                    + CAST(round(CAST(substr(t, 18) AS DECIMAL(8, 6)) * 1000000) AS BIGINT)
                  ELSE 0 END)
    END AS ts,
    CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(v AS DOUBLE) END AS value_raw
  FROM trimmed_signal
),
parsed_signal AS (
  SELECT series_id, obs_date, data, ingested_at, ts,
         CASE WHEN isinf(value_raw) OR isnan(value_raw) THEN NULL ELSE value_raw END AS value,
         CASE WHEN ts IS NULL THEN 'bad_date'
              WHEN v IS NOT NULL AND v <> '' AND v NOT IN ('NA', 'NaN', 'nan', 'null', 'NULL', 'N/A')
                   AND NOT regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN 'bad_value' END AS reason
  FROM typed_signal
),
signal_rows AS (
  SELECT series_id, ts, value AS data, ingested_at FROM parsed_signal WHERE ts IS NOT NULL
),
clean_signal AS (
  SELECT series_id, ts, data, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, ts
                                 ORDER BY ingested_at DESC, data DESC NULLS LAST) AS rn
    FROM signal_rows) WHERE rn = 1
)"""

CLEAN_PRICES_CTES = r"""
typed_prices AS (
  SELECT series_id, ts, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, ingested_at
  FROM price_points
),
clean_prices AS (
  SELECT series_id, ts, price, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, ts
                                 ORDER BY ingested_at DESC, price DESC NULLS LAST) AS rn
    FROM typed_prices) WHERE rn = 1
)"""

FEATURE_TABLE_CTES = r"""
filled AS (
  SELECT series_id, ts, data, coalesce(
      last_value(data IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(data IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    ) AS x
  FROM clean_signal
),
lagged AS (
  SELECT series_id, ts, x,
    lag(x, 1) OVER w AS data_lag1, lag(x, 2) OVER w AS data_lag2, lag(x, 3) OVER w AS data_lag3,
    lag(x, 4) OVER w AS data_lag4, lag(x, 5) OVER w AS data_lag5,
    avg(x) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rmean,
    stddev_samp(x) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rstd,
    count(x) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rcount,
    row_number() OVER w - 1 AS position
  FROM filled WHERE x IS NOT NULL
  WINDOW w AS (PARTITION BY series_id ORDER BY ts)
),
signal_features AS (
  SELECT series_id, ts, x, position, data_lag1, data_lag2, data_lag3, data_lag4, data_lag5,
    data_lag1 - data_lag2 AS data_change_prev_day,
    CASE WHEN data_lag1 = 0 THEN (CASE WHEN x > 0 THEN 'inf'::DOUBLE WHEN x < 0 THEN '-inf'::DOUBLE END)
         ELSE x / data_lag1 - 1 END AS data_pct_change,
    CASE WHEN rcount = 5 THEN rmean END AS data_rolling_mean,
    CASE WHEN rcount = 5 THEN rstd END AS data_rolling_std
  FROM lagged
),
aligned AS (
  SELECT f.*, p.price FROM signal_features f JOIN clean_prices p USING (series_id, ts)
),
targeted AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS row_id,
         price - lag(price) OVER (PARTITION BY series_id ORDER BY ts) AS price_change
  FROM aligned
),
feature_table AS (
  SELECT series_id, row_id, ts, x AS data, data_lag1, data_lag2, data_lag3, data_lag4, data_lag5,
         data_change_prev_day, data_pct_change, data_rolling_mean, data_rolling_std, price, price_change
  FROM targeted
  WHERE data_lag5 IS NOT NULL AND data_change_prev_day IS NOT NULL AND data_pct_change IS NOT NULL
    AND data_rolling_mean IS NOT NULL AND data_rolling_std IS NOT NULL AND price IS NOT NULL
    AND price_change IS NOT NULL
)"""


def with_ctes(*blocks: str) -> str:
    """Joins WITH-clause entries into one ``WITH`` prefix."""
    return "WITH " + ",\n".join(b.strip() for b in blocks) + "\n"


FEATURE_TABLE_SQL = with_ctes(CLEAN_SIGNAL_CTES, CLEAN_PRICES_CTES, FEATURE_TABLE_CTES) + (
    "SELECT * FROM feature_table"
)
