"""DuckDB reference queries for each stream's expected output once all input is processed."""

from monthwise.plans.etl.sql import LOADED_TABLES, NIGHTLY_REFRESH, WATCHLIST_TABLES
from monthwise.plans.research.sql import deltas_sql
from monthwise.plans.sql import CLOSES, OBSERVATIONS, RESPONSES

STREAM_REFRESH_TABLES = NIGHTLY_REFRESH

STREAM_LANDING_TO_DATABASE = WATCHLIST_TABLES

STREAM_LOAD_FILES = LOADED_TABLES

STREAM_DEDUPE_PRICES = """
SELECT DISTINCT ticker, trade_date, close_price FROM daily_prices WHERE isfinite(close_price)"""

STREAM_MONTH_TO_DATE = f"""
WITH {CLOSES},
latest AS (FROM closes QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker))
SELECT l.ticker, l.trade_date AS latest_date, l.close_price AS latest_close,
       max(b.trade_date) AS base_date,
       l.close_price / nullif(arg_max(b.close_price, b.trade_date), 0) - 1 AS month_to_date
FROM latest l
LEFT JOIN closes b ON b.ticker = l.ticker AND b.trade_date < date_trunc('month', l.trade_date)
GROUP BY l.ticker, l.trade_date, l.close_price"""

STREAM_LABOUR_DELTAS = f"""
WITH {OBSERVATIONS},
levels AS (SELECT series_id, period_date AS ym, obs_value AS level FROM current_values)
{deltas_sql("series_id", "levels")}"""

STREAM_RESPONSE_HEALTH = f"""
WITH {RESPONSES}
SELECT fetched_at::DATE AS fetch_date, count(*) AS n_responses, count(problem) AS n_failed,
       count(problem) / count(*) AS failed_share
FROM responses GROUP BY ALL"""
