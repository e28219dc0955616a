"""DuckDB reference queries for the expected output of the ingest, load and export jobs."""

from monthwise.plans.sql import (
    CLOSES,
    CSV_LINES,
    OBSERVATIONS,
    STORED,
    stack_tables_sql,
)

_TRADING_PERIOD = "trade_date >= DATE '1999-01-01' AND trade_date < DATE '2025-06-17'"

_LABOUR_BATCHES = f"""{OBSERVATIONS},
headline_batch AS (
    SELECT period_date, obs_value AS unemployment_rate FROM current_values
    WHERE series_id = 'LNS14000000' AND year(period_date) BETWEEN 2000 AND 2100),
sector_batch AS (
    SELECT period_date, series_id AS sector_code, coalesce(sector_name, series_id) AS sector_name,
           obs_value AS employment_thousands
    FROM current_values LEFT JOIN sector_labels ON series_id = sector_labels.sector_code
    WHERE series_id <> 'LNS14000000' AND year(period_date) BETWEEN 2000 AND 2100)"""

_EQUITY_BATCH = f"""
equity_batch AS (
    SELECT *, adj_close / nullif(lag(adj_close) OVER (
                  PARTITION BY ticker ORDER BY period_date), 0) - 1 AS monthly_return
    FROM (SELECT last_day(trade_date) AS period_date, ticker,
                 arg_max(close_price, trade_date) AS adj_close
          FROM closes WHERE {_TRADING_PERIOD} GROUP BY ALL))"""

_INGESTED = f"""{STORED}, {_LABOUR_BATCHES}, {CLOSES}, {_EQUITY_BATCH},
ingested AS ({stack_tables_sql("equity_batch", "headline_batch", "sector_batch")})"""

_LOADED = f"""{STORED}, {CSV_LINES},
verdicts AS (
    SELECT file_id, files.table_name,
           CASE WHEN files.table_name IS NULL THEN 'skipped'
                WHEN NOT header_ok THEN 'bad_header'
                WHEN count(DISTINCT (series_key, period_date)) FILTER (
                         measure IS NOT NULL AND series_key IS NOT NULL AND period_date IS NOT NULL
                     ) < count(measure) THEN 'bad_keys'
                WHEN count(measure) = 0 THEN 'no_rows'
                ELSE 'loaded' END AS outcome,
           count(line_no) FILTER (header_ok) AS rows_read,
           count(line_no) FILTER (header_ok AND measure IS NULL) AS rows_dropped
    FROM files LEFT JOIN lines USING (file_id) GROUP BY file_id, files.table_name, header_ok),
versions AS (
    SELECT *, NULL::BIGINT AS file_id FROM stored
    UNION ALL BY NAME
    SELECT * EXCLUDE (line_no, line_text) FROM lines
    WHERE measure IS NOT NULL
      AND file_id IN (SELECT file_id FROM verdicts WHERE outcome = 'loaded')),
loaded AS (
    SELECT * EXCLUDE (file_id) FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY table_name, series_key, period_date ORDER BY file_id DESC NULLS LAST) = 1)"""

SERIES_FLATTEN = f"WITH {OBSERVATIONS} SELECT * EXCLUDE (fetched_at) FROM observations"

DAILY_PRICE_SCAN = f"""
WITH {CLOSES}
SELECT * FROM closes
WHERE {_TRADING_PERIOD} AND (ticker = '^GSPC' OR ticker IN (SELECT ticker FROM etf_universe))"""

UNPIVOT_PRICES = """
SELECT panel_id, trade_date, upper(heading[7:]) AS ticker, price
FROM (UNPIVOT price_panels ON COLUMNS('^close_') INTO NAME heading VALUE price)
WHERE NOT isnan(price)"""

DAILY_RETURNS = f"""
WITH {CLOSES}
SELECT ticker, trade_date, close_price, lag(trade_date) OVER days AS previous_date,
       close_price / nullif(lag(close_price) OVER days, 0) - 1 AS daily_return
FROM closes WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)"""

MONTH_END_QUOTES = f"""
WITH {CLOSES}
SELECT ticker, last_day(trade_date) AS period_date, trade_date, download_id, close_price,
       (last_day(trade_date) - trade_date)::INT AS days_early
FROM closes QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker, period_date)"""

INGEST_HEADLINE = f"WITH {_LABOUR_BATCHES} SELECT * FROM headline_batch"

INGEST_SECTORS = f"WITH {_LABOUR_BATCHES} SELECT * FROM sector_batch"

INGEST_EQUITIES = f"WITH {CLOSES}, {_EQUITY_BATCH} SELECT * FROM equity_batch"

INGEST_EQUITIES_WIDE = f"""
WITH closes AS (
    SELECT ticker, trade_date, price AS close_price FROM ({UNPIVOT_PRICES}) WHERE isfinite(price)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY panel_id DESC, price DESC) = 1),
{_EQUITY_BATCH}
SELECT * FROM equity_batch"""


def panel_refresh_sql(cell_predicate: str) -> str:
    """Build the panel refresh report query for tickers with a cell matching ``cell_predicate``."""
    return f"""
WITH batch AS ({INGEST_EQUITIES_WIDE}),
listed AS (
    SELECT upper(heading[7:]) AS ticker, count(DISTINCT panel_id) AS n_panels,
           min(panel_id) AS first_panel_id, max(panel_id) AS last_panel_id
    FROM price_panels UNPIVOT INCLUDE NULLS (price FOR heading IN (COLUMNS('^close_')))
    WHERE {cell_predicate} GROUP BY ALL),
afterwards AS (
    SELECT *, 'inserted' AS fate FROM batch ANTI JOIN equities_monthly USING (ticker, period_date)
    UNION ALL BY NAME
    SELECT *, 'updated' AS fate FROM batch SEMI JOIN equities_monthly USING (ticker, period_date)
    UNION ALL BY NAME
    SELECT * FROM equities_monthly ANTI JOIN batch USING (ticker, period_date))
SELECT listed.*, count(*) FILTER (fate = 'inserted') AS rows_inserted,
       count(*) FILTER (fate = 'updated') AS rows_updated,
       max(period_date) AS latest_date, arg_max(adj_close, period_date) AS latest_close
FROM listed LEFT JOIN afterwards USING (ticker) GROUP BY ALL"""


# Assumes that all of the table's files have the same columns.
REFRESH_FROM_PANEL_FILES = panel_refresh_sql("true")

LOADED_TABLES = f"WITH {_LOADED} SELECT * FROM loaded"

LOAD_EQUITIES = f"""
WITH {_LOADED}
SELECT period_date, series_key AS ticker, measure AS adj_close, monthly_return
FROM loaded WHERE table_name = 'equities_monthly'"""

LOAD_HEADLINE = f"""
WITH {_LOADED}
SELECT period_date, measure AS unemployment_rate
FROM loaded WHERE table_name = 'unemployment_headline'"""

LOAD_SECTORS = f"""
WITH {_LOADED}
SELECT period_date, series_key AS sector_code, sector_name, measure AS employment_thousands
FROM loaded WHERE table_name = 'employment_sector'"""

LOAD_ALL_TABLES = f"""
WITH {_LOADED},
applied AS (
    SELECT file_id, row_number() OVER (
               PARTITION BY table_name, series_key, period_date ORDER BY file_id NULLS FIRST
           ) AS turn
    FROM versions)
SELECT file_id, table_name AS target_table, outcome, rows_read, rows_dropped,
       count(*) FILTER (turn = 1) AS rows_inserted, count(*) FILTER (turn > 1) AS rows_updated
FROM verdicts LEFT JOIN applied USING (file_id) GROUP BY ALL"""

NIGHTLY_REFRESH = f"""
WITH {_INGESTED}
SELECT * FROM ingested
UNION ALL SELECT * FROM stored ANTI JOIN ingested USING (table_name, series_key, period_date)"""

WATCHLIST_TABLES = f"""
WITH {_INGESTED},
chosen AS (
    FROM ingested
    WHERE CASE table_name
          WHEN 'employment_sector' THEN series_key IN (SELECT sector_code FROM sector_labels)
          WHEN 'equities_monthly'
          THEN series_key = '^GSPC' OR series_key IN (SELECT ticker FROM etf_universe)
          ELSE true END)
SELECT * FROM chosen
UNION ALL SELECT * FROM stored ANTI JOIN chosen USING (table_name, series_key, period_date)"""

REFRESH_THROUGH_CSV = NIGHTLY_REFRESH

REFRESH_CHANGE_SET = f"""
WITH {_INGESTED},
fates AS (
    SELECT table_name, series_key,
           CASE WHEN s.measure IS NULL THEN 'inserted'
                WHEN i.measure IS NULL THEN 'untouched'
                WHEN i.measure <> s.measure OR i.sector_name IS DISTINCT FROM s.sector_name
                  OR (i.monthly_return IS NULL) <> (s.monthly_return IS NULL)
                  OR abs(i.monthly_return - s.monthly_return) > 1e-9 THEN 'changed'
                ELSE 'unchanged' END AS fate
    FROM ingested i FULL JOIN stored s USING (table_name, series_key, period_date))
SELECT table_name, series_key,
       count(*) FILTER (fate = 'inserted') AS n_inserted,
       count(*) FILTER (fate = 'changed') AS n_changed,
       count(*) FILTER (fate = 'unchanged') AS n_unchanged,
       count(*) FILTER (fate = 'untouched') AS n_untouched
FROM fates GROUP BY ALL"""

REFRESH_PRICES_ONLY = f"""
WITH {CLOSES},
batch AS (
    SELECT last_day(trade_date) AS period_date, ticker, arg_max(close_price, trade_date) AS price
    FROM closes GROUP BY ALL)
SELECT period_date, ticker, coalesce(price, adj_close) AS adj_close, monthly_return
FROM equities_monthly FULL JOIN batch USING (period_date, ticker)"""

REGISTER_TICKER_MONTHS = """
SELECT period_date, ticker, adj_close, monthly_return
FROM equities_monthly
FULL JOIN (SELECT DISTINCT last_day(trade_date) AS period_date, ticker FROM daily_prices)
USING (period_date, ticker)"""

SORTED_CSV_EXPORT = """
SELECT row_number() OVER (
           ORDER BY employment_sector.sector_name NULLS LAST, period_date, sector_code
       ) AS row_position,
       period_date, nullif(sector_code, '') AS sector_code, nullif(sector_name, '') AS sector_name,
       employment_thousands
FROM employment_sector"""

DATABASE_ROUND_TRIP = (
    "SELECT period_date, ticker, adj_close, monthly_return FROM equities_monthly"
)
