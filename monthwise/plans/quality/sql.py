"""DuckDB reference queries that define the expected output of the data quality reports."""

from monthwise.plans.sql import (
    ALL_MONTHS,
    CLOSES,
    COMMON_WINDOW,
    CSV_LINES,
    OBSERVATIONS,
    RESPONSES,
    STORED,
    month,
)

RESPONSE_STATUS = f"""
WITH {RESPONSES}
SELECT response_id, problem, CASE WHEN problem = 'failed' THEN status END AS status_text
FROM responses WHERE problem IS NOT NULL"""

OBSERVATION_AUDIT = f"""
WITH {OBSERVATIONS},
classed AS (
    SELECT response_id,
           CASE WHEN series_id IS NULL THEN 'no_series'
                WHEN period_date IS NULL THEN 'bad_period'
                WHEN obs_value IS NULL THEN 'bad_value'
                WHEN row_number() OVER (
                    PARTITION BY response_id, series_id, period_date, obs_value) > 1 THEN 'repeated'
                ELSE 'kept' END AS class
    FROM observations)
SELECT response_id, count(class) AS n_read,
       count(*) FILTER (class = 'no_series') AS n_no_series,
       count(*) FILTER (class = 'bad_period') AS n_bad_period,
       count(*) FILTER (class = 'bad_value') AS n_bad_value,
       count(*) FILTER (class = 'repeated') AS n_repeated,
       count(*) FILTER (class = 'kept') AS n_kept
FROM responses LEFT JOIN classed USING (response_id) WHERE problem IS NULL GROUP BY ALL"""

SERIES_VINTAGES = f"""
WITH {OBSERVATIONS},
changes AS (
    FROM (SELECT series_id, period_date, response_id, max(obs_value) AS obs_value
          FROM valid GROUP BY ALL)
    QUALIFY obs_value IS DISTINCT FROM lag(obs_value) OVER (
        PARTITION BY series_id, period_date ORDER BY response_id))
SELECT series_id, period_date, (row_number() OVER history)::INT AS vintage, obs_value,
       response_id AS from_response_id, lead(response_id) OVER history AS to_response_id,
       obs_value - lag(obs_value) OVER history AS revision
FROM changes WINDOW history AS (PARTITION BY series_id, period_date ORDER BY response_id)"""

POINT_IN_TIME_SERIES = f"""
WITH {OBSERVATIONS},
month_ends AS (
    SELECT last_day(unnest(generate_series(
               date_trunc('month', min(fetched_at)), max(fetched_at), INTERVAL 1 MONTH))) AS as_of
    FROM series_responses)
SELECT as_of, series_id, period_date AS latest_month, obs_value AS latest_value
FROM month_ends JOIN valid ON fetched_at::DATE <= as_of
QUALIFY row_number() OVER (
    PARTITION BY as_of, series_id
    ORDER BY period_date DESC, response_id DESC, obs_value DESC) = 1"""

DUPLICATE_KEYS = """
SELECT ticker, count(*) AS n_rows, count(*) - count(DISTINCT trade_date) AS extra_rows,
       count(*) - count(DISTINCT (download_id, trade_date)) AS extra_in_download,
       count(DISTINCT trade_date) FILTER (n_closes > 1) AS conflicting_days
FROM daily_prices
JOIN (SELECT ticker, trade_date,
             count(DISTINCT close_price) FILTER (isfinite(close_price)) AS n_closes
      FROM daily_prices GROUP BY ALL) USING (ticker, trade_date)
GROUP BY ticker"""

PRICE_RESTATEMENTS = """
WITH compared AS (
    SELECT *, lag(price) OVER (PARTITION BY ticker, trade_date ORDER BY download_id) AS earlier
    FROM (SELECT ticker, trade_date, download_id, max(close_price) AS price
          FROM daily_prices WHERE isfinite(close_price) AND close_price > 0 GROUP BY ALL))
SELECT ticker, download_id, count(earlier) AS days_compared,
       count(*) FILTER (price <> earlier) AS days_changed,
       median(price / earlier) FILTER (price <> earlier) AS median_ratio
FROM compared GROUP BY ticker, download_id HAVING days_changed > 0"""

CSV_FAULTY_LINES = f"""
WITH {CSV_LINES},
vetted AS (
    SELECT file_id, line_no,
           CASE WHEN measure IS NULL THEN 'no_measure'
                WHEN series_key IS NULL OR period_date IS NULL THEN 'null_key'
                WHEN count(measure) OVER (PARTITION BY file_id, series_key, period_date
                                          ORDER BY line_no) > 1 THEN 'repeated_key' END AS reason,
           line_text
    FROM lines)
SELECT * FROM vetted WHERE reason IS NOT NULL"""

ORDER_CHECK = f"""
WITH {CSV_LINES}
SELECT file_id, series_key AS ticker, count(*) AS n_dates,
       count(*) FILTER (period_date < before) AS n_descents, n_descents = 0 AS in_order
FROM (SELECT *, lag(period_date) OVER (PARTITION BY file_id, series_key ORDER BY line_no) AS before
      FROM lines
      WHERE table_name = 'equities_monthly' AND series_key IS NOT NULL AND period_date IS NOT NULL)
GROUP BY file_id, series_key"""

PROFILE_EQUITY_FILES = f"""
WITH {CSV_LINES},
marked AS (
    SELECT *, row_number() OVER (PARTITION BY file_id, series_key, period_date) > 1 AS is_repeat,
           max(period_date) OVER (PARTITION BY file_id, series_key ORDER BY line_no) AS peak
    FROM lines)
SELECT file_id, count(line_no) AS n_rows, len(header)::INT AS n_columns,
       coalesce(array_to_string(header, ','), '') AS column_names,
       count(DISTINCT series_key) AS n_tickers,
       min(period_date) AS first_date, max(period_date) AS last_date,
       count(*) FILTER (is_repeat) AS duplicate_rows,
       count(line_no) - count(monthly_return) AS null_returns,
       count(series_key) FILTER (period_date < peak) = 0 AS dates_sorted
FROM files LEFT JOIN marked USING (file_id)
WHERE files.table_name = 'equities_monthly' GROUP BY file_id, header"""

TABLE_OVERVIEW = f"""
WITH {COMMON_WINDOW},
layouts (table_name, n_columns, column_names) AS (VALUES
    ('equities_monthly', 4, 'period_date,ticker,adj_close,monthly_return'),
    ('unemployment_headline', 2, 'period_date,unemployment_rate'),
    ('employment_sector', 4, 'period_date,sector_code,sector_name,employment_thousands'))
SELECT table_name, count(period_date) AS n_rows, n_columns, column_names,
       count(DISTINCT series_key) AS n_series,
       {month("min(period_date)")} AS first_month, {month("max(period_date)")} AS last_month,
       (SELECT start_date FROM common_window) AS common_start,
       (SELECT end_date FROM common_window) AS common_end
FROM layouts LEFT JOIN stored USING (table_name) GROUP BY table_name, n_columns, column_names"""

SERIES_COVERAGE = f"""
WITH {COMMON_WINDOW}
SELECT table_name, series_key, min(period_date) AS first_date, max(period_date) AS last_date,
       count(*) AS n_rows, count(DISTINCT {month("period_date")}) AS n_months,
       date_diff('month', max(period_date), max(last_month))::INT AS months_behind
FROM stored JOIN coverage USING (table_name) GROUP BY ALL"""

MISSING_MONTHS = f"""
WITH {STORED},
present AS (SELECT DISTINCT table_name, series_key, {month("period_date")} AS ym FROM stored)
SELECT table_name, series_key, (ym + INTERVAL 1 MONTH)::DATE AS gap_start,
       (resumed - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', ym, resumed) - 1)::INT AS n_months
FROM (SELECT *, lead(ym) OVER (PARTITION BY table_name, series_key ORDER BY ym) AS resumed
      FROM present)
WHERE n_months > 0"""

SERIES_HEAD_AND_TAIL = """
SELECT ticker, side,
       (row_number() OVER (PARTITION BY ticker, side ORDER BY direction * epoch(period_date)))::INT
           AS place,
       period_date, adj_close, monthly_return
FROM equities_monthly, (VALUES ('head', 1, 8), ('tail', -1, 12)) sides (side, direction, n)
QUALIFY place <= n"""

NULL_PROFILE = """
WITH tickers AS (
    SELECT 'ticker' AS scope, ticker, count(*) AS n_rows,
           count(*) - count(monthly_return) AS null_returns,
           bool_and((monthly_return IS NULL) = (place = 1)) AS as_expected
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY period_date) AS place
          FROM equities_monthly)
    GROUP BY ticker)
SELECT * FROM tickers
UNION ALL
SELECT 'all', NULL, coalesce(sum(n_rows), 0)::BIGINT, coalesce(sum(null_returns), 0)::BIGINT,
       coalesce(bool_and(as_expected), true)
FROM tickers"""

STORED_RETURN_AUDIT = """
SELECT ticker, period_date, monthly_return, expected_return,
       CASE WHEN abs(monthly_return - expected_return) > 0.0001 THEN 'differs'
            WHEN monthly_return IS NULL AND expected_return IS NOT NULL THEN 'missing'
            WHEN expected_return IS NULL AND monthly_return IS NOT NULL THEN 'unexpected'
       END AS problem
FROM (SELECT *, adj_close / nullif(lag(adj_close) OVER (
                    PARTITION BY ticker ORDER BY period_date), 0) - 1 AS expected_return
      FROM equities_monthly)
WHERE problem IS NOT NULL"""

MAPPING_AUDIT = f"""
WITH {ALL_MONTHS},
known AS (
    SELECT ticker, ticker IN (SELECT ticker FROM etf_universe) AS is_listed,
           etf_sectors.sector_name IS NOT NULL AS is_mapped,
           ticker IN (SELECT ticker FROM prices) AS has_prices,
           coalesce(etf_sectors.sector_name, 'Manufacturing') AS sector_name
    FROM (SELECT ticker FROM etf_universe UNION SELECT ticker FROM etf_sectors
          UNION SELECT ticker FROM prices)
    LEFT JOIN etf_sectors USING (ticker))
SELECT known.*, count(employment_thousands) AS shared_months
FROM known LEFT JOIN prices USING (ticker) LEFT JOIN jobs USING (sector_name, ym) GROUP BY ALL"""

REVISION_SUMMARY = f"""
WITH {OBSERVATIONS},
first_releases AS (
    SELECT series_id, period_date, obs_value AS released FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY series_id, period_date ORDER BY response_id, obs_value DESC) = 1)
SELECT series_id, count(*) AS n_months, count(*) FILTER (obs_value <> released) AS n_revised,
       avg(obs_value - released) AS mean_revision,
       avg(abs(obs_value - released)) AS mean_abs_revision,
       max(abs(obs_value - released)) AS max_abs_revision
FROM current_values JOIN first_releases USING (series_id, period_date) GROUP BY ALL"""

DOWNLOAD_AUDIT = """
WITH quotes AS (
    SELECT *, coalesce(isfinite(close_price), false) AS priced,
           max(download_id) FILTER (priced) OVER (PARTITION BY ticker, trade_date) AS latest
    FROM daily_prices)
SELECT download_id, count(*) AS rows_read, count(*) FILTER (NOT priced) AS rows_unpriced,
       count(*) FILTER (priced AND download_id < latest) AS rows_superseded,
       rows_read - rows_unpriced - rows_superseded
           - count(DISTINCT (ticker, trade_date)) FILTER (priced AND download_id = latest)
           AS rows_repeated,
       rows_read - rows_unpriced - rows_superseded - rows_repeated AS rows_current
FROM quotes GROUP BY download_id"""

SECTOR_NAME_HISTORY = """
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY sector_code ORDER BY period_date)
              - row_number() OVER (PARTITION BY sector_code, sector_name ORDER BY period_date)
              AS island
    FROM employment_sector)
SELECT sector_code,
       (row_number() OVER (PARTITION BY sector_code ORDER BY min(period_date)))::INT AS span,
       sector_name, min(period_date) AS first_date, max(period_date) AS last_date,
       count(*) AS n_rows
FROM islands GROUP BY sector_code, sector_name, island"""

TICKER_SPELLINGS = """
SELECT ticker, first_value(ticker) OVER (
           PARTITION BY upper(trim(ticker, ' ^')) ORDER BY count(*) DESC, ticker) AS usual_ticker,
       count(*) FILTER (in_feed) AS feed_rows, count(*) FILTER (NOT in_feed) AS stored_rows
FROM (SELECT ticker, true AS in_feed FROM daily_prices
      UNION ALL SELECT ticker, false FROM equities_monthly)
GROUP BY ticker QUALIFY ticker <> usual_ticker"""

QUARANTINED_CLOSES = f"""
WITH {CLOSES},
positive AS (FROM closes WHERE close_price > 0)
SELECT ticker, trade_date, download_id, close_price, 'not_positive' AS reason
FROM closes WHERE close_price <= 0
UNION ALL
SELECT c.ticker, c.trade_date, c.download_id, c.close_price, 'spike'
FROM positive c
ASOF JOIN positive b ON b.ticker = c.ticker AND b.trade_date < c.trade_date
ASOF JOIN positive a ON a.ticker = c.ticker AND a.trade_date > c.trade_date
WHERE c.close_price > 1.25 * greatest(b.close_price, a.close_price)
   OR least(b.close_price, a.close_price) > 1.25 * c.close_price"""

SCREEN_PRICE_FEED = f"""
WITH {CLOSES}
SELECT ticker, last_day(trade_date) AS period_date, count(*) AS n_closes,
       count(*) FILTER (reason = 'not_positive') AS n_not_positive,
       count(*) FILTER (reason = 'spike') AS n_spikes,
       arg_max(close_price, trade_date) AS raw_close,
       arg_max(close_price, trade_date) FILTER (reason IS NULL) AS clean_close
FROM closes LEFT JOIN ({QUARANTINED_CLOSES}) USING (ticker, trade_date, close_price)
GROUP BY ALL"""
