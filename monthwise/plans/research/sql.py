"""DuckDB reference queries that define the expected output of the research jobs."""

from monthwise.plans.dashboard.sql import JOBS_CORR
from monthwise.plans.sql import ALL_MONTHS, trailing_return_sql


def deltas_sql(key: str, relation: str) -> str:
    """Build a query for each series' latest ``level`` and its 1-month and 12-month changes.

    ``relation`` must have one row per series and ``ym``.
    """
    return f"""
SELECT l.{key}, l.ym AS latest_month, l.level AS latest_value,
       l.level - m.level AS delta_1m, l.level - y.level AS delta_12m
FROM (FROM {relation} QUALIFY ym = max(ym) OVER (PARTITION BY {key})) l
LEFT JOIN {relation} m ON m.{key} = l.{key} AND m.ym = l.ym - INTERVAL 1 MONTH
LEFT JOIN {relation} y ON y.{key} = l.{key} AND y.ym = l.ym - INTERVAL 1 YEAR"""


def _complete_series_sql(key: str, value: str, relation: str, last_month: str) -> str:
    """Build a query for non-constant series with a value in each of the last 60 months."""
    return f"""
    SELECT {key}, ym, {value} FROM {relation}
    WHERE {value} IS NOT NULL AND date_diff('month', ym, {last_month}) BETWEEN 0 AND 59
    WINDOW whole AS (PARTITION BY {key})
    QUALIFY count(*) OVER whole = 60 AND min({value}) OVER whole < max({value}) OVER whole"""


_FUND_RETURNS = "returns SEMI JOIN funds USING (ticker)"

_MOMENTUM = f"""{trailing_return_sql("newest_first", 1)} AS return_1m,
    {trailing_return_sql("newest_first", 3)} AS return_3m, {trailing_return_sql("newest_first", 12)} AS return_12m"""

_MOMENTUM_HISTORY = f"""{ALL_MONTHS},
history AS (
    SELECT ticker, ym, {_MOMENTUM}
    FROM (SELECT *, list(monthly_return) OVER (
                        PARTITION BY ticker ORDER BY ym DESC
                        ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING) AS newest_first
          FROM returns))"""

_NEAR_DUPLICATES = f"""{ALL_MONTHS},
recent AS ({_complete_series_sql("ticker", "monthly_return", _FUND_RETURNS, "(SELECT max(ym) FROM prices)")}),
near_copies AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b,
           corr(a.monthly_return, b.monthly_return) AS return_corr
    FROM recent a JOIN recent b ON a.ym = b.ym AND a.ticker < b.ticker
    GROUP BY a.ticker, b.ticker HAVING return_corr >= 0.95)"""

EMPLOYMENT_INDEX = """
SELECT sector_code, period_date, base_date,
       100 * employment_thousands / nullif(base, 0) AS employment_index
FROM employment_sector
JOIN (SELECT sector_code, min(period_date) AS base_date,
             arg_min(employment_thousands, period_date) AS base
      FROM employment_sector GROUP BY ALL) USING (sector_code)"""

EMPLOYMENT_DELTAS = f"WITH {ALL_MONTHS} {deltas_sql('sector_code', 'codes')}"

LATEST_MOMENTUM = f"""
WITH {ALL_MONTHS}
SELECT ticker, latest_date, latest_close, {_MOMENTUM}
FROM (SELECT ticker, max(period_date) AS latest_date,
             arg_max(adj_close, period_date) AS latest_close
      FROM equities_monthly GROUP BY ALL)
LEFT JOIN (SELECT ticker, list(monthly_return ORDER BY ym DESC) AS newest_first
           FROM returns GROUP BY ALL) USING (ticker)"""

MOMENTUM_HISTORY = f"WITH {_MOMENTUM_HISTORY} SELECT * FROM history"

MOMENTUM_LEADERS = f"""
WITH {_MOMENTUM_HISTORY}
SELECT ym, (row_number() OVER (
           PARTITION BY ym ORDER BY round(return_12m, 12) DESC, ticker))::INT AS place,
       ticker, return_12m, return_12m - market AS excess_12m
FROM history JOIN funds USING (ticker)
LEFT JOIN (SELECT ym, return_12m AS market FROM history JOIN benchmark USING (ticker)) USING (ym)
WHERE return_12m IS NOT NULL QUALIFY place <= 10"""

ANNUAL_RETURNS = f"""
WITH {ALL_MONTHS},
years AS (
    SELECT ticker, year(ym)::INT AS calendar_year, count(*) AS n_months,
           product(1 + monthly_return) - 1 AS etf_return
    FROM returns GROUP BY ALL),
decembers AS (
    SELECT this.sector_name, year(this.ym) AS calendar_year,
           this.employment_thousands / nullif(before.employment_thousands, 0) - 1 AS jobs_growth
    FROM jobs this JOIN jobs before
      ON before.sector_name = this.sector_name AND before.ym = this.ym - INTERVAL 1 YEAR
    WHERE month(this.ym) = 12)
SELECT years.*, spx_return, jobs_growth
FROM years JOIN funds USING (ticker)
LEFT JOIN (SELECT calendar_year, etf_return AS spx_return
           FROM years JOIN benchmark USING (ticker)) USING (calendar_year)
LEFT JOIN decembers USING (sector_name, calendar_year)"""

RETURNS_BY_RATE_REGIME = f"""
WITH {ALL_MONTHS},
changes AS (
    SELECT this.ym, this.unemployment_rate - before.unemployment_rate AS change
    FROM rates this JOIN rates before ON before.ym = this.ym - INTERVAL 1 YEAR)
SELECT ticker,
       CASE WHEN change > 0.001 THEN 'rising' WHEN change < -0.001 THEN 'falling'
            ELSE 'steady' END AS regime,
       count(*) AS n_months, avg(monthly_return) AS mean_return,
       stddev_samp(monthly_return) AS stddev_return,
       count(*) FILTER (monthly_return > 0) / count(*) AS share_up
FROM returns JOIN changes USING (ym) GROUP BY ALL"""

ROLLING_JOBS_CORRELATION = f"""
WITH {ALL_MONTHS}
SELECT ticker, ending AS ym, count(*) AS n_pairs, {JOBS_CORR}
FROM (SELECT ticker, ym AS ending FROM pairs) JOIN pairs USING (ticker)
WHERE date_diff('month', pairs.ym, ending) BETWEEN 0 AND 35 GROUP BY ticker, ending"""

LEAD_LAG_CORRELATION = f"""
WITH {ALL_MONTHS},
shifts AS (SELECT ticker, sector_name, range::INT AS shift_months FROM funds, range(-12, 13))
SELECT ticker, shift_months, count(growth) AS n_pairs, {JOBS_CORR}
FROM shifts LEFT JOIN returns USING (ticker)
LEFT JOIN jobs ON jobs.sector_name = shifts.sector_name
              AND jobs.ym = returns.ym + to_months(shift_months)
GROUP BY ticker, shift_months"""

SECTOR_BREAKDOWN = f"""
WITH {ALL_MONTHS}
SELECT sector_name, ym, count(*) AS n_funds, avg(monthly_return) AS mean_return,
       employment_thousands, growth
FROM funds JOIN returns USING (ticker) LEFT JOIN jobs USING (sector_name, ym) GROUP BY ALL"""

MARKET_AND_JOBS_BREADTH = f"""
WITH {ALL_MONTHS}
SELECT ym, coalesce(f.n, 0) AS n_funds, f.up AS share_funds_up,
       coalesce(s.n, 0) AS n_sectors, s.up AS share_sectors_up
FROM (SELECT ym, count(*) AS n, avg((monthly_return > 0)::INT) AS up
      FROM {_FUND_RETURNS} GROUP BY ALL) f
FULL JOIN (SELECT this.ym, count(*) AS n, avg((this.level > before.level)::INT) AS up
           FROM codes this JOIN codes before
             ON before.sector_code = this.sector_code AND before.ym = this.ym - INTERVAL 1 MONTH
           GROUP BY ALL) s USING (ym)"""

_SHARED_LAST_MONTH = "least((SELECT max(ym) FROM prices), (SELECT max(ym) FROM codes))"

BEST_MATCHING_SECTORS = f"""
WITH {ALL_MONTHS},
matches AS (
    SELECT ticker, sector_name, corr(monthly_return, growth) AS jobs_corr
    FROM ({_complete_series_sql("ticker", "monthly_return", _FUND_RETURNS, _SHARED_LAST_MONTH)})
    JOIN ({_complete_series_sql("sector_name", "growth", "jobs", _SHARED_LAST_MONTH)}) USING (ym)
    GROUP BY ALL)
SELECT ticker, (row_number() OVER (
           PARTITION BY ticker ORDER BY round(jobs_corr, 12) DESC, sector_name))::INT AS place,
       sector_name, jobs_corr
FROM matches QUALIFY place <= 3"""

ALL_SIMILAR_FUNDS = f"WITH {_NEAR_DUPLICATES} SELECT * FROM near_copies"

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE {_NEAR_DUPLICATES},
links AS (
    SELECT unnest([ticker_a, ticker_b]) AS ticker, unnest([ticker_b, ticker_a]) AS partner
    FROM near_copies JOIN funds a ON a.ticker = ticker_a JOIN funds b ON b.ticker = ticker_b
    WHERE a.sector_name = b.sector_name),
reached (ticker, member) AS (
    SELECT DISTINCT ticker, ticker FROM recent
    UNION SELECT reached.ticker, partner FROM reached JOIN links ON links.ticker = member)
SELECT ticker, sector_name, min(member) AS group_ticker, count(*) AS group_size
FROM reached JOIN funds USING (ticker) GROUP BY ALL"""

EMPLOYMENT_CONTRACTIONS = f"""
WITH {ALL_MONTHS},
falls AS (
    SELECT this.*, before.level AS earlier,
           this.ym - to_months(row_number() OVER (
               PARTITION BY this.sector_code ORDER BY this.ym)::INT) AS island
    FROM codes this JOIN codes before
      ON before.sector_code = this.sector_code AND before.ym = this.ym - INTERVAL 1 MONTH
    WHERE this.level < before.level)
SELECT sector_code, (min(ym) - INTERVAL 1 MONTH)::DATE AS peak_month, max(ym) AS trough_month,
       count(*) AS n_months, arg_max(level, ym) / nullif(arg_min(earlier, ym), 0) - 1 AS change
FROM falls GROUP BY sector_code, island HAVING n_months >= 6"""

FUND_DRAWDOWNS = f"""
WITH {ALL_MONTHS},
deepest AS (
    SELECT ticker, high.ym AS peak_month, low.ym AS trough_month,
           low.adj_close / high.adj_close - 1 AS drawdown
    FROM prices high JOIN prices low USING (ticker)
    WHERE high.ym < low.ym AND low.adj_close > 0 AND low.adj_close < high.adj_close
    QUALIFY row_number() OVER (
        PARTITION BY ticker ORDER BY drawdown, trough_month, peak_month DESC) = 1)
SELECT ticker, funds.sector_name, peak_month, trough_month, drawdown,
       b.employment_thousands / nullif(a.employment_thousands, 0) - 1 AS jobs_change
FROM deepest JOIN funds USING (ticker)
LEFT JOIN jobs a ON a.sector_name = funds.sector_name AND a.ym = peak_month
LEFT JOIN jobs b ON b.sector_name = funds.sector_name AND b.ym = trough_month"""

JOBS_ROTATION_BACKTEST = f"""
WITH {ALL_MONTHS}
SELECT returns.ym, count(*) FILTER (growth > 0) AS n_hiring,
       avg(monthly_return) FILTER (growth > 0) AS hiring_return,
       count(*) FILTER (growth <= 0) AS n_other,
       avg(monthly_return) FILTER (growth <= 0) AS other_return,
       count(*) FILTER (growth IS NULL) AS n_no_signal, hiring_return - other_return AS spread
FROM funds JOIN returns USING (ticker)
ASOF LEFT JOIN (FROM jobs WHERE growth IS NOT NULL) known
    ON known.sector_name = funds.sector_name AND returns.ym - INTERVAL 2 MONTH >= known.ym
GROUP BY returns.ym"""

SEASONAL_ADJUSTMENT = f"""
WITH {ALL_MONTHS},
ratios AS (
    SELECT c.sector_code, c.ym,
           c.level / (sum(CASE WHEN abs(shift) = 6 THEN 0.5 ELSE 1 END * n.level) / 12) AS ratio
    FROM codes c, range(-6, 7) shifts (shift), codes n
    WHERE n.sector_code = c.sector_code AND n.ym = c.ym + to_months(shift::INT) AND n.level > 0
    GROUP BY c.sector_code, c.ym, c.level HAVING count(*) = 13),
factors AS (
    SELECT sector_code, season, typical / avg(typical) OVER series AS seasonal_factor
    FROM (SELECT sector_code, month(ym) AS season, median(ratio) AS typical
          FROM ratios GROUP BY ALL)
    WINDOW series AS (PARTITION BY sector_code) QUALIFY count(*) OVER series = 12)
SELECT sector_code, ym, level AS employment_thousands, seasonal_factor,
       level / seasonal_factor AS adjusted_thousands
FROM (SELECT *, month(ym) AS season FROM codes) LEFT JOIN factors USING (sector_code, season)"""
