"""DuckDB reference queries that define the expected output of the dashboard jobs."""

from monthwise.plans.etl.sql import INGEST_EQUITIES, INGEST_HEADLINE
from monthwise.plans.sql import (
    ALL_MONTHS,
    BENCHMARK,
    COMMON_WINDOW,
    IN_WINDOW,
    STORED,
    WINDOW_MONTHS,
    correlation,
    month,
    trailing_return_sql,
)

JOBS_CORR = f"{correlation('monthly_return', 'growth', 3)} AS jobs_corr"

_THREE_WAY = f"""{ALL_MONTHS},
three_way AS (
    SELECT f.ticker, f.period_date AS etf_date, b.period_date AS spx_date, ym,
           f.monthly_return AS etf_return, b.monthly_return AS spx_return, unemployment_rate
    FROM rates
    JOIN equities_monthly f ON {month("f.period_date")} = ym
    JOIN equities_monthly b ON {month("b.period_date")} = ym
    WHERE b.ticker = (FROM benchmark))"""

_SNAPSHOT = f"""
    {correlation("spx_return", "unemployment_rate", 2)} AS corr_spx_unemp,
    {correlation("etf_return", "unemployment_rate", 2)} AS corr_etf_unemp"""

# Monthly series for each row of ``choices``, which must provide a fund, its sector and a window.
_SELECTED_MONTHS = f"""
chosen_rates AS (
    SELECT selection_id, {month("period_date")} AS ym, avg(unemployment_rate) AS rate
    FROM choices JOIN unemployment_headline ON period_date BETWEEN start_date AND end_date
    GROUP BY ALL),
chosen_spx AS (
    SELECT selection_id, {month("period_date")} AS ym, avg(monthly_return) AS monthly_return
    FROM choices JOIN equities_monthly e ON period_date BETWEEN start_date AND end_date
    WHERE e.ticker = (FROM benchmark) GROUP BY ALL),
chosen_etf AS (
    SELECT selection_id, {month("period_date")} AS ym, avg(monthly_return) AS monthly_return
    FROM choices JOIN equities_monthly USING (ticker)
    WHERE period_date BETWEEN start_date AND end_date GROUP BY ALL),
chosen_jobs AS (
    SELECT *, level / nullif(lag(level) OVER (
                  PARTITION BY selection_id ORDER BY ym), 0) - 1 AS growth
    FROM (SELECT selection_id, {month("period_date")} AS ym, avg(employment_thousands) AS level
          FROM choices JOIN employment_sector USING (sector_name)
          WHERE period_date BETWEEN start_date AND end_date GROUP BY ALL))"""

_SELECTION_INPUTS = f"""{BENCHMARK},
choices AS (
    SELECT dashboard_selections.*, coalesce(sector_name, 'Manufacturing') AS sector_name
    FROM dashboard_selections LEFT JOIN etf_sectors USING (ticker)),
{_SELECTED_MONTHS}"""

_RETURNS_NEWEST_FIRST = (
    "list(monthly_return ORDER BY ym DESC) FILTER (monthly_return IS NOT NULL)"
)

_KPIS = f"""
latest AS (
    SELECT selection_id, max(ym) AS ym, arg_max(rate, ym) AS rate FROM chosen_rates GROUP BY ALL),
rate_figures AS (
    SELECT l.selection_id, l.rate AS rate_latest, l.rate - m.rate AS rate_mom,
           l.rate - y.rate AS rate_yoy
    FROM latest l
    LEFT JOIN chosen_rates m ON m.selection_id = l.selection_id AND m.ym = l.ym - INTERVAL 1 MONTH
    LEFT JOIN chosen_rates y ON y.selection_id = l.selection_id AND y.ym = l.ym - INTERVAL 1 YEAR),
kpis AS (
    SELECT selection_id, ticker, sector_name, rate_latest, rate_mom, rate_yoy,
           {trailing_return_sql("market", 1)} AS spx_1m, {trailing_return_sql("market", 3)} AS spx_3m,
           {trailing_return_sql("market", 12)} AS spx_12m, {trailing_return_sql("own", 1)} AS etf_1m,
           {trailing_return_sql("own", 3)} AS etf_3m, {trailing_return_sql("own", 12)} AS etf_12m, jobs_corr
    FROM choices JOIN rate_figures USING (selection_id)
    LEFT JOIN (SELECT selection_id, count(*) AS n_spx, {_RETURNS_NEWEST_FIRST} AS market
               FROM chosen_spx GROUP BY ALL) USING (selection_id)
    LEFT JOIN (SELECT selection_id, count(*) AS n_etf, {_RETURNS_NEWEST_FIRST} AS own, {JOBS_CORR}
               FROM chosen_etf LEFT JOIN chosen_jobs USING (selection_id, ym)
               GROUP BY ALL) USING (selection_id)
    WHERE n_spx > 0 OR n_etf > 0)"""


def _format_unsigned(value: str, places: int) -> str:
    return f"round(abs({value})::VARCHAR::DECIMAL(38, 20), {places})::VARCHAR"


def _format_signed(value: str, places: int = 1) -> str:
    return f"(CASE WHEN {value} < 0 THEN '-' ELSE '+' END || {_format_unsigned(value, places)})"


def _format_momentum(prefix: str, suffix_sql: str) -> str:
    return f"""
        coalesce({_format_signed(f"{prefix}_1m * 100")} || '%', '—'),
        coalesce('3m ' || {_format_signed(f"{prefix}_3m * 100")} || '% · 12m '
                 || {_format_signed(f"{prefix}_12m * 100")} || '%' || {suffix_sql}, '—')"""


def _count_months(relation: str) -> str:
    return (
        f"(SELECT count(*) FROM {relation} WHERE selection_id = choices.selection_id)"
    )


DASHBOARD_CONTROLS = f"""
WITH {WINDOW_MONTHS}
SELECT ticker, row_number() OVER (ORDER BY list_position, ticker) AS menu_position,
       row_number() OVER (ORDER BY ticker <> 'XLK', list_position, ticker) = 1 AS is_default,
       sector_name, (FROM benchmark) AS benchmark,
       (SELECT start_date FROM common_window) AS window_start,
       (SELECT end_date FROM common_window) AS window_end
FROM funds"""

MONTHLY_EQUITIES = f"""
WITH {ALL_MONTHS} SELECT * FROM prices WHERE ym BETWEEN DATE '2000-01-01' AND DATE '2024-05-01'"""

PARAMETERIZED_QUERY = f"""
SELECT {month("period_date")} AS ym, ticker, max(adj_close) AS adj_close,
       avg(monthly_return) AS monthly_return
FROM equities_monthly
WHERE ticker IN ('^GSPC', 'XLK') AND period_date BETWEEN DATE '2000-01-01' AND DATE '2024-05-01'
GROUP BY ALL"""

LATEST_VALUES = f"""
WITH {STORED}
SELECT table_name, series_key, period_date AS latest_date, measure AS latest_value
FROM stored QUALIFY period_date = max(period_date) OVER (PARTITION BY table_name, series_key)"""

EMPLOYMENT_GROWTH = f"WITH {WINDOW_MONTHS} SELECT * FROM jobs"

_INDEXED = """
indexed AS (
    SELECT ticker, ym, 100 * adj_close / nullif(first_value(adj_close) OVER (
               PARTITION BY ticker ORDER BY ym), 0) AS points
    FROM prices)"""

RATE_VS_BENCHMARK = f"""
WITH {WINDOW_MONTHS}, {_INDEXED}
SELECT ym, unemployment_rate, points AS spx_indexed
FROM indexed JOIN benchmark USING (ticker) JOIN rates USING (ym)"""

SECTOR_VS_ETF = f"""
WITH {WINDOW_MONTHS}, {_INDEXED}
SELECT ym, ticker, sector_name, employment_thousands, points AS etf_indexed
FROM indexed JOIN funds USING (ticker) JOIN jobs USING (sector_name, ym)"""

ALIGN_THREE_WAY = (
    f"WITH {_THREE_WAY} SELECT * FROM three_way SEMI JOIN funds USING (ticker)"
)

CORRELATION_SNAPSHOT = f"""
WITH {COMMON_WINDOW}, {_THREE_WAY}
SELECT ticker, {_SNAPSHOT}
FROM funds LEFT JOIN (FROM three_way WHERE ym {IN_WINDOW}) USING (ticker) GROUP BY ticker"""

FEEDS_TO_SNAPSHOT = f"""
WITH ingested AS (SELECT *, {month("period_date")} AS ym FROM ({INGEST_EQUITIES})),
three_way AS (
    SELECT f.ticker, ym, f.monthly_return AS etf_return, b.monthly_return AS spx_return,
           unemployment_rate
    FROM ingested f JOIN ingested b USING (ym) JOIN ({INGEST_HEADLINE}) h ON h.period_date = ym
    WHERE b.ticker = (SELECT coalesce(max(ticker), 'GSPC') FROM ingested WHERE ticker = '^GSPC'))
SELECT ticker, count(ym) AS n_months, {_SNAPSHOT}
FROM etf_universe LEFT JOIN three_way USING (ticker)
WHERE ticker IN (SELECT ticker FROM ingested) GROUP BY ticker"""

JOBS_RETURN_CORRELATION = f"""
WITH {WINDOW_MONTHS}
SELECT ticker, sector_name, count(ym) AS n_pairs, {JOBS_CORR}
FROM funds LEFT JOIN pairs USING (ticker) GROUP BY ticker, sector_name"""

KPI_SUMMARY = f"""
WITH {WINDOW_MONTHS},
choices AS (SELECT ticker AS selection_id, * FROM funds, common_window),
{_SELECTED_MONTHS}, {_KPIS}
SELECT * EXCLUDE (selection_id) FROM kpis"""

KPI_LABELS = f"""
WITH summary AS ({KPI_SUMMARY})
SELECT ticker, 'rate' AS tile, ltrim({_format_signed("rate_latest")}, '+') || '%' AS value_text,
       coalesce({_format_signed("rate_mom")} || ' pp MoM', '—')
           || coalesce(' · ' || {_format_signed("rate_yoy")} || ' pp YoY', '') AS detail_text
FROM summary
UNION ALL SELECT ticker, 'benchmark', {_format_momentum("spx", "''")} FROM summary
UNION ALL SELECT ticker, 'fund', {_format_momentum("etf", "corr_text")}
FROM (SELECT *, ' · corr ' || coalesce({_format_signed("jobs_corr", 2)}, '—') AS corr_text FROM summary)"""

SELECTION_KPIS = f"WITH {_SELECTION_INPUTS}, {_KPIS} SELECT * FROM kpis"

WINDOW_AVAILABILITY = f"""
WITH {_SELECTION_INPUTS},
counted AS (SELECT selection_id,
       {_count_months("chosen_rates")} AS rate_months,
       {_count_months("chosen_spx")} AS benchmark_months,
       {_count_months("chosen_etf")} AS fund_months,
       {_count_months("chosen_jobs")} AS sector_months,
       {_count_months("chosen_rates JOIN chosen_spx USING (selection_id, ym)")} AS rate_chart_months,
       {_count_months("chosen_etf JOIN chosen_jobs USING (selection_id, ym)")} AS sector_chart_months
    FROM choices)
SELECT *, rate_months > 0 AND (benchmark_months > 0 OR fund_months > 0) AS show_kpis FROM counted"""

SELECTION_CORRELATIONS = f"""
WITH {_THREE_WAY}
SELECT selection_id, s.ticker, {_SNAPSHOT}
FROM dashboard_selections s
LEFT JOIN three_way t ON t.ticker = s.ticker AND ym BETWEEN start_date AND end_date
GROUP BY selection_id, s.ticker"""
