"""Common table expressions shared by the ``sql`` module of each job package.

Those modules define each job's expected output in DuckDB SQL and are never run by the jobs. They
are not built for scale and share no code with the jobs, so tests can use them as an independent
reference.
"""


def parse_number_sql(text_expr: str) -> str:
    """Build SQL that parses a decimal string as a double, or null if invalid or non-finite."""
    return f"""CASE WHEN regexp_full_match({text_expr},
                    ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(trim({text_expr}) AS DOUBLE))
               THEN try_cast(trim({text_expr}) AS DOUBLE) END"""


def month(date_expr: str) -> str:
    """Build SQL that truncates a date to the first day of its month."""
    return f"date_trunc('month', {date_expr})::DATE"


def correlation(x: str, y: str, min_pairs: int) -> str:
    """Build SQL for a correlation that is null with too few pairs or a constant input."""
    pair_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"""CASE WHEN count(*) {pair_filter} >= {min_pairs}
                AND count(DISTINCT {x}) {pair_filter} > 1 AND count(DISTINCT {y}) {pair_filter} > 1
               THEN corr({x}, {y}) END"""


def trailing_return_sql(returns_desc: str, n: int) -> str:
    """Build SQL that compounds the first ``n`` returns of a list sorted newest first."""
    return f"""CASE WHEN len({returns_desc}) >= {n}
               THEN list_product([1 + r FOR r IN {returns_desc}[1:{n}]]) - 1 END"""


def stack_tables_sql(equities: str, headline: str, sectors: str) -> str:
    """Build a query that unions three relations with the monthly table schemas."""
    return f"""
    SELECT 'equities_monthly' AS table_name, ticker AS series_key, period_date,
           NULL::VARCHAR AS sector_name, adj_close AS measure, monthly_return FROM {equities}
    UNION ALL SELECT 'unemployment_headline', 'LNS14000000', period_date,
           NULL, unemployment_rate, NULL FROM {headline}
    UNION ALL SELECT 'employment_sector', sector_code, period_date,
           sector_name, employment_thousands, NULL FROM {sectors}"""


STORED = f"stored AS ({stack_tables_sql('equities_monthly', 'unemployment_headline', 'employment_sector')})"

RESPONSES = """
documents AS (
    SELECT response_id, fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM series_responses),
responses AS (
    SELECT *, document ->> '$.status' AS status,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN status IS NULL THEN 'no_status'
                WHEN status <> 'REQUEST_SUCCEEDED' THEN 'failed' END AS problem
    FROM documents)"""

OBSERVATIONS = f"""{RESPONSES},
listed_series AS (
    SELECT response_id, fetched_at, unnest(list) AS one, generate_subscripts(list, 1) AS series_pos
    FROM (SELECT *, json_extract(document, '$.Results.series[*]') AS list
          FROM responses WHERE problem IS NULL)),
items AS (
    SELECT response_id, fetched_at, series_pos, series_id,
           unnest(list) AS item, generate_subscripts(list, 1) AS obs_pos
    FROM (SELECT *, one ->> '$.seriesID' AS series_id, json_extract(one, '$.data[*]') AS list
          FROM listed_series)),
observations AS (
    SELECT response_id, fetched_at, series_pos::INT AS series_pos, obs_pos::INT AS obs_pos,
           series_id, item ->> '$.year' AS year_text, item ->> '$.period' AS period_text,
           item ->> '$.value' AS value_text,
           CASE WHEN regexp_full_match(year_text, '[0-9]{{4}}')
                 AND regexp_full_match(period_text, 'M(0[1-9]|1[0-2])')
                THEN try_cast(year_text || '-' || period_text[2:] || '-01' AS DATE)
           END AS period_date,
           {parse_number_sql("value_text")} AS obs_value
    FROM items),
valid AS (
    FROM observations
    WHERE series_id IS NOT NULL AND period_date IS NOT NULL AND obs_value IS NOT NULL),
current_values AS (
    FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY series_id, period_date ORDER BY response_id DESC, obs_value DESC) = 1)"""

CLOSES = """
closes AS (
    SELECT ticker, trade_date, close_price, download_id
    FROM daily_prices WHERE isfinite(close_price)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY download_id DESC, close_price DESC) = 1)"""

CSV_LINES = f"""
raw_lines AS (
    SELECT file_id, generate_subscripts(list, 1) AS line_no, unnest(list) AS line_text
    FROM (SELECT file_id, regexp_split_to_array(file_text, '\\r?\\n') AS list FROM csv_files)),
split_lines AS (
    SELECT *, [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
               FOR cell IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,]*),', 1)
              ] AS cells
    FROM raw_lines WHERE line_text <> ''),
files AS (
    SELECT file_id, coalesce(cells, []) AS header, table_name, series_column,
           CASE WHEN table_name = 'unemployment_headline' AND measure NOT IN header
                THEN 'value' ELSE measure END AS measure_column,
           list_has_all(header, ['period_date', series_column, measure_column, other]) AS header_ok
    FROM csv_files
    LEFT JOIN (FROM split_lines WHERE line_no = 1) USING (file_id)
    LEFT JOIN (VALUES
        ('equities_monthly.csv', 'equities_monthly', 'ticker', 'adj_close', 'monthly_return'),
        ('bls_unemployment.csv', 'unemployment_headline', NULL, 'unemployment_rate', NULL),
        ('bls_ces_supersectors.csv', 'employment_sector', 'sector_code', 'employment_thousands',
         'sector_name')
    ) kinds (file_name, table_name, series_column, measure, other) USING (file_name)),
named_cells AS (
    SELECT file_id, table_name, line_no, line_text,
           CASE WHEN series_column IS NULL THEN 'LNS14000000'
                ELSE nullif(cells[list_position(header, series_column)], '') END AS series_key,
           cells[list_position(header, 'period_date')] AS date_text,
           cells[list_position(header, 'sector_name')] AS name_text,
           cells[list_position(header, measure_column)] AS measure_text,
           cells[list_position(header, 'monthly_return')] AS return_text
    FROM split_lines JOIN files USING (file_id) WHERE line_no > 1 AND table_name IS NOT NULL),
lines AS (
    SELECT file_id, table_name, line_no, line_text, series_key,
           CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN try_cast(date_text AS DATE) END AS period_date,
           CASE WHEN table_name = 'employment_sector' THEN nullif(name_text, '') END AS sector_name,
           {parse_number_sql("measure_text")} AS measure,
           CASE WHEN table_name = 'equities_monthly'
                THEN {parse_number_sql("return_text")} END AS monthly_return
    FROM named_cells)"""

BENCHMARK = """
benchmark AS (
    SELECT CASE WHEN count(*) > 0 THEN '^GSPC' ELSE 'GSPC' END AS ticker
    FROM equities_monthly WHERE ticker = '^GSPC')"""

FUNDS = """
funds AS (
    SELECT ticker, list_position, coalesce(sector_name, 'Manufacturing') AS sector_name
    FROM etf_universe LEFT JOIN etf_sectors USING (ticker)
    WHERE ticker IN (SELECT ticker FROM equities_monthly))"""

COMMON_WINDOW = f"""{STORED},
coverage AS (
    SELECT table_name, {month("min(period_date)")} AS first_month,
           {month("max(period_date)")} AS last_month
    FROM stored GROUP BY table_name),
common_window AS (
    SELECT max(first_month) AS start_date, min(last_month) AS end_date
    FROM coverage HAVING count(*) = 3 AND start_date <= end_date)"""

IN_WINDOW = """BETWEEN (SELECT start_date FROM common_window)
                   AND (SELECT end_date FROM common_window)"""


def _monthly_ctes(condition: str) -> str:
    return f"""{BENCHMARK}, {FUNDS},
rates AS (
    SELECT {month("period_date")} AS ym, avg(unemployment_rate) AS unemployment_rate
    FROM unemployment_headline WHERE {condition} GROUP BY ALL),
prices AS (
    SELECT {month("period_date")} AS ym, ticker, max(adj_close) AS adj_close,
           avg(monthly_return) AS monthly_return
    FROM equities_monthly WHERE {condition} GROUP BY ALL),
returns AS (SELECT ticker, ym, monthly_return FROM prices WHERE monthly_return IS NOT NULL),
spx AS (SELECT ym, monthly_return AS spx_return FROM returns JOIN benchmark USING (ticker)),
codes AS (
    SELECT sector_code, {month("period_date")} AS ym, avg(employment_thousands) AS level
    FROM employment_sector WHERE {condition} GROUP BY ALL),
jobs AS (
    SELECT *, employment_thousands / nullif(lag(employment_thousands) OVER (
                  PARTITION BY sector_name ORDER BY ym), 0) - 1 AS growth
    FROM (SELECT sector_name, {month("period_date")} AS ym,
                 avg(employment_thousands) AS employment_thousands
          FROM employment_sector WHERE sector_name IS NOT NULL AND {condition} GROUP BY ALL)),
pairs AS (
    SELECT ticker, ym, monthly_return, growth
    FROM funds JOIN returns USING (ticker) JOIN jobs USING (sector_name, ym)
    WHERE growth IS NOT NULL)"""


ALL_MONTHS = _monthly_ctes("true")
WINDOW_MONTHS = f"{COMMON_WINDOW}, {_monthly_ctes(f'period_date {IN_WINDOW}')}"
