"""Synthetic edge-case data for every table, including deliberately corrupt records.

Covers cases missing from the sample tables: the benchmark only under its alias, no default fund,
empty and near-identical keys, malformed JSON, exact duplicates, chained near-duplicates, hot keys.
"""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np

from monthwise import schemas
from monthwise.functions.months import add_months_to_date
from monthwise.schemas import DATE, DOUBLE, LONG
from tests.builders import NOON, arrow_table, body, land_file

MONTHS = [add_months_to_date(date(2016, 1, 1), n) for n in range(78)]
RATE = "LNS14000000"
SPECIAL_CHARS_NAME = ' Tide, "Mills" 工房 '
NAN, INF = float("nan"), float("inf")
PANEL_SCHEMA = schemas.columns(
    panel_id=LONG,
    trade_date=DATE,
    close_gspc=DOUBLE,
    open_gspc=DOUBLE,
    **{"close_a.b": DOUBLE},
)


def write_edge_case_tables(folder: Path) -> None:
    """Write every table into ``folder``."""
    rng = np.random.default_rng(7)
    equities = _equities(rng)
    tickers = sorted({row[1] for row in equities} - {"GSPC", "UNLISTED"}) + [
        "NO_PRICES"
    ]
    sector_by_ticker = {
        **dict.fromkeys(["COPY0", "COPY1", "FLAT", "a "], SPECIAL_CHARS_NAME),
        **{"GAPS": "Shared", "YOUNG": "Flat", "A": "shared", "ZERO": "Zero"},
        **{"STRAY": "Flat", "": ""},
    }
    tables = {
        schemas.EQUITIES: equities,
        schemas.HEADLINE: _headline(rng),
        schemas.SECTORS: _sectors(rng),
        schemas.SECTOR_LABELS: [
            ("K1", SPECIAL_CHARS_NAME),
            ("K2", SPECIAL_CHARS_NAME),
            ("UNUSED", "Unused"),
        ],
        schemas.ETF_UNIVERSE: [
            (ticker, 90 - n // 2) for n, ticker in enumerate(tickers)
        ],
        schemas.ETF_SECTORS: list(sector_by_ticker.items()),
        schemas.SELECTIONS: _selections(tickers),
        schemas.DAILY_PRICES: _quotes(rng),
        schemas.PRICE_PANELS: arrow_table(PANEL_SCHEMA, _panels()),
        schemas.SERIES_RESPONSES: _responses(),
        schemas.SERIES_ARCHIVE: [],
        schemas.CSV_FILES: _files(),
    }
    for table, rows in tables.items():
        land_file(folder, table, rows)


def _month_end(month: date) -> date:
    return add_months_to_date(month, 1) - timedelta(days=1)


def _equities(rng: np.random.Generator) -> list[tuple]:
    def sample_returns() -> np.ndarray:
        return rng.normal(0, 0.04, len(MONTHS))

    shared_returns = sample_returns()
    basis_x = sample_returns()
    basis_y = sample_returns()
    returns = {
        **{
            name: sample_returns()
            for name in ("GSPC", "A", "a ", "", "É", "UNLISTED", "GAPS", "YOUNG")
        },
        **{f"COPY{n}": shared_returns for n in range(6)},
        **{
            f"CHAIN{9 - n}": basis_x * math.cos(n / 4.5) + basis_y * math.sin(n / 4.5)
            for n in range(7)
        },
        "FLAT": np.full(len(MONTHS), 0.1),
    }
    rows = [
        (_month_end(month), ticker, float(price), float(series[n]) if n else None)
        for ticker, series in returns.items()
        for n, (month, price) in enumerate(zip(MONTHS, 50 * np.cumprod(1 + series)))
        if not (ticker == "GAPS" and n % 7 in (3, 4))
        and not (ticker == "YOUNG" and n < 62)
    ]
    return rows + [
        ("2018-03-01", "GSPC", 900.0, 0.5),
        ("2018-03-15", "GSPC", 1.0, None),
        ("2018-03-10", "A", 70.0, -0.25),
        ("2022-05-01", "A", 60.0, 0.125),
        ("2018-01-31", "ZERO", 0.0, 0.2),
        ("2018-02-28", "ZERO", -2.0, -1.0),
        ("2018-03-31", "ZERO", 3.0, -2.5),
        ("2018-04-30", "ZERO", 1.0, None),
        ("2010-01-31", "ANCIENT", 5.0, None),
    ]


def _headline(rng: np.random.Generator) -> list[tuple]:
    rates = np.round(5 + np.cumsum(rng.normal(0, 0.12, len(MONTHS))), 1)
    rows = [
        (month, float(rate)) for month, rate in zip(MONTHS, rates) if month.month != 9
    ]
    return rows[2:] + [("2018-03-20", 9.25)]


def _sectors(rng: np.random.Generator) -> list[tuple]:
    def sample_levels() -> np.ndarray:
        return np.round(900 * np.cumprod(1 + rng.normal(0.002, 0.003, len(MONTHS))), 1)

    shared_levels = sample_levels()
    series = {
        "M": ("Manufacturing", sample_levels()),
        "K1": (SPECIAL_CHARS_NAME, sample_levels()),
        "S1": ("Shared", sample_levels()),
        "S2": ("Shared", sample_levels()),
        "T1": ("twin", shared_levels),
        "T2": ("Twin", shared_levels),
        "N": (None, sample_levels()),
        "E": ("", sample_levels()),
        "F": ("Flat", np.full(len(MONTHS), 12.5)),
    }
    rows = [
        (
            month,
            code,
            "Renamed" if code == "S2" and 9 < n < 20 else name,
            float(values[n]),
        )
        for code, (name, values) in series.items()
        for n, month in enumerate(MONTHS[:-1])
        if (code, n) not in (("M", 11), ("K1", 64))
    ]
    declining_rows = [
        (month, "D", "Decline", 99.0 - n)
        for n, month in enumerate(MONTHS[:20])
        if n != 8
    ]
    return [
        *rows,
        *declining_rows,
        ("2018-03-17", "S1", "Shared", 400.0),
        ("2018-01-01", "Z", "Zero", 0.0),
        ("2018-02-01", "Z", "Zero", 4.0),
        ("2018-03-01", "Z", "Zero", 0.0),
        ("2019-01-01", "B", "two\nlines\r\nand \\ a\rreturn", 1e-7),
        ("2019-01-01", "#", "null", 1.2345678901234567e21),
    ]


def _selections(tickers: list[str]) -> list[tuple]:
    windows = [
        ("2016-01-01", "2022-05-01"),
        ("2018-03-12", "2020-03-10"),
        ("2017-01-15", "2018-03-16"),
        ("2018-03-16", "2018-03-21"),
        ("2019-09-01", "2019-09-30"),
        ("2021-01-01", "2019-01-01"),
        ("1900-01-01", "2199-12-31"),
    ]
    selections = [
        (ticker, *window) for ticker in [*tickers, "GSPC"] for window in windows
    ]
    return [
        (n, *selection)
        for n, selection in enumerate(selections + [("A", *windows[0])] * 90)
    ]


def _quotes(rng: np.random.Generator) -> list[tuple]:
    days = [date(2021, 12, 27) + timedelta(days=9 * n) for n in range(30)]
    closes = [
        (download_id, day, ticker, float(np.round(rng.uniform(40, 43))))
        for download_id in (30, 10, 5_000_000_000, 20)
        for ticker in ("GSPC", "A", "a ", "")
        for day in days
        if rng.random() < 0.7
    ]
    closes += [(n, days[3], "GSPC", 40.0 + n % 2) for n in range(100, 250)]
    closes += [
        (1, "1998-12-31", "EDGE", 1.0),
        (1, "1999-01-01", "EDGE", 2.0),
        (1, "2025-06-16", "EDGE", 3.0),
        (1, "2025-06-17", "EDGE", 4.0),
        *((2, "2022-01-31", "ZERO", close) for close in (0.0, -0.0, -1.0)),
        *((3, "2022-01-31", "ZERO", close) for close in (None, NAN, INF, -INF)),
        *((2, "2022-03-01", "ZERO", close) for close in (5.0, 5.0, 6.0)),
        (2, "2022-04-01", "NEVER", NAN),
    ]
    return [
        (n, NOON, day, ticker, None, close, None) for n, day, ticker, close in closes
    ]


def _panels() -> list[tuple]:
    return [
        (1, "1998-12-31", 1.0, 9.0, 1.0),
        (1, "2022-01-28", 10.0, 9.0, 0.0),
        (1, "2022-01-31", 11.0, 9.0, None),
        (2, "2022-01-31", NAN, 9.0, INF),
        (2, "2022-03-31", 12.0, 9.0, 3.0),
        (2, "2022-03-31", 13.0, 9.0, 3.0),
        (1, "2022-03-31", 99.0, 9.0, None),
    ]


def _responses() -> list[tuple]:
    """Build synthetic responses, many with deliberately truncated or malformed bodies."""
    valid = body((RATE, [("2022", "M01", "99")]))
    bad_values = [
        "-",
        "NaN",
        "inf",
        "1e999",
        "4.1d",
        "1,204.5",
        "٤",
        "",
        None,
        "0x1p3",
        "5\n",
        ".",
    ]
    bad_months = [
        ("2022", "M13"),
        ("2022", "M1"),
        ("2022", "m03"),
        ("22", "M01"),
        (None, None),
    ]
    item = {"year": "2022", "period": "M04", "value": "8"}
    malformed_series = [
        7,
        None,
        {"seriesID": "K2", "data": [1, None, "x", item]},
        {"data": {}},
    ]
    bodies = [
        *(
            body((RATE, [("2022", f"M0{m}", str(4 + n * m % 3)) for m in range(1, 8)]))
            for n in range(9)
        ),
        body((RATE, [("2022", "M01", value) for value in bad_values])),
        body(
            ("K1", [(*month, "1") for month in bad_months]),
            (None, [("2022", "M01", "1")]),
        ),
        body(
            (
                "K1",
                [
                    ("2022", "M01", value)
                    for value in ("100", "100.0", " +1e2 ", "101", ".5")
                ],
            )
        ),
        body(
            ("K1", [("2021", "M01", "0"), ("2021", "M01", "-0"), ("2021", "M12", "7.")])
        ),
        body(
            ("K9", [("1999", "M12", "1"), ("2100", "M12", "2"), ("2101", "M01", "3")])
        ),
        body(("K3", [])),
        body(("k1 ", [("2022", "M01", "1")])).replace(", ", ",\n\t") + "\n",
        json.dumps(
            {"Results": {"series": malformed_series}, "status": "REQUEST_SUCCEEDED"}
        ),
        '{"status": "REQUEST_SUCCEEDED", "Results": []}',
        '{"status": "REQUEST_SUCCEEDED"}',
        '{"status": "REQUEST_FAILED", "Results": []}',
        '{"status": null, "Results": {"status": "REQUEST_SUCCEEDED"}}',
        valid.replace("SUCCEEDED", "SUCCEEDED "),
        valid.replace('"status"', '"Status"'),
        *(None, "", " ", "{}", "null", "7", '"text"', "<html></html>", f"[{valid}]"),
        *(
            valid[:-1],
            valid[:60],
            valid + "}",
            valid + " x",
            valid + valid,
            valid.replace('"', "'"),
        ),
    ]
    start = datetime(2024, 7, 31, 23, 59, 59)
    return [
        (n, start + timedelta(days=n * 7 % 5 * 47), text)
        for n, text in enumerate(bodies)
    ]


def _files() -> list[tuple]:
    """Build synthetic CSV files with deliberately invalid headers, keys and numbers."""
    prices_header = "period_date,ticker,adj_close,monthly_return"
    sectors_header = "period_date,sector_code,sector_name,employment_thousands"
    contents = {
        schemas.EQUITIES.file_name: [
            f"{prices_header}\n2018-01-31,A,1,\n\n2030-01-31,N,2,0.5\n2029-01-31,N,-,0.5\n2028-01-31,N\n",
            'x,monthly_return,"adj_close",ticker,period_date\r\n'
            '"a,""b""",NaN," 3 ",N,2030-01-31\r\n\r\n',
            f"{prices_header}\n2030-02-28,N,1,\n2030-02-28,N,1,",
            f"{prices_header}\n2030-02-28,R,,\n2030-02-28,R,1,\n2030-02-28,r ,1,",
            f'{prices_header}\n2030-02-30,N,1,\n2030-2-28,N,1,\n2030-03-31,"",1,\n2030-01-31,,1,\n,,,',
            f"{prices_header}\n2030-03-31,N,1,\n2030-01-31,N,1,\n2030-01-31,M,1,\n2030-02-28,N,1,",
            "period_date,ticker,adj_close\n2030-01-31,N,1",
            "Period_date,ticker, adj_close,monthly_return\n2030-01-31,N,1,1",
            f"{prices_header}\nnonsense,,inf,",
            prices_header,
            "",
        ],
        schemas.HEADLINE.file_name: [
            "period_date,value\n2018-01-01,1.5\n2030-01-01,2.5",
            "period_date,value,unemployment_rate\n2030-01-01,7,3.5\n2030-02-01,7,",
            "period_date,value\n2030-03-01,1\n2030-03-01,2",
            "period_date\n2030-04-01",
        ],
        schemas.SECTORS.file_name: [
            f'{sectors_header}\n2018-01-01,K1,,5\n2030-01-01,K1," Tide, ""Mills"" 工房 ",1e3\n',
            f'{sectors_header}\n2030-01-01,K2,"""","1,204.5"\n2030-02-01,K2,"""",2',
        ],
        "notes.csv": [f"{prices_header}\n2030-01-31,N,9,"],
    }
    files = [(name, text) for name, versions in contents.items() for text in versions]
    return [(n, name, NOON, text) for n, (name, text) in enumerate(files)][::-1]
