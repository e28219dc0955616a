"""Default settings for the feeds and the dashboard."""

from datetime import date

# Series id of the national unemployment rate. Every other labour series is sector employment.
HEADLINE_SERIES = "LNS14000000"

# Ticker aliases of the benchmark index, in order of preference.
BENCHMARK_SYMBOLS = ("^GSPC", "GSPC")

# The dashboard's initially selected fund, and the fallback sector for unmapped funds.
DEFAULT_FUND = "XLK"
DEFAULT_SECTOR = "Manufacturing"

# Year range of labour statistics that a scheduled run retains.
FIRST_LABOUR_YEAR = 2000
LAST_LABOUR_YEAR = 2100

# Prices run from the first trade date up to but excluding the run date, whose quotes are not yet
# final. Jobs pin the run date so that a rerun is reproducible; ``run_date=None`` means today.
FIRST_TRADE_DATE = date(1999, 1, 1)
PINNED_RUN_DATE = date(2025, 6, 17)

# Lookback periods, in months, for compounded momentum and for level deltas.
MOMENTUM_HORIZONS = (1, 3, 12)
DELTA_MONTHS = (1, 12)

# Two points are always collinear, so an employment correlation requires at least three months.
MIN_JOBS_PAIRS = 3

# Rankings treat values equal to this many decimal places as ties, to ignore floating-point noise.
TIE_DECIMALS = 12

# A close that is above both adjacent closes by this factor, or below both, is treated as bad data.
SPIKE_FACTOR = 1.25
