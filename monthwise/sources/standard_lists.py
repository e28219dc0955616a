"""Default US sectors and sector ETFs, for teams that do not maintain their own lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from monthwise.schemas import ETF_SECTORS, ETF_UNIVERSE, SECTOR_LABELS

# Maps each payroll employment series ID to the sector name under which it is stored.
SECTOR_NAMES = {
    "CES0500000001": "Total Private",
    "CES1000000001": "Mining and Logging",
    "CES2000000001": "Construction",
    "CES3000000001": "Manufacturing",
    "CES4000000001": "Trade, Transportation, and Utilities",
    "CES4200000001": "Wholesale Trade",
    "CES4300000001": "Retail Trade",
    "CES4400000001": "Transportation and Warehousing",
    "CES4800000001": "Leisure and Hospitality",
    "CES5000000001": "Information",
    "CES5500000001": "Financial Activities",
    "CES6000000001": "Professional and Business Services",
    "CES7000000001": "Education and Health Services",
    "CES8000000001": "Other Services",
    "CES9000000001": "Government",
}

# Maps each sector ETF, in display order, to the employment sector it is compared with.
FUND_SECTORS = {
    "XLB": "Manufacturing",
    "XLE": "Mining and Logging",
    "XLF": "Financial Activities",
    "XLI": "Manufacturing",
    "XLK": "Information",
    "XLP": "Retail Trade",
    "XLU": "Utilities",
    "XLV": "Education and Health Services",
    "XLY": "Leisure and Hospitality",
    "XLRE": "Construction",
    "XLC": "Information",
}


def standard_lists(spark: SparkSession) -> dict[str, DataFrame]:
    """Return the three lookup tables keyed by name, ready to merge into a job's ``source``.

    ``XLU`` maps to ``Utilities``, which has no matching series, so it has no employment comparison.
    """
    rows = {
        SECTOR_LABELS: list(SECTOR_NAMES.items()),
        ETF_UNIVERSE: [
            (ticker, position) for position, ticker in enumerate(FUND_SECTORS, start=1)
        ],
        ETF_SECTORS: list(FUND_SECTORS.items()),
    }
    return {
        table.name: spark.createDataFrame(rows[table], table.schema) for table in rows
    }
