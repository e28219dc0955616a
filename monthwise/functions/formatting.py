"""Display formatting for KPIs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    when,
)

MISSING = "—"
SEPARATOR = " · "

# Scale factor and format string for each KPI type.
KPI_FORMATS = {
    "level": (1, "%.1f%%"),
    "change": (1, "%+.1f pp"),
    "return": (100, "%+.1f%%"),
    "correlation": (1, "%+.2f"),
}


def format_kpi(
    kpi: Column | str, kpi_type: str, prefix: str = "", suffix: str = ""
) -> Column:
    """Format a KPI as ``3.6%``, ``+0.1 pp``, ``+1.2%`` or ``+0.45``. Null input returns null.

    Ties round away from zero, the sign comes from the unrounded value, and the locale is ignored.
    """
    scale, fmt = KPI_FORMATS[kpi_type]
    value = col(kpi) if isinstance(kpi, str) else kpi
    # Adding zero normalizes negative zero to positive zero.
    text = format_string(fmt, value * scale + 0.0)
    return when(value.isNotNull(), concat(lit(prefix), text, lit(suffix)))


def fill_null_with_dash(text: Column) -> Column:
    """Replace null text with a dash."""
    return coalesce(text, lit(MISSING))


def concat_with_separator(*parts: Column) -> Column:
    """Concatenate the non-null parts, separated by a middle dot."""
    return concat_ws(SEPARATOR, *parts)
