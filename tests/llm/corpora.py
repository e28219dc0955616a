"""Small test corpora. All texts, names, addresses and numbers in these tests are synthetic."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu ñé öx".split()
# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row size count spans score part token position salts _salt _range key a.b".split()
)


def prose(seed: int, n_words: int) -> str:
    """Generate seeded random words that are very unlikely to repeat a phrase."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with three partitions and IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts)).repartition(
        3, "doc_id"
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``COLLIDING_COLUMNS``, using its name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    """Assert that the columns added by ``with_colliding_columns`` are unchanged."""
    rows = df.select(*(f"`{name}`" for name in COLLIDING_COLUMNS)).distinct().collect()
    assert [list(row) for row in rows] == [COLLIDING_COLUMNS]


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
