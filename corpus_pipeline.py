"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the labels
and the benchmark. All stages but the last preserve the columns of ``docs``. Texts are never
truncated, and every stage accepts an empty table. The three middle stages drop rows with a null
``doc_id`` and deduplicate on ``doc_id``.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    format_string,
    input_file_block_start,
    input_file_name,
    lpad,
    regexp_extract,
    spark_partition_id,
)

from monthwise.llm.decontamination import decontaminate
from monthwise.llm.jaccard import JaccardJoin
from monthwise.llm.mixing import mix_sources
from monthwise.llm.packing import read_packed, write_packed
from monthwise.llm.queries import CURRICULUM, toxicity_model
from monthwise.llm.tables import BENCHMARK, DOCUMENTS, materialize
from monthwise.llm.toxicity import drop_toxic
from monthwise.llm.vocabulary import Vocabulary
from monthwise.scratch import new_scratch_path
from monthwise.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose per-row toxicity score is at least 0.5. Null text is treated as empty."""
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster linked by 80% Jaccard similarity on 5-word shingles.

    Documents with null text or no words are always kept.
    """
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).survivors()


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, BENCHMARK))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, in training order. Drop documents with no words."""
    return mix_sources(docs, CURRICULUM)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row's tokens to packed matrices and return the packed sequences.

    Sorting by ``part`` and ``block`` restores the order from the mixing stage. Duplicate rows are
    each packed, null ids are preserved, and null or empty text produces only the end token.
    """
    output_dir = new_scratch_path(spark, "tokens")
    return read_packed(
        write_packed(docs, output_dir, Vocabulary.load(), part=_write_order_key(docs))
    )


def _write_order_key(docs: DataFrame) -> Column | None:
    """Build a sort key that restores write order, since Spark reads files in order of size."""
    file_number = regexp_extract(input_file_name(), r"part-([0-9]+)[^/]*$", 1)
    key_parts = (
        lpad(file_number, 8, "0"),
        input_file_block_start(),
        spark_partition_id(),
    )
    sort_key = format_string("%s-%015d-%08d", *key_parts)
    try:
        docs.select(sort_key)
    except AnalysisException:
        # Rows joined from several tables have no input file; their partitions are already ordered.
        return None
    return sort_key


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
