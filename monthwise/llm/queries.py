"""Queries that run each operator over a full source table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    sha2,
    size,
    transform,
)

from monthwise.llm.chat import render_per_participant
from monthwise.llm.decontamination import contamination_report
from monthwise.llm.jaccard import JaccardJoin
from monthwise.llm.mixing import cyclic_schedule, plan_mixture
from monthwise.llm.packing import read_packed, write_packed
from monthwise.llm.pii import find_pii
from monthwise.llm.pii_candidates import CERTAIN_PII_KINDS
from monthwise.llm.pii_training import fit_pii_model, synthetic_examples
from monthwise.llm.quality import fit_line_chain, assess_quality
from monthwise.llm.ranking import classify_quality
from monthwise.llm.repeats import remove_repeats
from monthwise.llm.spelling import spelling_variants
from monthwise.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    LABELS,
    PAGES,
    materialize,
)
from monthwise.llm.token_alignment import align_tokens, link_counts, link_support
from monthwise.llm.token_digests import DIGEST_SUMMARIZER
from monthwise.llm.toxicity import ToxicityModel, toxicity_features
from monthwise.llm.toxicity_training import fit_toxicity
from monthwise.llm.vocabulary import Vocabulary
from monthwise.llm.warc import index_pages, read_warc, write_warc
from monthwise.scratch import new_scratch_path
from monthwise.sources.tables import Source, read_table

# Source weights at the start, middle and end of training, averaging 5, 2 and 1. Training favors
# the main sources early on and gradually upweights the others.
CURRICULUM = cyclic_schedule((6, 5.5, 3), (1.5, 1.75, 3), (0.5, 0.75, 2))
# Default tokenizer files in TOKENIZER_DIR for token alignment.
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def repeated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Find repeated passages of 50 or more words and deduplicate them, keeping the first copy."""
    return remove_repeats(read_table(spark, source, DOCUMENTS))


def personal_data(spark: SparkSession, source: Source) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with a hash of the ``certain`` ones."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    docs = read_table(spark, source, DOCUMENTS).select("doc_id", "text")
    return find_pii(docs, fit_pii_model(synthetic_examples(spark))).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in CERTAIN_PII_KINDS),
        sha2(format_spans(F.filter("spans", lambda span: span.certain)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
    )


def is_held_out(folds: int = 5, fold: int = 0) -> Column:
    """Return whether ``doc_id`` hashes to the ``fold`` that is held out from training."""
    return crc32(col("doc_id").cast("string")) % folds == fold


def toxicity_model(
    spark: SparkSession, docs: DataFrame, source: Source
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the source's labels, excluding the held-out fold."""
    return fit_toxicity(docs, read_table(spark, source, LABELS).filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's toxicity from 0 to 1 and flag those held out from training."""
    docs = read_table(spark, source, DOCUMENTS)
    features = toxicity_features("text", toxicity_model(spark, docs, source))
    return docs.select("doc_id", features.alias("found")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "found.score",
        (col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.n_matches",
    )


def quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's quality metrics, boilerplate lines and quality filter result."""
    docs = read_table(spark, source, DOCUMENTS)
    model = fit_line_chain(docs, read_table(spark, source, LABELS))
    assessed_df = docs.select("doc_id", assess_quality("text", model).alias("verdict"))
    return assessed_df.select("doc_id", "verdict.*")


def source_mixture(spark: SparkSession, source: Source) -> DataFrame:
    """Plan how much of each document the curriculum samples and when, sorted by first position.

    The last sampled copy in each source is truncated to meet the target word count exactly.
    """
    plan_df = plan_mixture(
        read_table(spark, source, DOCUMENTS), CURRICULUM, cut_last=True
    )
    return plan_df.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def benchmark_leaks(spark: SparkSession, source: Source) -> DataFrame:
    """Report benchmark contamination per document, matching passages with up to 10% edits."""
    docs, benchmark = (
        read_table(spark, source, table) for table in (DOCUMENTS, BENCHMARK)
    )
    return contamination_report(docs, benchmark)


def packed_sequences(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents as packed matrices of token ids, and read their sequences back."""
    docs = read_table(spark, source, DOCUMENTS)
    output_path = out_dir or new_scratch_path(spark, "tokens")
    return read_packed(write_packed(docs, output_path, Vocabulary.load(tokenizer)))


def near_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity on 4-word shingles."""
    docs = read_table(spark, source, DOCUMENTS)
    return JaccardJoin(docs, shingle_words=4, threshold=0.85).groups().drop("class_id")


def chat_perspectives(spark: SparkSession, source: Source) -> DataFrame:
    """Render each conversation once per participant, as training text with their loss mask."""
    return render_per_participant(read_table(spark, source, CONVERSATIONS))


def warc_round_trip(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back by byte range, and index the records."""
    archives = write_warc(
        read_table(spark, source, PAGES), out_dir or new_scratch_path(spark, "warc")
    )
    return index_pages(read_warc(archives))


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's quality from 0 to 1 (pass threshold 0.7) and flag those held out."""
    held_out = is_held_out(folds=4, fold=2)
    docs, labels = (read_table(spark, source, table) for table in (DOCUMENTS, LABELS))
    scored_df = classify_quality(docs, labels.filter(~held_out), pass_mark=0.7)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def token_alignments(
    spark: SparkSession,
    source: Source,
    *,
    tokenizer_a: str | None = None,
    tokenizer_b: str | None = None,
) -> DataFrame:
    """Align two tokenizations of each document and report corpus-wide support for its links."""
    vocab_a, vocab_b = map(
        Vocabulary.load, (tokenizer_a, tokenizer_b), ALIGNED_TOKENIZERS
    )
    aligned_df = materialize(
        align_tokens(
            read_table(spark, source, DOCUMENTS), vocab_a, vocab_b, DIGEST_SUMMARIZER
        )
    )
    support_df = aligned_df.withColumn(
        "support", link_support("links", link_counts(aligned_df))
    )
    return support_df.select(
        "doc_id", "n_a", "n_b", "n_groups", "support.*", "groups_sha256"
    )


def spelling_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Map words with at least six letters and five occurrences to their more frequent spelling."""
    return spelling_variants(read_table(spark, source, DOCUMENTS))
