"""A quality classifier trained on pairwise preferences: a Bradley-Terry model over text features.

Each text has a *strength* that is linear in its features. The probability that one text is
preferred to another is the logistic function of their difference in strength. Preferences do not
determine an intercept, so the classification threshold is a quantile of the corpus strengths.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from monthwise.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    split_batches,
    text_slices,
)
from monthwise.llm.logistic import fit_logistic
from monthwise.llm.quantiles import exact_quantile
from monthwise.llm.tables import hashed_sample, materialize
from monthwise.llm.text_features import FEATURES, text_features

# Prior feature weights before training. Features not listed here default to 0.
PRIOR_WEIGHTS = {
    "capital_share": -2.0,
    "shouting_share": -2.0,
    "symbol_share": -2.0,
    "markup_share": -2.0,
    "long_word_share": -2.0,
    "repeated_phrase_share": -2.0,
    "is_blank": -20.0,
}
PRIOR_STRENGTH = 0.1
DOCUMENTS_PER_GROUP = 4


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one weight per entry in ``FEATURES``."""

    weights: tuple[float, ...] = tuple(
        PRIOR_WEIGHTS.get(name, 0.0) for name in FEATURES
    )

    def strength(self, text: Column | str) -> Column:
        """Compute the strength of a text without truncating it. Null text is treated as empty."""
        weights = np.array(self.weights)

        @arrow_udf("double")
        def strength(texts: pa.Array) -> pa.Array:
            # Unlike a matrix product, this rounds identical texts the same at any batch position.
            parts = [
                (text_features(texts[rows]) * weights).sum(axis=1)
                for rows in text_slices(texts)
            ]
            return pa.array(np.concatenate(parts))

        return strength(text)


def preference_pairs(grades: DataFrame, n_rounds: int = 8) -> DataFrame:
    """Build ``(better, worse)`` id pairs from ``(doc_id, grade)`` rows.

    The input must have one row per id and no null grades. In each of ``n_rounds`` rounds, documents
    are hashed by id into groups of about four. Each group yields one pair, its highest- and
    lowest-graded documents, unless all grades are equal. The pair count is therefore linear in the
    input size, and a document with a rare grade is paired in nearly every round.
    """
    n_groups = grades.count() // DOCUMENTS_PER_GROUP + 1
    replicated = grades.withColumn("deal", explode(sequence(lit(1), lit(n_rounds))))
    row_hash = xxhash64("doc_id", "deal")
    sort_key = struct("grade", row_hash.alias("draw"), "doc_id")
    extremes = replicated.groupBy("deal", pmod(row_hash, lit(n_groups))).agg(
        F.max(sort_key).alias("top"), F.min(sort_key).alias("bottom")
    )
    untied = extremes.filter(col("top.grade") > col("bottom.grade"))
    return untied.select("top.doc_id", "bottom.doc_id").toDF("better", "worse")


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    prior: Ranker = Ranker(),
    max_pairs: int = 50_000,
) -> Ranker:
    """Minimise the logistic loss on the feature differences of ``(better, worse)`` id pairs.

    At most ``max_pairs`` pairs are sampled by hash, which bounds the broadcast ids and the features
    collected to the driver. Duplicate pairs count each time, and pairs with a null or unknown id
    are ignored. If there are no pairs, ``prior`` is returned.
    """
    valid_pairs = preferences.select(
        col("better").cast("long"), col("worse").cast("long")
    ).dropna()
    pairs = hashed_sample(valid_pairs, ["better", "worse"], max_pairs).toArrow()
    better, worse = (pairs[name].to_numpy() for name in ("better", "worse"))
    ids, features = _collect_features(docs, np.union1d(better, worse))
    is_known = np.isin(better, ids) & np.isin(worse, ids)
    better_features, worse_features = (
        features[np.searchsorted(ids, side[is_known])] for side in (better, worse)
    )
    targets = np.ones(len(better_features))
    weights = fit_logistic(
        better_features - worse_features,
        targets,
        np.array(prior.weights),
        PRIOR_STRENGTH,
    )
    return Ranker(tuple(weights.tolist()))


def keep_top_ranked(docs: DataFrame, ranker: Ranker, fraction: float) -> DataFrame:
    """Return the top ``fraction`` of rows by ``text`` strength, preserving all columns.

    All rows tied at the threshold are kept. Duplicate rows and null ids count like any other row.
    """
    strengths = materialize(docs.select(ranker.strength("text").alias("strength")))
    threshold = exact_quantile(strengths, "strength", 1 - fraction)
    return (
        docs if threshold is None else docs.filter(ranker.strength("text") >= threshold)
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    pass_mark: float = 0.7,
    max_examples: int = 20_000,
) -> DataFrame:
    """Train a ranker and return ``(doc_id, score, predicted, strength)`` for each row.

    ``labels`` holds ``(doc_id, quality)`` with quality 0 or 1. Preferences are built from at most
    ``max_examples`` labels, sampled by hash. The threshold is the exact ``reject_share`` quantile
    of all rows' strengths. It defaults to the quantile that misclassifies the fewest sampled
    labels, or 0 if there are none. ``score`` increases with strength from 0 to 1 and equals
    ``pass_mark`` at the threshold. ``predicted`` is 1 at or above the threshold.

    Each row is scored only on its full text, so identical texts tie, and rows with null or
    duplicate ids are kept. Null text is treated as empty. Labels other than 0 and 1 are ignored,
    and an id with both counts as 1. Other columns are ignored, and empty input returns no rows.
    """
    if not 0.5 <= pass_mark < 1:
        raise ValueError("pass_mark must be at least 0.5 and under 1")
    valid_labels = labels.filter(isnotnull("doc_id") & col("quality").isin(0, 1))
    labels_by_doc = valid_labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
    all_grades = labels_by_doc.agg(F.max("quality").cast("int").alias("grade"))
    grades = materialize(hashed_sample(all_grades, ["doc_id"], max_examples))
    ranker = fit_ranker(docs, preference_pairs(grades))

    scored = materialize(
        docs.select("doc_id", ranker.strength("text").alias("strength"))
    )
    if reject_share is None:
        reject_share = _best_reject_share(scored, grades)
    threshold = exact_quantile(scored, "strength", reject_share)
    # The odds that a text at the threshold is preferred to this one.
    odds_against = exp(lit(threshold).cast("double") - col("strength"))
    score = pass_mark / (pass_mark + (1 - pass_mark) * odds_against)
    predicted = (score >= pass_mark).cast("int")
    return scored.select(
        "doc_id", score.alias("score"), predicted.alias("predicted"), "strength"
    )


def _collect_features(
    docs: DataFrame, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ``ids`` found in ``docs``, in sorted order, and their feature vectors.

    For an id with several rows, the lexicographically largest vector is used.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            vectors = to_list_array(
                np.full(len(batch), len(FEATURES)), text_features(batch["text"]).ravel()
            )
            yield batch.select(["doc_id"]).append_column("features", vectors)

    requested_ids = docs.sparkSession.createDataFrame(pa.table({"doc_id": ids}))
    texts = docs.select(col("doc_id").cast("long"), "text").join(
        broadcast(requested_ids), "doc_id"
    )
    doc_features = texts.mapInArrow(
        extract_features, "doc_id long, features array<double>"
    )
    table = (
        doc_features.groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
    )
    table = table.sort_by("doc_id")
    features = table["features"].combine_chunks().flatten().to_numpy()
    return table["doc_id"].to_numpy(), features.reshape(-1, len(FEATURES))


def _best_reject_share(scored: DataFrame, grades: DataFrame) -> float:
    """Return the midpoint of the first range of rejection rates that minimises label errors."""
    examples = scored.join(broadcast(grades), "doc_id").groupBy("doc_id", "grade")
    table = examples.agg(F.max("strength").alias("strength")).toArrow()
    levels, level_indices = np.unique(table["strength"].to_numpy(), return_inverse=True)
    # Rejecting a strength level adds one error per positive example and removes one per negative.
    costs = np.bincount(level_indices, 2 * table["grade"].to_numpy() - 1, len(levels))
    n_rejected = int(lengths_to_offsets(costs.astype(np.int64)).argmin())
    if n_rejected in (0, len(levels)):
        return float(n_rejected > 0)
    last_rejected, first_accepted = levels[n_rejected - 1 : n_rejected + 1].tolist()
    min_rejected_rows = count_if(col("strength") <= last_rejected)
    max_rejected_rows = count_if(col("strength") < first_accepted)
    return scored.agg((min_rejected_rows + max_rejected_rows) / 2 / count("*")).first()[
        0
    ]
