"""Mix data sources to target weights that follow a training curriculum.

Each source has a piecewise-linear schedule of weights at evenly spaced points in training. The
schedule's integral determines the source's share of the word budget. Its documents are ordered by
a deterministic hash, and each is assigned the training position at which the source's cumulative
demand reaches the document's midpoint. Sorting by position gives the training order. Only
DataFrame functions are used.

A null source is treated as a regular source and ranks last. Documents with no words have size 0
and are never sampled. Rows with a null ``doc_id`` are dropped, and duplicate ids are resolved by
``deduplicate_by_id``. Texts are counted in full regardless of length, position ties are broken by
id, and empty input produces empty output. Other columns do not affect the mixture.
"""

from collections.abc import Callable, Mapping, Sequence
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from monthwise.llm.expressions import first_words, prefix_scan, word_count
from monthwise.llm.tables import (
    deduplicate_by_id,
    materialize,
    with_exclusive_prefix_sum,
)
from monthwise.operators.skew import salted_join

# Maps a source's name and zero-based rank by name to an array of two or more weights.
Schedule = Callable[[Column, Column], Column]


def cyclic_schedule(*schedules: Sequence[float]) -> Schedule:
    """Assign schedules to sources round-robin, ordered by source name."""
    return lambda _, rank: get(
        array(*map(_weights, schedules)), (rank % len(schedules)).cast("int")
    )


def named_schedule(
    schedules: Mapping[str | None, Sequence[float]], default: Sequence[float] = (0, 0)
) -> Schedule:
    """Assign schedules by source name, falling back to ``default`` for unlisted sources."""

    def schedule(source: Column, _rank: Column) -> Column:
        cases = (
            when(source.eqNullSafe(name), _weights(weights))
            for name, weights in schedules.items()
        )
        return coalesce(*cases, _weights(default))

    return schedule


def plan_mixture(
    docs: DataFrame,
    schedule: Schedule,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    cut_last: bool = False,
) -> DataFrame:
    """Build a sampling plan with one row per document.

    Each row has ``source``, ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    The budget, ``budget_share`` times the total word count, is allocated to sources by weight. Each
    target is capped at ``max_epochs`` times the source's size, and the excess is redistributed.
    Documents are sampled whole, so a source can miss its target by up to half a document. This can
    be significant for small sources with long documents; ``cut_last`` truncates the last copy to
    meet the target to the nearest word.

    ``positions`` holds the training position, from 0 to 1, of each sampled copy. The result is
    independent of row order and partitioning.
    """
    return _build_plan(
        deduplicate_by_id(docs), schedule, budget_share, max_epochs, cut_last
    )


def mix_sources(
    docs: DataFrame,
    schedule: Schedule,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    position: str | None = None,
    cut_last: bool = False,
) -> DataFrame:
    """Return one ``docs`` row per copy sampled by ``plan_mixture``, range-sorted for training.

    Set ``position`` to write each copy's training position to that column, overwriting it if it
    exists. Truncation by ``cut_last`` changes only the ``text`` column.
    """
    docs = deduplicate_by_id(docs)
    plan = _build_plan(docs, schedule, budget_share, max_epochs, cut_last)
    sampled = plan.filter(col("taken") > 0).select(
        "doc_id", "size", "taken", "positions"
    )
    full_rows = docs.select("doc_id", struct("*").alias("row"))
    # The plan grows with the corpus but is narrow; a shuffle hash join avoids sorting all texts.
    joined = full_rows.join(sampled.hint("shuffle_hash"), "doc_id")
    copies = joined.select("*", posexplode("positions").alias("copy", "position"))
    row = col("row")
    if cut_last:
        text = col("row.text")
        n_words = col("taken") - col("copy") * col("size")
        truncated = when(n_words < col("size"), first_words(text, n_words))
        row = row.withField("text", truncated.otherwise(text))
    if position:
        row = row.withField(position, col("position"))
    return copies.orderBy("position", "doc_id").select(row.alias("row")).select("row.*")


def _weights(schedule: Sequence[float]) -> Column:
    if len(schedule) < 2 or min(schedule) < 0:
        raise ValueError("a schedule is two or more weights, none of them negative")
    return array(*(lit(float(weight)) for weight in schedule))


def _build_plan(
    docs: DataFrame,
    schedule: Schedule,
    budget_share: float,
    max_epochs: int,
    cut_last: bool,
) -> DataFrame:
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    sizes = materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    sources = _source_targets(sizes, schedule, budget_share, max_epochs)
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    with_offsets = with_exclusive_prefix_sum(
        sizes, ["source"], sort_keys, col("size"), "ahead"
    )

    # Wrap the source in a struct to make the join null-safe.
    join_key = {"key": struct("source")}
    joined = salted_join(
        with_offsets.withColumns(join_key),
        sources.withColumns(join_key).drop("source"),
        ["key"],
        spread_by=["doc_id"],
        count_in=sizes.withColumns(join_key),
    )
    epochs = sequence(lit(0), lit(max_epochs - 1))
    epoch_copies = transform(epochs, lambda epoch: _epoch_copy(epoch, cut_last))
    areas = transform(
        "copies", lambda copy: copy.middle / col("target") * col("weight")
    )
    plan = joined.withColumn(
        "copies", F.filter(epoch_copies, lambda copy: copy.words > 0)
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        aggregate(
            "copies", lit(0).cast("long"), lambda acc, copy: acc + copy.words
        ).alias("taken"),
        "source",
        transform(areas, _invert_schedule_integral).alias("positions"),
    )
    return materialize(plan)


def _epoch_copy(epoch: Column, cut_last: bool) -> Column:
    """Return a document's sampled word count and midpoint offset in its source for one epoch."""
    size, target = col("size"), col("target")
    start = epoch * col("source_size") + col("ahead")
    if cut_last:
        n_words = least(size, F.round(target).cast("long") - start)
    else:
        n_words = when(start + size / 2 < target, size).otherwise(0)
    return struct(n_words.alias("words"), (start + n_words / 2).alias("middle"))


def _source_targets(
    sizes: DataFrame, schedule: Schedule, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target, weights and cumulative schedule integrals (``areas``)."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_exclusive_prefix_sum(
        totals, [], [asc_nulls_last("source")], lit(1), "rank"
    )
    weights = col("weights")
    n_steps = F.size("weights") - 1
    trapezoids = transform(
        sequence(lit(1), n_steps),
        lambda step: (get(weights, step - 1) + get(weights, step)) / 2,
    )
    sources = materialize(
        ranked.withColumn("weights", schedule(col("source"), col("rank")))
        .withColumn(
            "areas",
            transform(
                prefix_scan(trapezoids, add, "double"), lambda area: area / n_steps
            ),
        )
        .withColumn("weight", array_max("areas"))
    )
    max_words = col("source_size").cast("double") * max_epochs
    scale = _solve_words_per_weight(sources, max_words, budget_share)
    return sources.withColumn("target", least(col("weight") * scale, max_words))


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, budget_share: float
) -> float:
    """Find the weight multiplier at which targets, capped at ``max_words``, exhaust the budget."""
    scale, n_uncapped = 0.0, None
    while True:
        is_uncapped = col("weight") * scale < max_words
        totals = sources.agg(
            (F.sum("source_size") * budget_share).alias("budget"),
            zeroifnull(F.sum(when(~is_uncapped, max_words))).alias("spent"),
            F.sum(when(is_uncapped, col("weight"))).alias("weight"),
            count_if(is_uncapped).alias("n_open"),
        ).first()
        if not totals.weight or totals.n_open == n_uncapped:
            return scale
        scale = max(scale, (totals.budget - totals.spent) / totals.weight)
        n_uncapped = totals.n_open


def _invert_schedule_integral(area: Column) -> Column:
    """Return the training position at which the integral of a source's schedule equals ``area``."""
    weights = col("weights")
    areas = col("areas")
    n_steps = F.size("areas")
    step = least(
        F.size(F.filter(areas, lambda cumulative: cumulative < area)), n_steps - 1
    )
    residual = (area - zeroifnull(get(areas, step - 1))) * n_steps
    intercept = get(weights, step)
    slope = get(weights, step + 1) - get(weights, step)
    # Solve intercept * x + slope * x^2 / 2 = residual in a form that is also valid for zero slope.
    sqrt_disc = sqrt(greatest(intercept * intercept + 2 * slope * residual, lit(0.0)))
    return least(
        (step + zeroifnull(try_divide(2 * residual, intercept + sqrt_disc))) / n_steps,
        lit(1.0),
    )
