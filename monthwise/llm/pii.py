"""PII detection and redaction using candidate generators and gradient-boosted trees.

Generators produce candidate spans that may overlap. Well-formed email addresses, IP addresses, card
numbers and international phone numbers are always accepted and marked ``certain``. The rest are
scored on format and context features and filtered by a calibrated threshold. Everything runs as a
single column expression, with no shuffle or Python worker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    expr,
    get,
    greatest,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from monthwise.functions.binding import with_pushdown_barrier, let
from monthwise.llm.boosting import trees_to_sql
from monthwise.llm.expressions import prefix_scan
from monthwise.llm.pii_candidates import PII_KINDS, candidate_spans
from monthwise.llm.pii_training import PiiModel


def find_pii(docs: DataFrame, model: PiiModel, output: str = "spans") -> DataFrame:
    """Add an array of ``(kind, start, end, certain, probability)`` PII spans found in ``text``.

    Offsets are in code points, end exclusive. Spans are sorted by start, then ``PII_KINDS`` order.
    All ``certain`` spans are kept, even if they overlap. A span accepted by the model is dropped if
    it is contained in a certain span, a longer span, or an equal span with a higher probability.

    Rows are processed independently, so duplicate rows and null ids are preserved. Null text yields
    no spans, and long text is never truncated. Empty input produces empty output. Existing columns
    are preserved, except that the column named by ``output`` is overwritten.
    """
    margin = f"{model.intercept!r}D + {model.slope!r}D * {trees_to_sql(model.trees, 'span.features')}"
    prob_sql = f"IF(span.features IS NULL, 1D, 1 / (1 + exp(-({margin}))))"
    candidates_df = docs.select(
        struct("*").alias("row"),
        with_pushdown_barrier(candidate_spans(coalesce("text", lit("")))).alias(
            "candidates"
        ),
    )
    probs = expr(f"transform(candidates, span -> {prob_sql})")
    accepted = zip_with(
        "candidates", probs, lambda span, prob: _accept_span(span, prob, model)
    )
    spans = let(sort_array(array_compact(accepted)), _drop_nested_spans)
    spans_df = candidates_df.select("row", with_pushdown_barrier(spans).alias("spans"))
    return spans_df.select(
        col("row").withField(output, col("spans")).alias("row")
    ).select("row.*")


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each ``find_pii`` span in ``text`` with a tag for its kind, such as ``[IP]``.

    Overlapping spans are merged and tagged with the kind of the first. Null text stays null.
    """
    spans_df = find_pii(docs.select(struct("*").alias("row"), "text"), model)
    text, spans = col("text"), col("spans")
    redacted = when(size(spans) > 0, _redact_spans(text, spans)).otherwise(text)
    return spans_df.select(col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def _accept_span(span: Column, prob: Column, model: PiiModel) -> Column:
    """Return the span as a sort key, or null if it is below the threshold for its kind.

    The key orders each span after every span that could suppress it.
    """
    sort_key = struct(
        span.start.alias("start"),
        (-span.end).alias("minus_end"),
        span.features.isNotNull().alias("judged"),
        (-prob).alias("minus_chance"),
        span.rank.alias("rank"),
    )
    return when(prob >= get(lit(list(model.thresholds)), span.rank), sort_key)


def _drop_nested_spans(ordered: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            return ~span.judged | (
                -span.minus_end > zeroifnull(get(max_ends, index - 1))
            )

        return F.filter(ordered, should_keep)

    def to_sortable_output(span: Column) -> Column:
        output = struct(
            get(lit(list(PII_KINDS)), span.rank).alias("kind"),
            span.start.alias("start"),
            (-span.minus_end).alias("end"),
            (~span.judged).alias("certain"),
            (-span.minus_chance).alias("probability"),
        )
        return struct(
            span.start.alias("start"), span.rank.alias("rank"), output.alias("public")
        )

    running_max_ends = prefix_scan(
        transform(ordered, lambda span: -span.minus_end), greatest
    )
    return sort_array(
        transform(let(running_max_ends, filter_spans), to_sortable_output)
    )["public"]


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace the spans in ``text`` with their tags.

    The text is split into characters once because ``substring`` rescans from the start on each call.
    """

    def build_redacted_text(parts: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chars = F.slice(
                parts.characters, (start + 1).cast("int"), (end - start).cast("int")
            )
            return array_join(chars, "")

        def redact_segment(span: Column, index: Column) -> Column:
            prev_end = zeroifnull(get(parts.reach, index - 1))
            tag = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= prev_end, concat(slice_text(prev_end, span.start), tag)
            )

        suffix = slice_text(array_max(parts.reach), size(parts.characters))
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    max_ends = prefix_scan(spans["end"], greatest)
    return let(
        struct(split(text, "").alias("characters"), max_ends.alias("reach")),
        build_redacted_text,
    )
