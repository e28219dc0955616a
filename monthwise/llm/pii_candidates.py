"""High-recall generation of candidate PII spans, and feature extraction for each span.

Patterns use possessive quantifiers and lookbehind guards, so a run of a million digits or letters
is scanned in linear time without growing the stack. These optimizations do not change the matches.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    concat,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from monthwise.functions.binding import let
from monthwise.llm.expressions import prefix_scan

CONTEXT_CHARS = 32
# Matches of the same kind separated by at most this many characters (e.g. " or ") form a list.
LIST_GAP_CHARS = 6


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Return whether a string has 12 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, digit).otherwise(doubled).cast("int")

    def is_valid(digits: Column) -> Column:
        total = aggregate(
            transform(split(reverse(digits), ""), weight_digit), lit(0), _add
        )
        return when(length(digits).between(12, 19), total % 10 == 0).otherwise(False)

    return let(extract_digits(value), is_valid)


def _add(total: Column, value: Column) -> Column:
    return total + value


def _is_valid_ipv4(value: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    return value.rlike(rf"^{octet}(?:\.{octet}){{3}}$")


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost, non-overlapping matches of a regex.

    If a ``certain`` validator is set, matches that pass it are always PII and the rest are dropped.
    Otherwise, the model scores them. ``trigger`` is a cheap prefilter: text that does not match it
    is skipped.
    """

    kind: str
    pattern: str
    trigger: str = "[0-9]"
    certain: Callable[[Column], Column] | None = None


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OBFUSCATED_AT = r"(?: ?[\[({](?:at|AT)[\])}] ?| @ )"
_OBFUSCATED_DOT = r"(?:\.| ?[\[({](?:dot|DOT)[\])}] ?)"
_ASSIGNMENT_PATTERN = "[=:]|asswor[dt] ist? "
# Generators with a ``certain`` validator must come first.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda _: lit(True),
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", certain=_is_valid_ipv4
    ),
    CandidateGenerator("card", "[0-9](?:[ -]?[0-9])++", certain=passes_luhn),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        certain=lambda value: length(extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "mailbox",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_OBFUSCATED_AT}[\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++",
        r"[@\[({]",
    ),
    CandidateGenerator(
        "telephone",
        r"(?<![\w.+-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w-])",
    ),
    CandidateGenerator("ssn", r"(?<![\w.-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"),
    CandidateGenerator(
        "account",
        r"(?<![\w.-])(?:[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}"
        r"|[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)(?![\w-])",
    ),
    CandidateGenerator(
        "host", r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])", ":"
    ),
    CandidateGenerator(
        "birthdate",
        r"(?<![\w./-])(?:[0-9]{4}|[0-9]{1,2})([./-])[0-9]{1,2}\1[0-9]{2,4}(?![\w/-])",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9]|A[KS]IA)[\w+/-]{16,}+",
        "[0-9]|A[KS]IA",
    ),
    CandidateGenerator(
        "password",
        rf"""(?<=(?:{_ASSIGNMENT_PATTERN}) ?["']?)[^\s"',;=:]{{6,}}+""",
        _ASSIGNMENT_PATTERN,
    ),
)
PII_KINDS = tuple(generator.kind for generator in CANDIDATE_GENERATORS)
CERTAIN_PII_KINDS = tuple(
    generator.kind for generator in CANDIDATE_GENERATORS if generator.certain
)

# Keywords that indicate a span's type when they appear shortly before it.
CONTEXT_KEYWORDS = {
    "contact": (
        "call|phone|tel|mobile|cell|fax|contact|reach|dial|mail|email|write"
        "|telephone|telefon|handy|téléphone|portable|teléfono|móvil"
    ),
    "payment": "card|visa|mastercard|amex|iban|account|pay|wire|bank|karte|konto|carte|tarjeta",
    "identity": "ssn|social|security|taxpayer",
    "birth": "born|birth|birthday|dob|geboren|geburtsdatum|née?|naissance|nacid[ao]|nacimiento",
    "credential": "password|passwd|pwd|passphrase|passwort|kennwort|passe|contraseña",
    "access": "secret|token|key|apikey|bearer",
    "network": "ip|ipv6|host|address|client|mac",
    "catalogue": (
        "order|invoice|isbn|sku|part|serial|tracking|ticket|item|ref|no"
        "|bestellung|rechnung|commande|facture|pedido|factura"
    ),
    "software": "commit|checksum|sha|sha1|sha256|md5|hash|digest|version|build|revision",
}
# Regex features that describe a span's format.
FORMAT_PATTERNS = {
    "hexadecimal": r"^\p{XDigit}+$",
    "area_code": r"^\(",
    "leading_zero": r"^\(?0",
    "country_code": "^[A-Z]{2}[0-9]{2}",
    "key_prefix": r"^(?:A[KS]IA[A-Z0-9]{16}$|gh[pos]_|sk[-_]|xox[abp]-|AIza)",
}
CHAR_COUNT_PATTERNS = ("[0-9]", "[A-Z]", "[a-z]", " ", "-", r"\.", ":", "[_/]")


def candidate_spans(text: Column) -> Column:
    """Return all candidate spans in a non-null text as an array of structs. Spans may overlap.

    Each struct has ``start`` and ``end`` offsets in code points, ``rank`` (the index of its kind in
    ``PII_KINDS``), and ``features`` (null for ``certain`` spans).
    """

    def generate_all(bound_text: Column) -> Column:
        return concat(
            *(
                _generate_candidates(bound_text, rank)
                for rank in range(len(CANDIDATE_GENERATORS))
            )
        )

    def with_features(span: Column) -> Column:
        features = when(span.rank >= len(CERTAIN_PII_KINDS), _features(span))
        return struct(
            *(span[name].alias(name) for name in ("start", "end", "rank")),
            features.alias("features"),
        )

    return transform(let(text, generate_all), with_features)


def _generate_candidates(text: Column, rank: int) -> Column:
    generator = CANDIDATE_GENERATORS[rank]

    def locate_matches(segments: Column) -> Column:
        """Convert matches to spans, using cumulative match and gap lengths as end offsets."""
        values, gaps = segments["values"], segments.gaps
        strides = transform(
            values, lambda value, i: length(get(gaps, i)) + length(value)
        )
        list_markers = transform(
            gaps, lambda gap, i: i * (length(gap) > LIST_GAP_CHARS).cast("int")
        )

        def build_spans(context: Column) -> Column:
            """Build spans, giving every item in a list the left context of its first item."""

            def to_span(end: Column, index: Column) -> Column:
                before = get(context.tails, get(context.heads, index))
                return _build_span(
                    rank, get(values, index), end, before, get(gaps, index + 1)
                )

            return array_compact(transform(prefix_scan(strides, add), to_span))

        left_contexts = transform(
            gaps, lambda gap: lower(right(gap, lit(CONTEXT_CHARS)))
        )
        list_starts = prefix_scan(list_markers, greatest, "int")
        return let(
            struct(left_contexts.alias("tails"), list_starts.alias("heads")),
            build_spans,
        )

    def with_gaps(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, generator.pattern))
        return struct(values.alias("values"), gaps.alias("gaps"))

    matches = regexp_extract_all(text, lit(generator.pattern), 0)
    spans = let(let(matches, with_gaps), locate_matches)
    return when(text.rlike(generator.trigger), spans).otherwise(array())


def _build_span(
    rank: int, value: Column, end: Column, before: Column, after: Column
) -> Column:
    span = struct(
        (end - length(value)).alias("start"),
        end.alias("end"),
        lit(rank).alias("rank"),
        value.alias("value"),
        before.alias("before"),
        substring(after, 1, CONTEXT_CHARS).alias("after"),
    )
    validator = CANDIDATE_GENERATORS[rank].certain
    return when(validator(value), span) if validator else span


def _features(span: Column) -> Column:
    value = span.value
    before = span.before
    after = span.after
    features = [
        *(span.rank == rank for rank in range(len(CERTAIN_PII_KINDS), len(PII_KINDS))),
        length(value),
        *(regexp_count(value, lit(pattern)) for pattern in CHAR_COUNT_PATTERNS),
        *(value.rlike(pattern) for pattern in FORMAT_PATTERNS.values()),
        passes_luhn(value),
        *(
            before.rlike(f"(?<![a-z])(?:{keywords})(?![a-z])")
            for keywords in CONTEXT_KEYWORDS.values()
        ),
        before.rlike("""[=:] ?["']?$"""),
        before.rlike("[$€£#] ?$"),
        after.rlike(r"^ ?(?:[%€]|(?:USD|EUR|km|kg|ms|bytes|units|people)\b)"),
    ]
    return array(*(feature.cast("double") for feature in features))
