"""Train the PII span classifier and calibrate a decision threshold for each PII kind."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    exists,
    get,
    inline,
    lit,
    pmod,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from monthwise.llm.boosting import Tree, fit_trees, predict
from monthwise.llm.logistic import fit_logistic, sigmoid
from monthwise.llm.pii_candidates import PII_KINDS, candidate_spans

# Each placeholder in a value template is replaced by a random character from its alphabet.
PLACEHOLDER_ALPHABETS = {
    "#": "0123456789",
    "%": "0123456789abcdef",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "&": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
}
PHONE_TEMPLATES = "(###) ###-####|###-###-####|###.###.####|0## #### ####|0###/#######"
CARD_TEMPLATES = "4###############|5### #### #### ####|4###.####.####.####"
DATE_TEMPLATES = "19##-0#-1#|0#/1#/19##|1#.0#.19##"
DIGEST_TEMPLATES = "|".join("%" * length for length in (16, 18, 24, 32, 40, 64))
# Synthetic example templates: (is PII, prefixes, value templates, suffixes).
# Alternatives are pipe-delimited.
EXAMPLE_TEMPLATES = (
    (
        True,
        "|write to |mail |contact: ",
        "~~~~ [at] ~~~~~ [dot] org|~~.~~~(at)~~~~.net|~~~# @ ~~~.com",
        "",
    ),
    (True, "||call |phone: |tel. |reach me on ", PHONE_TEMPLATES, ""),
    (True, "call |phone: |mobile |fax ", "##########|### ### ####|0## #######", ""),
    (True, "|SSN |ssn: ", "###-##-####", ""),
    (True, "SSN |social security number ", "#########|### ## ####", ""),
    (True, "card |visa |pay with |account: ", CARD_TEMPLATES, ""),
    (True, "|IBAN |wire to ", "DE## #### #### #### #### ##|GB##^^^^##############", ""),
    (
        True,
        "|host |client ip ",
        "2001:db8:%%%%:%%:%%%%:%%%:%%%%:%%%%|2001:db8::%%%%:%%|%%:%%:%%:%%:%%:%%",
        "",
    ),
    (True, "born |born on |date of birth: |DOB ", DATE_TEMPLATES, ""),
    (True, "||key |export ID=", f"AKIA{'^' * 16}|ghp_{'&' * 35}#|sk-#{'&' * 31}", ""),
    (
        True,
        'token = "|api_key=|secret: |Bearer |password=',
        f"{DIGEST_TEMPLATES}|{'&' * 23}#",
        "",
    ),
    (
        True,
        "password=|password: |pwd = '|passphrase: |the password is ",
        "&&&&&&&&|~~~~~~##!|~~~~~~~~~~|&&&&&&&&&&&&&&",
        "",
    ),
    (False, "key: |secret: |token: ", "~~~~~~~|~~~~~~~~~", ""),
    (
        False,
        "order |invoice no. |tracking |serial: |ticket #|ISBN ",
        f"{PHONE_TEMPLATES}|{CARD_TEMPLATES}|###-##-####",
        "",
    ),
    (
        False,
        "||about |total: |$",
        "########|#########|##########|### ### ###",
        "| units| bytes| USD| people",
    ),
    (
        False,
        "|number |count: ",
        "################|#### #### #### ####|##############",
        "",
    ),
    (
        False,
        "|years |values ",
        "19## 19## 20## 20##|## #### ####|### ## ####|###.######",
        "",
    ),
    (
        False,
        "|on |published |updated: |version ",
        f"{DATE_TEMPLATES}|20##-0#-2#|#.#.##",
        "",
    ),
    (False, "|at |time: |took ", "1#:3#:4#|#:0#:1#", ""),
    (False, "|commit |checksum: |sha256=|revision ", DIGEST_TEMPLATES, ""),
    (
        False,
        "|see |file ",
        "~~~~~_~~~~~~_####_~~~|~~~/~~~~~/v#/~~~~~~~|~~~~~~~~-~~~~~-20##",
        "",
    ),
    (
        False,
        'note: |colour=|name = "|http:|as follows: ',
        "~~~~~~~~|~~~~~~##|//~~~~~~.org/~~~|&&&&&&&",
        "",
    ),
    (False, "|sold ", "## @ #.##", ""),
)
FILLER_PREFIXES = "|and so |It was then that |Wir sehen, |como se dice |Thanks again.\n"
FILLER_SUFFIXES = " and more|. Then|, too|\n|"


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, their Platt scaling coefficients, and a decision threshold per PII kind."""

    trees: tuple[Tree, ...]
    intercept: float
    slope: float
    thresholds: tuple[float, ...]


def synthetic_examples(
    spark: SparkSession, n_examples: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate ``(text, spans)`` examples of PII and hard negatives, with and without context.

    Use these for training when annotated text is unavailable or cannot be retained.
    """

    def random_index(salt: str, bound: Column, *extra_keys: Column) -> Column:
        return pmod(xxhash64("id", lit(seed), lit(salt), *extra_keys), bound).cast(
            "int"
        )

    def random_choice(salt: str, choices: Column) -> Column:
        options = split(choices, r"\|")
        return get(options, random_index(salt, size(options)))

    def fill_placeholder(char: Column, index: Column) -> Column:
        alphabets = create_map(
            *(lit(part) for pair in PLACEHOLDER_ALPHABETS.items() for part in pair)
        )
        alphabet = coalesce(try_element_at(alphabets, char), char)
        return substring(
            alphabet, random_index("letter", F.length(alphabet), index) + 1, 1
        )

    template_index = (col("id") % len(EXAMPLE_TEMPLATES)).cast("int")
    is_pii, prefixes, templates, suffixes = (
        get(lit(list(column)), template_index)
        for column in zip(*EXAMPLE_TEMPLATES, strict=True)
    )
    parts_df = spark.range(n_examples).select(
        is_pii.alias("personal"),
        concat(
            random_choice("filler", lit(FILLER_PREFIXES)),
            random_choice("lead", prefixes),
        ).alias("lead"),
        array_join(
            transform(split(random_choice("form", templates), ""), fill_placeholder), ""
        ).alias("value"),
        concat(
            random_choice("tail", suffixes),
            random_choice("ending", lit(FILLER_SUFFIXES)),
        ).alias("tail"),
    )
    start = F.length("lead")
    span = struct(start.alias("start"), (start + F.length("value")).alias("end"))
    return parts_df.select(
        concat("lead", "value", "tail").alias("text"),
        when(col("personal"), array(span)).otherwise(array()).alias("spans"),
    )


def fit_pii_model(
    examples: DataFrame,
    precision: float = 0.95,
    max_candidates: int = 50_000,
    n_trees: int = 30,
    depth: int = 5,
) -> PiiModel:
    """Train on ``(text, spans)`` rows annotated with the ``start`` and ``end`` of each PII value.

    A candidate is positive if it exactly matches an annotated span. Candidates nested inside one
    are excluded, since the enclosing span would suppress them. At most ``max_candidates`` are
    sampled by hash and collected to the driver. Three quarters are used to fit the trees. The rest
    are held out for calibration and to select, for each kind, the lowest threshold of at least 0.5
    that meets the target ``precision``.
    """
    candidates_df = examples.filter(col("text").isNotNull()).select(
        xxhash64("text").alias("draw"),
        coalesce("spans", array()).alias("spans"),
        inline(candidate_spans(col("text"))),
    )
    start, end = col("start"), col("end")
    is_exact_match = exists(
        "spans", lambda span: (span.start == start) & (span.end == end)
    )
    is_contained = exists(
        "spans", lambda span: (span.start <= start) & (span.end >= end)
    )
    rows = (
        candidates_df.filter(
            col("features").isNotNull() & (is_exact_match | ~is_contained)
        )
        .select(
            "draw",
            "start",
            "rank",
            is_exact_match.cast("int").alias("label"),
            "features",
        )
        .orderBy("draw", "start", "rank", "label")
        .limit(max_candidates)
        .collect()
    )
    if len({row.label for row in rows}) < 2:
        raise ValueError("the examples must give both right and wrong candidates")

    text_hashes, _, ranks, labels, features = map(np.array, zip(*rows, strict=True))
    held_out = text_hashes % 4 == 0
    trees = fit_trees(features[~held_out], labels[~held_out], n_trees, depth)
    margins = np.column_stack(
        [np.ones(held_out.sum()), predict(trees, features[held_out])]
    )
    coefficients = fit_logistic(
        margins, labels[held_out], np.array([0.0, 1.0]), strength=1.0
    )
    probs = sigmoid(margins @ coefficients)
    thresholds = (
        _lowest_threshold(probs[kind_mask], labels[held_out][kind_mask], precision)
        for kind_mask in (ranks[held_out] == rank for rank in range(len(PII_KINDS)))
    )
    return PiiModel(trees, *coefficients.tolist(), tuple(thresholds))


def _lowest_threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    for threshold in np.linspace(0.5, 0.99, 50).tolist():
        accepted_labels = labels[probs >= threshold]
        if accepted_labels.sum() >= precision * len(accepted_labels):
            return threshold
    return 1.0
