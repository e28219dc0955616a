"""Check token alignment against a reference that encodes full texts and scans both token lists."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from monthwise.llm import token_alignment
from monthwise.llm.queries import ALIGNED_TOKENIZERS, token_alignments
from monthwise.llm.token_alignment import (
    align_tokens,
    group_numbers,
    link_counts,
    link_support,
)
from monthwise.llm.vocabulary import WHITE_SPACE, Vocabulary
from tests.builders import make_df, sorted_tuples
from tests.llm.corpora import index_by_id, documents, prose, with_colliding_columns

PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]


@pytest.fixture(scope="module")
def vocabularies():
    return [Vocabulary.load(default=name) for name in ALIGNED_TOKENIZERS]


@pytest.fixture(scope="module")
def plain_groups(vocabularies):
    """Return a function mapping a text to its alignment groups, each a pair of token ID lists."""
    a_tokenizer = tokenizers.Tokenizer.from_buffer(vocabularies[0].content)
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=vocabularies[1].content
    )

    def decode_a_token(token):
        return bytes(
            code if code < 256 else NON_PRINTABLE_BYTES[code - 256]
            for code in map(ord, token)
        )

    def decode_b_token(piece):
        byte_match = re.fullmatch("<0x(..)>", piece)
        return (
            bytes.fromhex(byte_match[1])
            if byte_match
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        if not text:
            return []
        a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
        b_ids = b_tokenizer.encode(text)
        tokenizations = [
            (a_encoding.ids, [*map(decode_a_token, a_encoding.tokens)]),
            (
                b_ids,
                [
                    decode_b_token(b_tokenizer.id_to_piece(token_id))
                    for token_id in b_ids
                ],
            ),
        ]
        if any(
            b"".join(token_bytes) != f" {text}".encode()
            for _, token_bytes in tokenizations
        ):
            return []
        a_by_end, b_by_end = (
            dict(zip(accumulate(map(len, token_bytes)), ids))
            for ids, token_bytes in tokenizations
        )
        groups = [([], [])]
        for end in sorted(a_by_end | b_by_end):
            for token_ids, id_by_end in zip(groups[-1], (a_by_end, b_by_end)):
                token_ids += [id_by_end[end]] if end in id_by_end else []
            if end in a_by_end and end in b_by_end:
                groups.append(([], []))
        return groups[:-1]

    return align_text


def reference_report(rows, align_text):
    grouped = [(doc_id, align_text(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in grouped for a, b in groups)
    max_counts = defaultdict(int)
    for (_, b_id), n in counts.items():
        max_counts[b_id] = max(max_counts[b_id], n)

    def build_report_row(doc_id, groups):
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        return (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
            hashlib.sha256(serialized.encode()).hexdigest() if groups else "",
        )

    return Counter(build_report_row(*row) for row in grouped)


def make_edge_case_texts(n_texts):
    """Generate random texts from characters and strings that tokenizers handle specially."""
    fragments = [
        *"a'sé1.😀я\x00\x1c—«",
        *WHITE_SPACE[::2],
        *"      \n\r",
        "'ll",
        "the",
        "ing",
        "中文",
    ]
    fragments += ["<|endoftext|>", "<s>", "<unk>", "<0x41>"]
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(n_texts)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.sets(st.integers(1, 39)), st.sets(st.integers(1, 39)))
def test_group_number_counts_preceding_shared_boundaries(a_offsets, b_offsets):
    end_offsets = [
        np.array(sorted({*offsets, 40})) for offsets in (a_offsets, b_offsets)
    ]
    for token_ends, group_ids in zip(end_offsets, group_numbers(*end_offsets)):
        assert group_ids.tolist() == [
            sum(offset < end for offset in a_offsets & b_offsets) for end in token_ends
        ]


def test_long_chain_of_overlapping_tokens_forms_single_group():
    size = 1_000_000
    a, b = group_numbers(
        np.arange(2, size + 1, 2), np.append(np.arange(1, size, 2), size)
    )
    assert not a.any() and not b.any()


def test_ids_groups_and_links_match_reference_on_edge_cases(
    spark, vocabularies, plain_groups, monkeypatch
):
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", 1000)
    monkeypatch.setattr(token_alignment, "REMEMBERED_BYTES", 20_000)
    texts = make_edge_case_texts(3000)
    for doc_id, row in index_by_id(
        align_tokens(documents(spark, texts), *vocabularies)
    ).items():
        groups = plain_groups(texts[doc_id])
        for side, actual in enumerate(
            [zip(row.a_ids, row.a_groups), zip(row.b_ids, row.b_groups)]
        ):
            assert [*actual] == [
                (id_, n) for n, group in enumerate(groups) for id_ in group[side]
            ]
        assert row.n_groups == len(groups)
        assert {link[:2]: link.times for link in row.links} == Counter(
            (a[-1], b[-1]) for a, b in groups
        )


def test_handles_edge_case_rows(spark, plain_groups):
    rows = [
        (1, "twice"),
        (1, "twice"),
        (1, "other"),
        (None, "no id"),
        (2, None),
        (3, ""),
        (4, " "),
    ]
    rows += [
        (5, "a ▁ mark comes back as a space"),
        (6, prose(0, 50_000)),
        (7, " " * 100_000 + "x"),
    ]
    docs = with_colliding_columns(make_df(spark, "doc_id long, text string", rows))
    actual = sorted_tuples(token_alignments(spark, {"documents": docs}))
    assert Counter(actual) == reference_report(rows, plain_groups)
    assert [row[0] for row in actual if row[1:] == (0, 0, 0, 0, 0, 0, "")] == [2, 3, 5]


@pytest.mark.parametrize("texts", [[], [None, "", "▁"]])
def test_reports_zero_counts_without_tokens(spark, texts):
    actual = sorted_tuples(
        token_alignments(spark, {"documents": documents(spark, texts)})
    )
    assert actual == [(n, 0, 0, 0, 0, 0, 0, "") for n in range(len(texts))]


def test_link_support_uses_counts_from_another_corpus(spark, vocabularies):
    reference_df, new_df = (
        align_tokens(documents(spark, [text]), *vocabularies)
        for text in ("the the cat", "the dog")
    )
    support_df = new_df.select(
        link_support("links", link_counts(reference_df)).alias("support")
    )
    assert sorted_tuples(support_df, "support.*") == [(2, 1, 2)]


def test_vocabulary_aligns_one_to_one_with_its_rank_file(spark, vocabularies):
    docs = documents(spark, make_edge_case_texts(200))
    for row in align_tokens(docs, vocabularies[0], Vocabulary.load()).collect():
        assert row.a_ids == row.b_ids
        assert row.a_groups == row.b_groups == [*range(row.n_groups)]


def test_rejects_lossy_tokenizer(spark, vocabularies):
    lossy = Vocabulary.load(default="word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        align_tokens(documents(spark, []), lossy, vocabularies[1])


def test_sample_corpus_matches_reference(spark, sample_dir, sample_texts, plain_groups):
    actual = sorted_tuples(token_alignments(spark, sample_dir))
    assert Counter(actual) == reference_report(sample_texts.items(), plain_groups)
