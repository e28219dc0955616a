"""Test packing against a linear best-fit search and check that tokens round-trip exactly."""

import base64
import os
import random
from collections import Counter, defaultdict
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from monthwise.errors import StoreError
from monthwise.llm.files import read_manifest
from monthwise.llm.packing import (
    PackingLayout,
    best_fit_decreasing,
    read_packed,
    write_packed,
)
from monthwise.llm.queries import packed_sequences
from monthwise.llm.vocabulary import SEPARATOR, SPLIT_PATTERN, WHITE_SPACE, Vocabulary
from tests.builders import make_df
from tests.llm.corpora import documents, prose, with_colliding_columns


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def plain_encoding(vocabulary):
    pairs = map(bytes.split, vocabulary.content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def validate_and_unpack(sequences, seq_len, eos_id):
    """Validate each sequence's layout and count the packed copies of each ``(doc_id, tokens)``."""
    chunks_by_doc = defaultdict(dict)
    for row in sequences.toArrow().to_pylist():
        bounds, ids = row["cu_seqlens"], row["input_ids"]
        assert ids[bounds[-1] :] == [eos_id] * (seq_len - row["n_tokens"])
        assert row["position_ids"] == [
            pos for size in np.diff([*bounds, seq_len]) for pos in range(size)
        ]
        for i, key in enumerate(zip(row["doc_ids"], row["doc_numbers"], strict=True)):
            chunks = chunks_by_doc[*key, row["part"], row["block"]]
            chunks[row["doc_offsets"][i]] = ids[bounds[i] : bounds[i + 1]]
    assert all(
        sorted(chunks) == list(range(0, len(chunks) * seq_len, seq_len))
        for chunks in chunks_by_doc.values()
    )
    tokens_by_doc = {
        key: chain(*map(chunks.get, sorted(chunks)))
        for key, chunks in chunks_by_doc.items()
    }
    return Counter((key[0], tuple(tokens)) for key, tokens in tokens_by_doc.items())


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, sizes = case
    rows, columns = best_fit_decreasing(np.array(sizes, int), capacity)
    bin_loads = Counter()
    for chunk_idx in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        best_fit_load = max(
            (
                load
                for load in bin_loads.values()
                if load + sizes[chunk_idx] <= capacity
            ),
            default=0,
        )
        assert columns[chunk_idx] == bin_loads[rows[chunk_idx]] == best_fit_load
        bin_loads[rows[chunk_idx]] += sizes[chunk_idx]


def test_fragment_encoding_matches_whole_text_encoding(vocabulary, plain_encoding):
    fragments = [
        *"a'sé1.😀\n\t\xa0 \x1c<|>",
        " ",
        " ",
        " ",
        "'ll",
        SEPARATOR,
        "<|endoftext|>",
    ]
    fragments += [*WHITE_SPACE[2::3], *"\x85\u200b\u2014\u180e\u3001«"]
    rng = random.Random(0)
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)),
    ]
    counts, ids = vocabulary.encoder()(pa.array(texts))
    actual = [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == [plain_encoding.encode_ordinary(text or "") for text in texts]


def test_edge_case_rows_round_trip_exactly(spark, tmp_path, vocabulary, plain_encoding):
    rows = [(n, prose(n, n % 30)) for n in range(200)]
    rows += [
        (1, prose(1, 1)),
        (None, "no id"),
        (-1, None),
        (-2, prose(0, 20_000)),
        (-3, " a" * 63),
    ]
    docs = with_colliding_columns(
        make_df(spark, "doc_id long, text string", rows)
    ).repartition(2)
    output_dir = str(tmp_path / "with space é")
    eos_id = vocabulary.end_id
    write_packed(
        docs, output_dir, vocabulary, PackingLayout(length=64, block_tokens=3000)
    )
    manifest = read_manifest(spark, output_dir)
    expected = Counter(
        (doc_id, (*plain_encoding.encode_ordinary(text or ""), eos_id))
        for doc_id, text in rows
    )
    assert validate_and_unpack(read_packed(manifest), 64, eos_id) == expected

    matrices = [
        np.load(path, mmap_mode="r") for path in Path(output_dir).glob("*.ids.npy")
    ]
    assert len(matrices) == manifest.count() > 2
    assert {(matrix.shape[1], matrix.dtype.name) for matrix in matrices} == {
        (64, "uint16")
    }
    with pytest.raises(StoreError):
        write_packed(docs, output_dir, vocabulary)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_supports_other_tokenizer_formats(spark, tmp_path, name):
    vocab = Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], name))
    text = "hello <|endoftext|> </s> world"
    _, ids = vocab.encoder()(pa.array([text]))
    assert len(ids) and vocab.end_id not in ids
    manifest = write_packed(
        documents(spark, [text, None]), str(tmp_path), vocab, PackingLayout(8)
    )
    expected = {(0, (*ids, vocab.end_id)): 1, (1, (vocab.end_id,)): 1}
    assert validate_and_unpack(read_packed(manifest), 8, vocab.end_id) == expected


def test_long_single_character_runs_round_trip_exactly(
    spark, vocabulary, plain_encoding
):
    texts = [f"a{char * 2_000_000}z" for char in " \n7x"]
    sequences = packed_sequences(spark, {"documents": documents(spark, texts)})
    unpacked = validate_and_unpack(sequences, 2048, vocabulary.end_id)
    assert [plain_encoding.decode(ids[:-1]) for _, ids in sorted(unpacked)] == texts


def test_empty_table_produces_no_sequences(spark):
    assert packed_sequences(spark, {"documents": documents(spark, [])}).collect() == []


def test_packs_sample_corpus_with_high_utilization(
    spark, sample_dir, sample_texts, vocabulary, plain_encoding
):
    sequences = packed_sequences(spark, sample_dir)
    unpacked = validate_and_unpack(sequences, 2048, vocabulary.end_id)
    assert {
        doc_id: plain_encoding.decode(ids[:-1]) for doc_id, ids in unpacked
    } == sample_texts
    assert (
        sum(len(ids) for _, ids in unpacked.elements())
        >= 0.99 * 2048 * sequences.count()
    )
