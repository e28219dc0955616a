"""Test WARC round trips and check that reads with any split size match a whole-file read."""

import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from monthwise.llm.files import read_manifest
from monthwise.llm.queries import warc_round_trip
from monthwise.llm.warc import index_pages, list_archives, read_warc, write_warc
from monthwise.llm.warc_format import GZIP_MAGIC, ArchiveReader, encode_member
from tests.builders import make_df, sorted_tuples
from tests.llm.corpora import prose, with_colliding_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def member(block, level=0):
    return encode_member({"WARC-Type": "resource"}, block, level)


def read_in_ranges(content, split_bytes, skip_corrupt=False):
    return [
        record.block
        for start in range(0, len(content), split_bytes)
        for record in ArchiveReader(
            pa.BufferReader(content), "made-up.warc.gz"
        ).members(start, min(start + split_bytes, len(content)), skip_corrupt)
    ]


@pytest.mark.parametrize("step", [1, 2, 7, 100, 10_000])
def test_splits_read_each_record_once_and_ignore_embedded_headers(step):
    nested = member(b"inner") * 3
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        gzip.compress(b"no record"),
        nested,
        b"WARC/1.1\r\n\r\n",
        nested,
    ]
    assert read_in_ranges(b"".join(map(member, blocks)), step) == blocks


@pytest.mark.parametrize("step", [8191, 300_000])
def test_reads_records_spanning_multiple_splits(step):
    rng = random.Random(0)
    blocks = [rng.randbytes(size) for size in (10, 2_500_000, 8100, 70_000)] + [
        member(b"x") * 900
    ]
    assert read_in_ranges(b"".join(map(member, blocks)), step) == blocks


@pytest.mark.parametrize("step", [5, 120, 10_000])
@pytest.mark.parametrize("place", [0, 1, 2])
def test_corrupt_member_raises_or_is_skipped_at_any_position(step, place):
    blocks = [b"one", b"two", b"three"]
    members = [member(block, 6) for block in blocks]
    # Truncate one gzip member to simulate corruption.
    members[place] = members[place][:-12]
    with pytest.raises(ValueError, match="damaged"):
        read_in_ranges(b"".join(members), step)
    assert (
        read_in_ranges(b"".join(members), step, True)
        == blocks[:place] + blocks[place + 1 :]
    )


def test_round_trip_handles_edge_case_pages_and_revisits(spark):
    large_html = "é" * 50
    small_html = "x" * 99
    huge_html = prose(1, 200_000)
    pages = [
        (5, "http://a.example/\r\nWARC-Type: x", large_html),
        (-3, None, large_html),
        (9, "", large_html),
        (9, "", large_html),
    ]
    pages += [
        (1, "u", small_html),
        (2, "u", small_html),
        (3, "ü", None),
        (4, "u", ""),
        (None, "u", large_html),
    ]
    pages += [(6, "u", huge_html), (7, "u", huge_html), (8, "u", "a\r\n\r\nb\r\n\r\n")]
    pages_df = with_colliding_columns(make_df(spark, PAGES_SCHEMA, pages))
    original_ids = {5: -3, 9: -3, 7: 6}
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages if page_id}
    assert sorted_tuples(warc_round_trip(spark, {"pages": pages_df})) == [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
        )
        for page_id, payload in sorted(payloads.items())
    ]
    assert warc_round_trip(spark, {"pages": pages_df.limit(0)}).collect() == []


def test_handles_revisits_exceeding_broadcast_limit(spark, tmp_path):
    texts = [
        prose(page_id % 50 if page_id % 3 else page_id, 30) for page_id in range(600)
    ]
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, f"u{page_id}", text) for page_id, text in enumerate(texts)],
    )
    records = read_warc(
        write_warc(pages, str(tmp_path / "crawl"), max_broadcast_rows=20)
    )
    original_ids = [texts.index(text) for text in texts]
    assert sorted_tuples(index_pages(records), "page_id", "refers_to") == [
        (page_id, None if original_id == page_id else original_id)
        for page_id, original_id in enumerate(original_ids)
    ]
    header_digests_df = records.selectExpr(
        "bigint(headers['warc-page-id'])", "headers['warc-payload-digest']"
    )
    expected_digests = (
        f"sha256:{hashlib.sha256(text.encode()).hexdigest()}" for text in texts
    )
    assert sorted_tuples(header_digests_df) == list(enumerate(expected_digests))


def test_sample_pages_round_trip_and_manifest_excludes_orphan_files(
    spark, sample_dir, tmp_path
):
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")
    output_dir = tmp_path / "crawl 1"
    write_warc(pages, str(output_dir))
    (archive_path,) = output_dir.glob("*.warc.gz")
    assert (
        gzip.decompress(archive_path.read_bytes()).count(b"WARC/1.1\r\nWARC-Type: ")
        == pages.count()
    )
    (output_dir / "part-00000-lost.warc.gz").write_bytes(member(b"half an attempt"))

    records = read_warc(read_manifest(spark, str(output_dir)), split_bytes=20_000)
    actual_df = records.selectExpr(
        "bigint(headers['warc-page-id'])",
        "headers['warc-target-uri']",
        "string(payload)",
    )
    assert sorted_tuples(actual_df) == sorted_tuples(pages)
    assert (
        read_warc(list_archives(spark, f"{output_dir}/*.warc.gz")).count()
        == pages.count() + 1
    )
