"""Write web pages to WARC archives, and read archives of any size in parallel."""

import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from monthwise.llm.bloom import MAX_BROADCAST_ROWS, anti_join_ids
from monthwise.llm.files import (
    unique_attempt_uri,
    commit_manifest,
    open_output_stream,
    create_output_folder,
    open_seekable,
)
from monthwise.llm.tables import deduplicate_by_id, materialize
from monthwise.llm.warc_format import ArchiveReader, Member, encode_member
from monthwise.operators.skew import salted_join, spread

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
BATCH_BYTES = 8 << 20
MAX_BATCH_ROWS = 256
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compression_level: int = 3,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Write ``(page_id, url, html)`` to a new WARC folder and return a ``(path, length)`` manifest.

    Each task writes one file, with one gzip member per page. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes a response record,
    and the rest become revisit records without a payload. The manifest is also saved for
    ``files.read_manifest``.

    Revisits are built from their digests. Responses are written without a shuffle, except for the
    few that ``anti_join_ids`` cannot distinguish from revisits within ``max_broadcast_rows``.

    Null html becomes an empty payload, a missing url becomes ``about:blank``, and invalid URI
    characters are percent-encoded. Rows with a null ``page_id`` are dropped, and duplicate ids are
    resolved by ``deduplicate_by_id``. Each page is one record regardless of size, and empty input
    produces no archives. Other columns are ignored.
    """
    folder_uri = create_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            encode_member(*_build_record(page, date), compression_level)
            for batch in batches
            for start in range(0, len(batch), MAX_BATCH_ROWS)
            for page in batch.slice(start, MAX_BATCH_ROWS).to_pylist()
        )
        if first := next(members, None):
            path = f"{unique_attempt_uri(folder_uri)}.warc.gz"
            with open_output_stream(path) as file:
                length = sum(map(file.write, chain([first], members)))
            yield pa.record_batch({"path": [path], "length": [length]})

    revisits = _find_revisits(captures, min_revisit_bytes)
    responses = anti_join_ids(captures, revisits.select("page_id"), max_broadcast_rows)
    records = responses.unionByName(revisits, allowMissingColumns=True)
    return commit_manifest(
        records.mapInArrow(write_partition, "path string, length long"), folder
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return ``(path, length)`` for files matching a glob, such as another crawler's archives."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.select(col("_metadata.file_path").alias("path"), "length")


def read_warc(
    archives: DataFrame, split_bytes: int = 8 << 20, skip_corrupt: bool = False
) -> DataFrame:
    """Read each record's location, type, ``headers`` and ``payload`` from ``(path, length)`` files.

    Files are divided into splits of ``split_bytes``; no index is needed. A task scans its split for
    the gzip magic bytes, syncs to the first candidate that starts a chain of valid records, and
    reads the records that start within the split. Header names are lowercased.

    A corrupt file fails the job. With ``skip_corrupt``, reading resumes at the next valid member;
    an archive nested in another record's payload may then be mistaken for top-level records.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            path, start = split["path"], split["start"]
            stop = min(start + split_bytes, split["length"])
            with open_seekable(path) as file:
                for member in ArchiveReader(file, path).members(
                    start, stop, skip_corrupt
                ):
                    rows.append(_member_to_row(path, member))
                    buffered_bytes += len(member.block) + member.end - member.start
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    starts = sequence(lit(0).cast("long"), col("length") - 1, lit(split_bytes))
    files = archives.where(col("length") > 0)
    splits = files.select("path", "length", explode(starts).alias("start"))
    return spread(splits, "path", "start").mapInArrow(
        read_splits, from_arrow_schema(RECORD_SCHEMA)
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Return one row per page written by ``write_warc``, with its payload size and SHA-256.

    Both are computed from the bytes actually read. A revisit inherits them from its response, whose
    page id is ``refers_to``; if that response is missing from ``records``, all three are null.
    """
    headers = col("headers")
    metadata = materialize(
        records.select(
            headers["warc-page-id"].cast("long").alias("page_id"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            "record_type",
            coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    responses = metadata.where(col("record_type") == "response")
    revisits = salted_join(
        metadata.where(col("record_type") == "revisit").drop(
            "payload_bytes", "payload_digest"
        ),
        responses.drop("record_type").withColumnRenamed("page_id", "refers_to"),
        ["response"],
        spread_by=["page_id"],
        how="left",
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("response")


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages that duplicate an earlier ``original``, with payload ``digest`` and ``size``."""
    size = octet_length("payload")
    digest = unhex(sha2("payload", 256))
    large = captures.where(size >= min_bytes)
    digests = materialize(
        large.select("page_id", "url", size.alias("size"), digest.alias("digest"))
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(struct("page_id", "url")).alias("original"),
            count("*").alias("n_pages"),
        )
        .where(col("n_pages") > 1)
    )
    joined = salted_join(digests, originals, ["digest"], spread_by=["page_id"])
    duplicates = joined.where(col("page_id") != col("original.page_id"))
    return materialize(duplicates.select(*digests.columns, "original"))


def _build_record(page: dict, date: str) -> tuple[dict[str, str], bytes]:
    if original := page["original"]:
        payload = b""
        size = page["size"]
        digest = page["digest"]
    else:
        payload = page["payload"]
        size = len(payload)
        digest = hashlib.sha256(payload).digest()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "WARC-Page-ID": str(page["page_id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, date)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original)
        fields["WARC-Refers-To-Date"] = date
    return fields, HTTP_HEAD % size + payload


def _record_id(page: dict, date: str) -> str:
    name = f"{page['page_id']} {date} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _member_to_row(path: str, member: Member) -> dict:
    return {
        "path": path,
        "offset": member.start,
        "record_type": member.fields.get("warc-type"),
        "headers": member.fields,
        "payload": member.payload(),
    }
