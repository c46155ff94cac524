"""Archive pages as WARC 1.1 records in seekable Zstandard bundles, and scan or look them up.

Spark builds and parses the records; tasks only group them into frames and bundles. A Parquet index,
written last, maps each record id to its bundle, frame and offset in the frame, and serves as the
manifest of committed bundles. Payloads are deduplicated: the page with the smallest id is stored as
a response, and its duplicates become revisit records that reference it.

Edge cases: null html is an empty payload. A null URL is archived as ``about:blank``, and line
breaks in a URL are percent-encoded. Null ids sort last. Every row gets a record; rows with the same
id, URL and html get identical records with the same record id. Empty input produces no bundles.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.files import qualify_uri
from rowtide.llm.columns import bind_once, null_to_empty
from rowtide.llm.seekable import FrameReader, FrameWriter
from rowtide.llm.task_files import (
    AtomicFileWriter,
    repartition_by_file,
    open_file,
    batch_by_size,
)
from rowtide.operators.skew import salted_join
from rowtide.scratch import materialize

LINE_END = "\r\n"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "record_id string, page_id long, bundle string, frame long, offset long, length long"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length: (\d+)")


@dataclass(frozen=True)
class BundleConfig:
    """Settings for building and bundling records. Sizes are in uncompressed bytes.

    A lookup decompresses one frame, so smaller frames give faster lookups but a larger archive.
    Payloads under ``min_revisit_bytes`` are never deduplicated. Pages have no fetch timestamp, so
    all records use ``captured_at``.
    """

    frame_size: int = 2**18
    bundle_size: int = 2**27
    level: int = 3
    min_revisit_bytes: int = 0
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC)


def write_archive(
    pages: DataFrame, archive_dir: str, config: BundleConfig = BundleConfig()
) -> None:
    """Write one WARC record per page to a new directory on shared storage."""
    bundles_uri = _bundles_uri(pages.sparkSession, archive_dir)

    def record_size(row: dict) -> int:
        return len(row["record"])

    def write_bundle(stem: str, rows: Iterable[dict]) -> pa.RecordBatch:
        index_entries = []
        with AtomicFileWriter(bundles_uri, stem, ".warc.zst") as out:
            writer = FrameWriter(out, config.level)
            for frame_rows in map(
                list, batch_by_size(rows, record_size, config.frame_size)
            ):
                frame_index, offset = (
                    writer.write(b"".join(row["record"] for row in frame_rows)),
                    0,
                )
                for row in frame_rows:
                    index_entries.append(
                        (
                            row["record_id"],
                            row["page_id"],
                            frame_index,
                            offset,
                            record_size(row),
                        )
                    )
                    offset += record_size(row)
            writer.finish()
        record_ids, page_ids, *location_columns = zip(*index_entries)
        columns = [
            record_ids,
            pa.array(page_ids, pa.int64()),
            [out.name] * len(index_entries),
            *location_columns,
        ]
        return pa.record_batch(
            columns, [field.split()[0] for field in INDEX_SCHEMA.split(",")]
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for bundle_index, bundle_rows in enumerate(
            batch_by_size(rows, record_size, config.bundle_size)
        ):
            yield write_bundle(
                f"part-{TaskContext.get().partitionId():07}-{bundle_index:04}",
                bundle_rows,
            )

    captures = _with_original_capture(_build_captures(pages), config.min_revisit_bytes)
    records = captures.select(
        "own.record_id", "own.page_id", _record(config).alias("record")
    )
    records.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
        f"{archive_dir}/index"
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the record index. Filter or join it to select records for :func:`fetch_records`."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all records, locating frames through each bundle's seek table.

    Returns ``record_id``, ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``refers_to``
    (the record id that a revisit references) and ``payload`` (null for a revisit).
    """
    bundles_uri = _bundles_uri(spark, archive_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["bundle"].to_pylist()):
            with open_file(bundles_uri, name) as source:
                reader = FrameReader(source)
                yield from (
                    _split_records(reader.read(i)) for i in range(reader.n_frames)
                )

    bundle_names = repartition_by_file(
        read_index(spark, archive_dir).select("bundle").distinct()
    )
    return _parse_records(
        bundle_names.mapInArrow(read_partition, "header string, payload binary")
    )


def fetch_records(index_entries: DataFrame, archive_dir: str) -> DataFrame:
    """Like :func:`read_archive`, but fetch only ``index_entries``, reading just their frames."""
    bundles_uri = _bundles_uri(index_entries.sparkSession, archive_dir)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_rows = (row for batch in batches for row in batch.to_pylist())
        for name, bundle_rows in groupby(index_rows, itemgetter("bundle")):
            with open_file(bundles_uri, name) as source:
                reader = FrameReader(source)
                for frame_index, frame_rows in groupby(
                    bundle_rows, itemgetter("frame")
                ):
                    frame = memoryview(reader.read(frame_index))
                    records = (
                        frame[row["offset"] :][: row["length"]] for row in frame_rows
                    )
                    yield _split_records(b"".join(records))

    locations = index_entries.select("bundle", "frame", "offset", "length").distinct()
    n_partitions = max(locations.select("bundle").distinct().count(), 1)
    sorted_locations = locations.repartition(
        n_partitions, "bundle"
    ).sortWithinPartitions("bundle", "frame")
    return _parse_records(
        sorted_locations.mapInArrow(fetch_partition, "header string, payload binary")
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``response``, a struct of ``columns`` from the record that stores each record's payload.

    ``records`` is scanned more than once, so materialize it first.
    """
    is_revisit = F.col("record_type") == "revisit"
    responses = records.filter(~is_revisit).withColumn("response", F.struct(*columns))
    targets = responses.select(F.col("record_id").alias("refers_to"), "response")
    revisits = records.filter(is_revisit)
    referenced_targets = targets.join(
        revisits.select("refers_to").distinct(), "refers_to", "left_semi"
    )
    resolved_revisits = salted_join(
        revisits,
        referenced_targets.dropDuplicates(["refers_to"]),
        ["refers_to"],
        "left",
    )
    return responses.unionByName(resolved_revisits)


def payload_digest(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest conventionally used in web archives.

    Each group of ten hex digits encodes to eight Base32 characters.
    """

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            F.conv(F.substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 40, 10)
        )
        base32hex = F.concat(*(F.lpad(group, 8, "0") for group in groups))
        return F.translate(base32hex, "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)

    return bind_once(F.sha1(payload), hex_to_base32)


def _bundles_uri(spark: SparkSession, archive_dir: str) -> str:
    return qualify_uri(spark, f"{archive_dir}/bundles")


def _build_captures(pages: DataFrame) -> DataFrame:
    """Return each page's ``payload``, its hash (``content``) and record identifiers (``own``)."""
    url = F.nvl(F.col("url").cast("string"), F.lit("about:blank"))
    payload = null_to_empty("html").cast("binary")
    # Deduplicate on SHA-256, because SHA-1 is vulnerable to collision attacks.
    normalized_df = pages.select(
        F.col("page_id").cast("long"),
        F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "content")))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})", "urn:uuid:$1-$2-3$3-8$4-"
    )
    has_no_id = F.isnull("page_id").alias("has_no_id")
    capture_key = F.struct(has_no_id, "page_id", "url", record_id.alias("record_id"))
    return normalized_df.select("payload", "content", capture_key.alias("own"))


def _with_original_capture(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` capture with the same payload, or null for the original itself.

    Duplicates are found without the payload column and joined back by record rather than by hash,
    so a frequent payload causes no skew.
    """
    hashes = materialize(
        captures.filter(F.length("payload") >= min_bytes).drop("payload")
    )
    originals = hashes.groupBy("content").agg(
        F.min("own").alias("original"), F.count("*").alias("n")
    )
    duplicates = salted_join(hashes, originals.filter("n > 1"), ["content"], "inner")
    revisits = (
        duplicates.filter(F.col("own") != F.col("original"))
        .select("own", "original")
        .distinct()
    )
    return captures.join(materialize(revisits), "own", "left")


def _record(config: BundleConfig) -> Column:
    """Serialize a WARC record from the columns ``own``, ``original`` and ``payload``."""

    def build_header(start_line: str, fields: dict[str, Column]) -> Column:
        lines = [
            F.concat(F.lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        ]
        text = F.concat_ws(LINE_END, F.lit(start_line), *lines)
        return F.concat(text.cast("binary"), F.lit(BLANK_LINE))

    def wrap_in_angle_brackets(column: str) -> Column:
        return F.concat(F.lit("<"), column, F.lit(">"))

    is_revisit = F.isnotnull("original")
    date = F.lit(config.captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    block = F.concat(build_header("HTTP/1.1 200 OK", http_fields), body)
    # Fields with null values are omitted from the header.
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": wrap_in_angle_brackets("own.record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("own.url"),
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), payload_digest(F.col("payload"))
        ),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": wrap_in_angle_brackets("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("own.page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(block),
    }
    return F.concat(build_header("WARC/1.1", warc_fields), block, F.lit(BLANK_LINE))


def _split_records(data: bytes) -> pa.RecordBatch:
    """Extract the WARC header and HTTP payload of each record in ``data``."""
    headers, payloads, offset = [], [], 0
    while offset < len(data):
        block_start = data.index(BLANK_LINE, offset) + len(BLANK_LINE)
        block_end = block_start + int(
            _CONTENT_LENGTH.search(data, offset, block_start)[1]
        )
        headers.append(data[offset:block_start].decode())
        payloads.append(data[block_start:block_end].partition(BLANK_LINE)[2])
        offset = block_end + len(BLANK_LINE)
    return pa.record_batch({"header": headers, "payload": payloads})


def _parse_records(records: DataFrame) -> DataFrame:
    def extract_field(name: str, value_pattern: str = "(.*)") -> Column:
        return F.get(
            F.regexp_extract_all("header", F.lit(rf"(?d)\n{name}: {value_pattern}\r")),
            0,
        )

    record_type = extract_field("WARC-Type")
    return records.select(
        extract_field("WARC-Record-ID", "<(.*)>").alias("record_id"),
        extract_field("Page-ID").cast("long").alias("page_id"),
        extract_field("WARC-Target-URI").alias("url"),
        record_type.alias("record_type"),
        extract_field("WARC-Payload-Digest", "sha1:(.*)").alias("payload_digest"),
        extract_field("WARC-Refers-To", "<(.*)>").alias("refers_to"),
        F.when(record_type == "response", F.col("payload")).alias("payload"),
    )
