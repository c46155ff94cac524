import base64
import hashlib
import uuid
from collections import Counter
from pathlib import Path

import pytest
import zstandard

from rowtide.llm import queries, warc
from rowtide.llm.queries_sql import ARCHIVED_PAGES
from rowtide.llm.seekable import FrameReader, FrameWriter
from rowtide.llm.task_files import AtomicFileWriter, open_file
from rowtide.scratch import materialize
from tests.jobs.support import assert_equals_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PAGE_SCHEMA,
    write_tables,
    make_pages_df,
    random_text,
    sample,
    table,
)

# Synthetic payload and URL that attempt to inject a WARC record and a header field.
EMBEDDED_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
HEADER_INJECTION_URL = "http://é.example/\u2028\r\nContent-Length: 1"

ROWS = [
    *(
        (n, f"http://example.org/{n}", random_text(n if n % 3 else "copy", 30))
        for n in range(90)
    ),
    *((n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS, 100)),
    *[(200, HEADER_INJECTION_URL, EMBEDDED_WARC_RECORD)] * 2,
    (200, "http://example.org/same-id", random_text("copy", 30)),
    (None, "http://example.org/no-id", EMBEDDED_WARC_RECORD),
]


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    bundle_config = warc.BundleConfig(
        frame_size=2_000, bundle_size=9_000, min_revisit_bytes=1
    )
    warc.write_archive(make_pages_df(ROWS), archive_dir, bundle_config)
    return archive_dir


def test_archived_pages_query_matches_reference_sql(spark, corpus_dir, tmp_path):
    rows = sample(corpus_dir, "pages", *PAGE_SCHEMA.names)
    duplicates = [
        (-n, None, html)
        for n, html in enumerate(
            [*EDGE_CASE_TEXTS, rows[0][2], EMBEDDED_WARC_RECORD] * 3, 1
        )
    ]
    input_dir = write_tables(tmp_path, pages=table(rows + duplicates, PAGE_SCHEMA))
    assert_equals_sql(
        queries.archived_pages(spark, input_dir).toArrow(), ARCHIVED_PAGES, input_dir
    )


def test_archive_round_trips_all_pages(spark, archive):
    records_df = materialize(warc.read_archive(spark, archive))
    resolved = warc.resolve_revisits(records_df, ["page_id", "payload"]).collect()
    sanitized_urls = {
        None: "about:blank",
        HEADER_INJECTION_URL: HEADER_INJECTION_URL.replace("\r\n", "%0D%0A"),
    }
    expected = [
        (page_id, sanitized_urls.get(url, url), html or "")
        for page_id, url, html in ROWS
    ]
    actual = [(row.page_id, row.url, row.response.payload.decode()) for row in resolved]
    assert Counter(actual) == Counter(expected)
    revisits = {
        r.page_id: r.response.page_id for r in resolved if r.record_type == "revisit"
    }
    assert revisits == {**dict.fromkeys(range(3, 90, 3), 0), 200: 0, None: 200}
    for record in resolved:
        digest = hashlib.sha1(record.response.payload).digest()
        assert record.payload_digest == base64.b32encode(digest).decode()
        assert uuid.UUID(record.record_id).urn == record.record_id


def test_bundles_are_readable_by_standard_zstd_decompressor(archive):
    bundle_paths = list(Path(archive).glob("bundles/*.warc.zst"))
    n_records = 0
    for path in bundle_paths:
        decompressor = zstandard.ZstdDecompressor()
        data = decompressor.stream_reader(
            path.read_bytes(), read_across_frames=True
        ).read()
        assert data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n")
        n_records += data.count(b"\r\nWARC-Record-ID: ")
    assert n_records == len(ROWS) and len(bundle_paths) > 3


def test_records_are_fetched_by_frame_and_offset(spark, archive):
    predicate = "page_id IN (3, 4, 5, 50, 51, 105)"
    index_df = warc.read_index(spark, archive).filter(predicate)
    assert index_df.filter("frame > 0 AND offset > 0").count()
    expected = warc.read_archive(spark, archive).filter(predicate).collect()
    assert sorted(warc.fetch_records(index_df, archive).collect()) == sorted(expected)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_archive(make_pages_df([]), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).collect() == []


def test_corrupt_frame_is_detected_and_other_frames_remain_readable(tmp_path):
    with AtomicFileWriter(str(tmp_path), "part", ".zst") as out:
        writer = FrameWriter(out, level=3)
        assert [writer.write(data) for data in (b"first", b"second")] == [0, 1]
        writer.finish()
    path = tmp_path / out.name
    # Deliberately corrupt the first frame.
    path.write_bytes(path.read_bytes().replace(b"first", b"worst"))
    with open_file(str(tmp_path), out.name) as source:
        assert FrameReader(source).read(1) == b"second"
        with pytest.raises(ValueError, match="frame 0"):
            FrameReader(source).read(0)
