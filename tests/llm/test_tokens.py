import random
import zlib
from collections import Counter
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from rowtide.llm import queries, token_files, tokens
from rowtide.llm.queries import (
    PACKING_TOKENIZER,
    STORAGE_TOKENIZER,
    resolve_tokenizer_path,
)
from rowtide.llm.task_files import AtomicFileWriter, open_file
from rowtide.llm.token_files import (
    TokenLayout,
    read_token_files,
    read_token_ranges,
    write_token_files,
)
from rowtide.llm.token_format import TokenFile, pack_bits, unpack_bits, write_tokens
from rowtide.llm.tokens import TextEncoder
from tests.llm.support import (
    EDGE_CASE_DOCS,
    EDGE_CASE_TEXTS,
    documents,
    reference_encode,
    random_text,
    write_sample_with_edge_cases,
)


def unpack_token_ids(data: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(data, "<u4").tolist())


def encode(encoder: TextEncoder, texts: pa.Array) -> list[list[int]]:
    ids, n_ids = encoder.encode(texts)
    return [token_ids.tolist() for token_ids in np.split(ids, n_ids.cumsum()[:-1])]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 20_000)
    rng = random.Random(0)
    parts = [
        *"     \n\t\r\x1c\x85\xa0\u2003\u3000\u180e\u0301aZé1.Σ漢😀'",
        "'s",
        "'ll",
        "the",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(6_000)]
    texts = pa.array(["", "", *texts, *EDGE_CASE_TEXTS[1:]], pa.large_string())
    encoder = TextEncoder(Path(resolve_tokenizer_path(name)).read_text("utf-8"), 7)
    batches = [
        texts[:2],
        *(texts[start : start + 500] for start in range(2, len(texts), 500)),
    ]
    actual = [ids for batch in batches for ids in encode(encoder, batch)]
    assert actual == reference_encode(name, 7, texts.to_pylist())


def test_encodes_full_text_when_tokenizer_merges_across_spaces():
    vocabulary = {"a": 0, " ": 1, "b": 2, "a ": 3, "a b": 4}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", " "), ("a ", "b")]))
    assert encode(TextEncoder(tokenizer.to_str(), 9), pa.array(["a b", ""])) == [
        [4, 9],
        [9],
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_little_endian_and_round_trips(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 150, np.uint32)
    packed_int = sum(value << i * bits for i, value in enumerate(ids.tolist()))
    assert pack_bits(ids, bits) == packed_int.to_bytes(192 * bits // 8, "little")
    assert unpack_bits(pack_bits(ids, bits), bits)[:150].tolist() == ids.tolist()


def test_pack_bits_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="more than 5 bits"):
        pack_bits(np.array([32]), 5)


def test_read_skips_unneeded_blocks_and_detects_corruption(tmp_path):
    with AtomicFileWriter(str(tmp_path), "part", ".tokens") as out:
        write_tokens(
            out, [(pa.array([5]), np.arange(1_000), np.array([1_000]))], 10, 100
        )
    path = tmp_path / out.name
    # Deliberately corrupt the first byte.
    path.write_bytes(b"\xff" + path.read_bytes()[1:])
    with open_file(str(tmp_path), out.name) as source:
        assert TokenFile(source).read(150, 1_000).tolist() == list(range(150, 1_000))
        with pytest.raises(ValueError, match="block 0"):
            TokenFile(source).read(99, 101)


def test_stored_tokens_query_matches_reference_encoding(spark, corpus_dir, tmp_path):
    input_dir, rows = write_sample_with_edge_cases(corpus_dir, tmp_path)
    doc_ids, texts = zip(*sorted(rows))
    encoded = reference_encode(STORAGE_TOKENIZER, 2, texts)
    checksums = (zlib.crc32(np.array(ids, "<u4")) for ids in encoded)
    expected = zip(
        doc_ids, accumulate(map(len, encoded), initial=0), map(len, encoded), checksums
    )
    result_df = queries.stored_tokens(spark, input_dir, str(tmp_path / "out"))
    assert result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(map(tuple, result_df.collect())) == list(expected)
    n_bytes = sum(path.stat().st_size for path in tmp_path.glob("out/files/*"))
    assert n_bytes == pytest.approx(2 * sum(map(len, encoded)), rel=0.02)


def test_reads_edge_case_rows_and_ranges_across_blocks_and_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tokens, "TEXT_BYTES_AT_ONCE", 500)
    monkeypatch.setattr(token_files, "IDS_PER_STRETCH", 700)
    rows = [*((n, random_text(n, 50)) for n in range(60)), *EDGE_CASE_DOCS]
    output_dir = str(tmp_path / "a folder")
    layout = TokenLayout(block_size=100, file_size=1_000)
    write_token_files(
        documents(rows),
        output_dir,
        resolve_tokenizer_path(STORAGE_TOKENIZER),
        70_000,
        layout,
    )
    assert len(list(Path(output_dir).glob("files/*"))) > 4

    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    encoded = map(
        tuple, reference_encode(STORAGE_TOKENIZER, 70_000, [text for _, text in rows])
    )
    expected = Counter(zip([doc_id for doc_id, _ in rows], encoded))
    assert (
        Counter((row.doc_id, unpack_token_ids(row.ids)) for row in stored_rows)
        == expected
    )
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]

    corpus = tuple(
        chain.from_iterable(unpack_token_ids(row.ids) for row in stored_rows)
    )
    nonempty_ranges = [
        (0, 1),
        (99, 101),
        (650, 5_000),
        (-5, 3),
        (len(corpus) - 2, 2**62),
    ]
    empty_ranges = [(9, 9), (9, 2), (None, 4), (len(corpus), len(corpus) + 1)]
    ranges_df = spark.createDataFrame(
        nonempty_ranges * 2 + empty_ranges, "start long, end long"
    )
    actual = [
        (*row[:2], unpack_token_ids(row.ids))
        for row in read_token_ranges(ranges_df, output_dir).collect()
    ]
    assert sorted(actual) == sorted(
        (start, end, corpus[max(start, 0) : end]) for start, end in nonempty_ranges
    )


def test_empty_input_reads_back_empty(spark, tmp_path):
    write_token_files(
        documents([]), str(tmp_path), resolve_tokenizer_path(STORAGE_TOKENIZER), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
