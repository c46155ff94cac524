"""Encode text as token ids inside Spark tasks, using the ``tokenizers`` library.

Most words in a corpus repeat, and tokenizing a word is much slower than a cache lookup. Texts are
therefore split into words, only words missing from the worker's cache are tokenized, and Arrow
gathers the ids. The result is identical to encoding each text as a whole.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rowtide.llm.sharing import share

TEXT_BYTES_AT_ONCE = 6 * 2**20
REMEMBERED_BYTES = 64 * 2**20
WORDS_PER_CALL = 64

# A word starts at a space followed by one of these bytes. ASCII whitespace and the UTF-8 lead bytes
# of other whitespace characters are excluded.
_IS_WORD_START_BYTE = np.array(
    [b > 0x20 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)]
)
_PROBE_TEXT = "It's one of the  best,\n\n really.\nOf a\nU.S. 12 345 \t ÉTÉ !\n 'll f(x)  a_b-c2  "


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Broadcast[TextEncoder]:
    """Broadcast an encoder. Workers cache it across tasks and don't need the tokenizer file."""
    return share(spark, TextEncoder(Path(tokenizer_file).read_text("utf-8"), end_id))


class TextEncoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    Special token strings are encoded as plain text, so input can't inject a document boundary.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._definition = tokenizer_json
        self._end_id = end_id
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    @cached_property
    def greatest_id(self) -> int:
        return max(self._end_id, *self._tokenizer.get_vocab().values())

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the document ids and :meth:`encode` output for each chunk of a few megabytes."""
        for batch in batches:
            chunk_ids = (
                pc.binary_length(batch["text"]).to_numpy().cumsum()
                // TEXT_BYTES_AT_ONCE
            )
            for start, end in pairwise(
                [*np.unique(chunk_ids, return_index=True)[1], len(batch)]
            ):
                yield batch["doc_id"][start:end], *self.encode(batch["text"][start:end])
        # The worker outlives the task and would otherwise hold on to its pooled memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the count per text. Texts must not be null."""
        texts = texts.cast(pa.large_string())
        if self._encodes_words_alone:
            words, first_word_indices = _split_words(texts)
            encoded = self._look_up(words)
        else:
            encoded = self._encode_each(texts)
            first_word_indices = np.arange(len(texts) + 1)
        offsets = encoded.offsets.to_numpy()[first_word_indices]
        return (
            np.insert(encoded.values.to_numpy(), offsets[1:], self._end_id),
            np.diff(offsets) + 1,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _encodes_words_alone(self) -> bool:
        """False for tokenizers that merge across spaces or add a start-of-text marker."""
        probe = pa.array([_PROBE_TEXT], pa.large_string())
        by_word = self._encode_each(_split_words(probe)[0])
        by_text = self._encode_each(probe)
        return self._tokenizer.pre_tokenizer is not None and by_word.values.equals(
            by_text.values
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
            for batch in batched(texts.to_pylist(), WORDS_PER_CALL)
        )
        ids, offsets = array("I"), array("q", [0])
        for encoding in encodings:
            ids.fromlist(encoding.ids)
            offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

    def _look_up(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        # The cache is the larger side, so use it as the probe side of the hash lookup.
        dict_indices = pc.index_in(self._known_words, value_set=dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null()] = np.flatnonzero(
            dict_indices.is_valid()
        )
        cache_misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(cache_misses)
        )
        all_words = pa.concat_arrays([self._known_words, cache_misses])
        ids = pa.concat_arrays([self._known_ids, self._encode_each(cache_misses)])

        # Frequent words tend to appear early, so evict the newest half until the cache fits.
        n_cached = len(ids)
        while (
            n_cached
            and all_words[:n_cached].nbytes + ids[:n_cached].nbytes > REMEMBERED_BYTES
        ):
            n_cached //= 2
        self._known_words, self._known_ids = all_words[:n_cached], ids[:n_cached]
        return ids.take(cache_indices).take(dict_encoded.indices)


def _split_words(texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
    """Return the words as a zero-copy view of the texts, and each text's first word index."""
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    utf8 = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]
    is_boundary = np.zeros(len(utf8) + 1, bool)
    is_boundary[:-2] = (utf8[:-1] == ord(" ")) & _IS_WORD_START_BYTE[utf8[1:]]
    is_letter = (utf8 | 0x20) - ord("a") < 26
    is_visible = utf8 - ord("!") < 94
    # Also split off punctuation and single newlines, which would turn cached words into misses.
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (utf8[1:] < 0x80)
    is_boundary[2:-1] |= is_visible[:-2] & (utf8[1:-1] == ord("\n")) & is_letter[2:]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(utf8)
    )
    return words, np.searchsorted(word_offsets, text_offsets)
