"""Splitting batches of texts into words, a whole Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
ALPHANUMERIC = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))


def separators_to_spaces(separators: Iterable[int]) -> bytes:
    """Byte table that lower-cases A-Z and turns ``separators`` into spaces."""
    table = bytearray(range(256)).lower()
    for b in separators:
        table[b] = 0x20
    return bytes(table)


#: Words are runs of anything but white space.
BY_WHITE_SPACE = separators_to_spaces(WHITE_SPACE)
#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
BY_PUNCTUATION = separators_to_spaces(b for b in range(256) if b not in ALPHANUMERIC and not 0x41 <= b <= 0x5A)


@dataclass
class WordBatch:
    """Words of consecutive texts: ``words[codes[starts[i]:starts[i + 1]]]`` are those of text i."""

    codes: np.ndarray
    starts: np.ndarray
    words: pa.Array

    def per_word(self, value, dtype) -> np.ndarray:
        """``value`` of each distinct word (as bytes)."""
        words = self.words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(value, words), dtype, len(words))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, in text order."""
        return self.per_word(xxhash.xxh3_64_intdigest, np.uint64)[self.codes]

    def rows(self) -> np.ndarray:
        """For every word the number of its text in the batch."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def split_words(texts: pa.Array, table: bytes) -> WordBatch:
    """Split texts (null: no words) after mapping their bytes by ``table``."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    _, offsets, data = texts.buffers()
    mapped = pa.py_buffer(data.to_pybytes().translate(table) if data else b"")
    mapped = pa.LargeStringArray.from_buffers(len(texts), offsets, mapped, None, 0, texts.offset)
    lists = pc.ascii_split_whitespace(mapped)
    starts = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.values.dictionary_encode()
    codes, words = coded.indices.to_numpy(), coded.dictionary
    empty = pc.index(words, pa.scalar("", words.type)).as_py()
    if empty >= 0:
        kept = codes != empty
        starts = np.concatenate([[0], np.cumsum(kept)])[starts]
        codes = codes[kept]
    return WordBatch(codes, starts - starts[0], words)


def text_batches(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most about ``max_bytes`` of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, begin = np.cumsum(sizes, dtype=np.int64), 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(begin, end - begin)
            begin = end
