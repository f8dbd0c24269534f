"""Packing examples into training sequences under several limits at once.

A sequence has room for so many tokens, segments and loss-bearing tokens.
Placing examples is vector bin packing: the open sequence takes the example
whose demands have the largest dot product with the room that is left, so
examples that use what is plentiful go first. Examples are dealt at random
into buckets that fit one task, and each bucket is packed on its own.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tradelens.llm.storage import spare_name
from tradelens.llm.words import BY_WHITE_SPACE, split_words, text_batches
from tradelens.sources.tables import read_table

END_OF_DOCUMENT = 2
#: Letters whose lower case depends on their neighbours or has two characters.
CASED_IN_CONTEXT = set("\u03a3\u0130")
#: The tokenizer writes bytes that have no visible Latin-1 character as the characters from 256 on.
BYTE_LETTERS = dict(zip((b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)), range(256, 512)))

#: How the tokenizer cuts lower-case ASCII text before it merges letters.
ASCII_PIECES = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-z]+|[0-9]|[^a-z0-9]+")


class TextEncoder:
    """Token ids of whole texts by a tokenizer that ignores case and never joins text across white space.

    Each distinct run of characters between white space is encoded once per
    batch; ``keep`` bounds how many are kept for later batches. Words, and
    marks and digits in ASCII, go straight to the tokenizer's merges once they
    are cut as the tokenizer cuts them.
    """

    def __init__(self, path: str, keep: int = 100_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        self.bytes = [number.to_bytes(4, "little") for number in range(self.tokenizer.get_vocab_size())]
        self.keep = keep
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return b"".join([self.bytes[x] for x in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def _merged(self, piece: str) -> bytes:
        return b"".join([self.bytes[token.id] for token in self.merge(piece)])

    def _piece(self, piece: str) -> bytes:
        """Ids of a lower-case ASCII piece. Marks are few and come often, so they are kept."""
        ids = self.known.get(piece)
        if ids is None:
            ids = self._merged(piece)
            if not piece.isalpha():
                self.known[piece] = ids
        return ids

    def _run(self, run: str) -> bytes:
        if run.isascii() and run.isprintable():
            run = run.lower()
            return self._merged(run) if run.isalpha() else b"".join([self._piece(x) for x in ASCII_PIECES.findall(run)])
        word = run.rstrip(punctuation)
        if not word.isalpha() or not CASED_IN_CONTEXT.isdisjoint(word) or not is_normalized("NFC", word):
            return self._ids(run)
        ids = self.known.get(word) or self._merged(word.lower().encode().decode("latin-1").translate(BYTE_LETTERS))
        return ids + self._piece(run[len(word):]) if len(word) < len(run) else ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's ids start (and the last one's end)."""
        batch = split_words(texts, BY_WHITE_SPACE)
        runs = batch.words.to_numpy(zero_copy_only=False).tolist()
        found = [self.known.get(run) or self._run(run) for run in runs]
        if len(self.known) > self.keep:
            self.known = {}
        self.known.update(zip(runs, found))
        _, ends, ids = pa.array(found, pa.large_binary()).take(pa.array(batch.codes)).buffers()
        ends = np.frombuffer(ends, np.int64, len(batch.codes) + 1) // 4
        return np.frombuffer(ids or b"", "<u4", ends[-1]), ends[batch.starts]


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python process; tasks empty it when they end."""
    return TextEncoder(path)


def encode_documents(documents: DataFrame, tokenizer_path: str, longest: int = 4096) -> DataFrame:
    """Pieces of at most ``longest`` token ids of every document.

    A document is its text's ids (null: none) and an end mark. Returns
    doc_id, start (ids of the document before the piece), length,
    doc_tokens, loss_tokens (all but the document's first id are predicted)
    and ids (little-endian unsigned 32-bit).
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in text_batches(batches, "text", 2 << 20):
            rows = []
            ids, starts = encoder.encode(batch.column("text"))
            ids, starts = ids.tobytes(), starts.tolist()
            for doc_id, first, last in zip(batch.column("doc_id").to_pylist(), starts, starts[1:]):
                tokens = last - first + 1
                for start in range(0, tokens, longest):
                    length = min(longest, tokens - start)
                    piece = ids[4 * (first + start):4 * min(first + start + length, last)]
                    rows.append((doc_id, start, length, tokens, length - (start == 0),
                                 piece + end if start + length == tokens else piece))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 5 + [pa.binary()])],
                ["doc_id", "start", "length", "doc_tokens", "loss_tokens", "ids"])
        encoder.known = {}

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, start long, length long, doc_tokens long, loss_tokens long, ids binary")


def place(demands: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and place in it for each row of ``demands``.

    Demands and limits are whole numbers, one column per limit; each example
    must fit an empty sequence. Ties go to the earlier example.
    """
    count = len(demands)
    sequence, place_in = np.zeros(count, np.int64), np.zeros(count, np.int64)
    weights = demands / np.maximum(limits, 1) ** 2
    left, opened = np.argsort(-demands[:, 0], kind="stable"), -1
    while len(left):
        opened += 1
        room, placed = limits.copy(), 0
        fits = np.arange(len(left))
        taken = []
        while len(fits):
            best = fits[np.argmax(weights[left[fits]] @ room)]
            taken.append(best)
            sequence[left[best]], place_in[left[best]] = opened, placed
            placed += 1
            room = room - demands[left[best]]
            fits = fits[(demands[left[fits]] <= room).all(axis=1) & (fits != best)]
        left = np.delete(left, taken)
    return sequence, place_in


def pack_examples(examples: DataFrame, buckets: int, max_tokens: int = 4096, max_segments: int = 256,
                  max_loss_tokens: int = 4096) -> DataFrame:
    """Assign every example to a sequence.

    ``examples`` has length and loss_tokens; its other columns pass through.
    Adds ``sequence_id`` and ``offset`` (tokens before it in the sequence);
    input columns of these names are replaced. Null demands count as 0. An
    example beyond a limit by itself raises an error, as no sequence can
    hold it.
    """
    examples = examples.drop("sequence_id", "offset")
    limits = np.array([max_tokens, max_segments, max_loss_tokens], np.int64)
    order_name, bucket_name = spare_name(examples, "_order"), spare_name(examples, "_bucket")

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        number = bucket.column(bucket_name)[0].as_py()
        bucket = bucket.sort_by(order_name).drop_columns([order_name, bucket_name])
        length, loss = (pc.fill_null(bucket.column(c), 0).to_numpy() for c in ("length", "loss_tokens"))
        demands = np.stack([length, np.ones_like(length), loss], axis=1)
        if (demands > limits).any():
            raise ValueError(f"an example needs {demands.max(axis=0)}; a sequence holds {limits}")
        sequence, place_in = place(demands, limits)
        order = np.lexsort([place_in, sequence])
        before = np.cumsum(length[order]) - length[order]
        first = np.searchsorted(sequence[order], sequence[order])
        offset = np.empty_like(length)
        offset[order] = before - before[first]
        return bucket.append_column("sequence_id", pa.array((number << 32) + sequence)).append_column(
            "offset", pa.array(offset))

    schema = T.StructType([*examples.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    # Row numbers spread equal examples, whatever their keys.
    return (examples.withColumn(order_name, F.monotonically_increasing_id())
            .withColumn(bucket_name, F.pmod(F.xxhash64(order_name), F.lit(buckets)))
            .groupBy(bucket_name).applyInArrow(pack_bucket, schema))


def pack_documents(documents: DataFrame, tokenizer_path: str, max_tokens: int = 4096,
                   bucket_bytes: int = 4 << 20) -> DataFrame:
    """Encode documents, cut the long ones and pack all pieces; one row per piece with its ids."""
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pieces = encode_documents(documents, tokenizer_path, max_tokens)
    return pack_examples(pieces, max(1, math.ceil(text_bytes / bucket_bytes)), max_tokens)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
