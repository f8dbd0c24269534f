"""Finding benchmark passages in training texts with an FM-index per shard.

Each task indexes its shard of words: the words' suffix order, their
Burrows-Wheeler transform in a wavelet tree, and sampled text positions. All
benchmark phrases are then searched at once, last word first; the number of
steps depends on the phrases' length and not on the shard's size.

A word that no phrase holds cannot be part of a match. It ends every suffix
that runs into it, which keeps suffixes short, and stretches shorter than
the shortest phrase need no index.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.storage import stored
from tradelens.llm.words import BY_PUNCTUATION, split_words, text_batches
from tradelens.sources.tables import read_table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling.

    0 is a separator. Separators are smaller than words and ordered by
    position, so no two suffixes are equal.
    """
    rank = text + np.count_nonzero(text == 0)
    rank[text == 0] = np.arange(np.count_nonzero(text == 0))
    step = 1
    while True:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty_like(rank)
        rank[order] = new
        if new[-1] == len(text) - 1:
            return order
        step *= 2


class WaveletTree:
    """Ranks of symbols in a sequence, by one bit of the symbol per level."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        self.shifts = range(max(1, symbols.bit_length()) - 1, -1, -1)
        self.ones: list[np.ndarray] = []
        for shift in self.shifts:
            bit = sequence >> shift & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            sequence = np.concatenate([sequence[bit == 0], sequence[bit == 1]])

    def _down(self, ones: np.ndarray, bit: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.where(bit == 1, len(ones) - 1 - ones[-1] + ones[at], at - ones[at])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before position ``end``."""
        begin = np.zeros_like(end)
        for shift, ones in zip(self.shifts, self.ones):
            bit = symbol >> shift & 1
            begin, end = self._down(ones, bit, begin), self._down(ones, bit, end)
        return end - begin

    def symbol(self, at: np.ndarray) -> np.ndarray:
        found = np.zeros_like(at)
        for shift, ones in zip(self.shifts, self.ones):
            bit = ones[at + 1] - ones[at]
            found |= bit << shift
            at = self._down(ones, bit, at)
        return found


class FmIndex:
    """Full-text index of a sequence of word numbers; 0 separates texts."""

    def __init__(self, text: np.ndarray, symbols: int, every: int = 8):
        order = suffix_order(text)
        before = text[order - 1]
        self.size = len(text)
        self.tree = WaveletTree(before, symbols)
        self.smaller = np.searchsorted(np.sort(text), np.arange(symbols + 1))
        # Walking back stops at sampled positions and where a text begins.
        sampled = (order % every == 0) | (before == 0)
        self.sampled = np.concatenate([[0], np.cumsum(sampled)])
        self.positions = order[sampled]

    def back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.smaller[symbol] + self.tree.rank(symbol, row)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that begin with each phrase (padded on the left)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for step in range(1, phrases.shape[1] + 1):
            active = np.flatnonzero((lengths >= step) & (low < high))
            symbol = phrases[active, -step]
            low[active], high[active] = self.back(symbol, low[active]), self.back(symbol, high[active])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of the suffix in each row."""
        found, steps = np.zeros_like(rows), 0
        left = np.arange(len(rows))
        while len(left):
            known = self.sampled[rows + 1] > self.sampled[rows]
            found[left[known]] = self.positions[self.sampled[rows[known]]] + steps
            left, rows = left[~known], rows[~known]
            rows = self.back(self.tree.symbol(rows), rows)
            steps += 1
        return found


@dataclass
class Phrases:
    """Distinct word windows of test items."""

    vocabulary: dict[bytes, int]
    table: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def phrases_of(items: list[tuple[str | None, str | None]], window: int) -> Phrases:
    """Every ``window`` consecutive words of each item; a shorter item is one phrase."""
    vocabulary: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str]] = {}
    batch = split_words(pa.array([text for _, text in items], pa.string()), BY_PUNCTUATION)
    numbers = batch.per_word(lambda word: vocabulary.setdefault(word, len(vocabulary) + 1), np.int64)[batch.codes]
    for i, (item_id, _) in enumerate(items):
        words = tuple(numbers[batch.starts[i]:batch.starts[i + 1]].tolist())
        for at in range(max(1, len(words) - window + 1) if words else 0):
            owners.setdefault(words[at:at + window], set()).update([item_id] if item_id is not None else [])
    table = np.zeros((len(owners), window), np.int64)
    for row, phrase in zip(table, owners):
        row[-len(phrase):] = phrase
    return Phrases(vocabulary, table, np.fromiter(map(len, owners), np.int64, len(owners)), [*map(sorted, owners.values())])


def occurrences(numbers: np.ndarray, starts: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Word position and phrase of every occurrence in a shard of texts that begin at ``starts``."""
    none = np.zeros(0, np.int64)
    if not len(phrases.lengths) or not len(numbers):
        return none, none
    # Stretches of known words inside one text, and then only those long enough.
    new = np.zeros(len(numbers) + 1, bool)
    new[starts] = True
    known = numbers > 0
    first = np.flatnonzero(known & (new[:-1] | ~np.concatenate([[False], known[:-1]])))
    last = np.flatnonzero(known & (new[1:] | ~np.concatenate([known[1:], [False]])))
    long = last - first + 1 >= phrases.lengths.min()
    first, sizes = first[long], (last - first + 2)[long]
    if not len(first):
        return none, none
    ends = np.cumsum(sizes)
    word = np.arange(ends[-1]) + np.repeat(first - (ends - sizes), sizes)
    text = numbers[np.minimum(word, len(numbers) - 1)]
    text[ends - 1] = 0
    index = FmIndex(text, len(phrases.vocabulary))
    low, high = index.search(phrases.table, phrases.lengths)
    found = np.maximum(high - low, 0)
    rows = np.arange(found.sum()) + np.repeat(low - (np.cumsum(found) - found), found)
    return word[index.locate(rows)], np.repeat(np.arange(len(found)), found)


def mark_shard(batch: pa.RecordBatch, phrases: Phrases) -> pa.RecordBatch:
    """Add what the phrases hit to the hits that the batch already has."""
    words = split_words(batch.column("text"), BY_PUNCTUATION)
    numbers = words.per_word(lambda word: phrases.vocabulary.get(word, 0), np.int64)[words.codes]
    at, phrase = occurrences(numbers, words.starts, phrases)
    steps = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(steps, at, 1)
    np.subtract.at(steps, at + phrases.lengths[phrase], 1)
    items = [set(known or ()) for known in batch.column("items").to_pylist()]
    pairs = np.unique((np.searchsorted(words.starts, at, "right") - 1) * len(phrases.items) + phrase)
    for pair in pairs.tolist():
        items[pair // len(phrases.items)].update(phrases.items[pair % len(phrases.items)])
    for begin, spans in zip(words.starts.tolist(), batch.column("spans").to_pylist()):
        for span in spans or ():
            steps[begin + span["first"]] += 1
            steps[begin + span["end"]] -= 1
    hit = np.cumsum(steps)[:-1] > 0
    edge = np.zeros(len(hit) + 1, bool)
    edge[words.starts] = True
    first = np.flatnonzero(hit & (edge[:-1] | ~np.concatenate([[False], hit[:-1]])))
    end = np.flatnonzero(hit & (edge[1:] | ~np.concatenate([hit[1:], [False]]))) + 1
    counts = np.searchsorted(first, words.starts)
    begin = np.repeat(words.starts[:-1], np.diff(counts))
    spans = pa.ListArray.from_arrays(counts.astype(np.int32), pa.StructArray.from_arrays(
        [pa.array(first - begin), pa.array(end - begin)], ["first", "end"]))
    new = {"n_words": pa.array(np.diff(words.starts)), "spans": spans,
           "items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))}
    return pa.RecordBatch.from_arrays([new.get(name, batch.column(name)) for name in batch.schema.names],
                                      batch.schema.names)


def cut_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Cut the marked spans out of the texts."""
    texts = batch.column("text").to_pylist()
    for i, spans in enumerate(batch.column("spans").to_pylist()):
        if spans:
            text = texts[i].encode()
            words = [m.span() for m in WORD.finditer(text)]
            ends = [0, *(words[s["end"] - 1][1] for s in spans)]
            begins = [*(words[s["first"]][0] for s in spans), len(text)]
            texts[i] = b"".join(text[a:b] for a, b in zip(ends, begins)).decode()
    column = batch.schema.get_field_index("text")
    return batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type))


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 16 << 20,
                  cut: bool = False) -> DataFrame:
    """Mark every word of ``documents`` inside a phrase of ``benchmark``.

    ``benchmark`` has item_id and text. Its phrases go to every task, in
    blocks of at most about ``block_bytes`` of text; further blocks take
    another pass over the documents. Adds n_words, spans (merged hit words as
    first and end, which is exclusive) and items (ids, as strings, whose
    phrases occur); input columns of these names are replaced. Null and empty
    texts have no words; an item without id marks words but is not listed. With
    ``cut`` the texts come back without the marked spans.
    """
    marked = documents.drop("n_words", "spans", "items").withColumns({
        "n_words": F.lit(0).cast("long"), "spans": F.lit(None).cast("array<struct<first:long,end:long>>"),
        "items": F.lit(None).cast("array<string>")})
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in marked.schema])
    blocks = max(1, math.ceil((benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes))
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        phrases = phrases_of([tuple(r) for r in rows.select(F.col("item_id").cast("string"), "text").collect()], window)
        shared = marked.sparkSession.sparkContext.broadcast(phrases)

        def mark(batches: Iterator[pa.RecordBatch], shared=shared, last=block == blocks - 1) -> Iterator[pa.RecordBatch]:
            for batch in text_batches(batches, "text", 16 << 20):
                batch = mark_shard(batch, shared.value)
                yield cut_spans(batch) if cut and last else batch

        marked = marked.mapInArrow(mark, schema)
        if block < blocks - 1:
            marked = stored(marked, "marked-passages")
    return marked


def without_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Cut the benchmark's passages out of the texts; texts with no word left go, texts that had none stay."""
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.first)")
    marked = find_passages(documents, benchmark, cut=True)
    return marked.where((hit == 0) | (hit < F.col("n_words"))).drop("n_words", "spans", "items")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document also stands in the benchmark, and which items are hit."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = find_passages(documents, read_table(spark, data_dir, "benchmark"))
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.first)")
    return marked.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
