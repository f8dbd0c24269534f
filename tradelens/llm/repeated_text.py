"""Removing passages that an earlier document already holds, byte by byte.

Prefix-free parsing keeps the work small on repetitive text. Every passage of
``length`` bytes has a trigger, the substring with the smallest rolling hash
in it; neighbouring passages with the same trigger form a phrase. Equal
passages have equal triggers, so phrases meet by trigger:

1. The parse, as hashes, shows which phrases an earlier document has whole.
2. Only where different phrases share a trigger does the dictionary matter:
   their texts' suffixes are sorted, and equal passages lie side by side.
   Where too many share one for a single task, as around a passage that many
   documents hold, their passages are grouped by their bytes instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.storage import stored
from tradelens.llm.words import text_batches
from tradelens.sources.tables import read_table

TRIGGER = 20
#: So much text is parsed at a time; that takes about a hundred times this memory.
BATCH_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)
WHOLE, CONTESTED = 1, 2


def powers(base: int, count: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(count, base, np.uint64))])


@dataclass
class Parse:
    """Phrases of consecutive texts, in order: ``passages`` passages begin from ``start`` on in text ``row``."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    passages: np.ndarray
    trigger: np.ndarray
    hashes: np.ndarray


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def parse(texts: list[bytes], length: int, longest: int = 64, stretch: int = BATCH_BYTES) -> Parse:
    """Cut texts into phrases; one of more than ``longest`` passages, as in periodic text, is cut again.

    Works on ``stretch`` bytes at a time. A phrase that reaches the end of a
    stretch may go on, so the next stretch begins with it.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    stretch, begin, parts = max(stretch, 2 * (longest + length)), 0, []
    while True:
        row, start, passages, trigger, hashes = parse_stretch(data[begin:begin + stretch], ends - begin, length, longest)
        last, following = begin + stretch >= len(data), begin + stretch - length + 1
        whole = len(start)
        if not last and whole and begin + start[-1] + passages[-1] == following:
            whole, following = whole - 1, begin + int(start[-1])
        parts.append([x[:whole] for x in (row, start + begin, passages, trigger, hashes)])
        if last:
            return Parse(data, *map(np.concatenate, zip(*parts)))
        begin = following


def parse_stretch(data: np.ndarray, ends: np.ndarray, length: int, longest: int) -> tuple[np.ndarray, ...]:
    """Row, start, passages, trigger and hash of the phrases in ``data``, whose texts end at ``ends``."""
    count = max(len(data) - length + 1, 0)
    if not count:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    # A sum over letters times powers gives the hash of any stretch, once divided by the power at its start.
    shrink = powers(pow(BASE, -1, 2**64), len(data))
    total = np.concatenate([[np.uint64(0)], np.cumsum(LETTERS[data] * powers(BASE, len(data))[:-1])])
    least = scrambled((total[TRIGGER:] - total[:-TRIGGER]) * shrink[:len(data) - TRIGGER + 1])
    width, wanted = 1, length - TRIGGER + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    row = np.searchsorted(ends, np.arange(count), "right")
    inside = np.arange(count) + length <= ends[row]
    new = np.ones(count, bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(count), 0))
    new |= (np.arange(count) - first) % longest == 0
    start = np.flatnonzero(new & inside)
    change = np.flatnonzero(np.concatenate([new | ~inside, [True]]))
    passages = change[np.searchsorted(change, start, "right")] - start
    # Of each phrase's whole text.
    hashes = scrambled((total[start + passages + length - 1] - total[start]) * shrink[start] + passages.astype(np.uint64))
    return row[start], start, passages, least[start], hashes


def bucket_of(trigger: np.ndarray, buckets: int) -> np.ndarray:
    return ((trigger >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def merged(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans as one."""
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order]) if len(end) else end
    apart = np.concatenate([[True], begin[1:] > end[:-1]]) if len(begin) else np.zeros(0, bool)
    return begin[apart], end[np.concatenate([np.flatnonzero(apart)[1:] - 1, [len(end) - 1]])] if len(end) else end


def texts_of(batch: pa.RecordBatch) -> list[bytes]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def parsed(documents: DataFrame, length: int, buckets: int) -> DataFrame:
    """Phrases of each batch of documents by bucket of their triggers, as packed arrays."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text", BATCH_BYTES):
            found = parse(texts_of(batch), length)
            bucket = bucket_of(found.trigger, buckets)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            row, trigger, phrase = found.row[order], found.trigger[order].astype(np.uint32), found.hashes[order]
            ids, texts = (batch.column(c).to_numpy() for c in ("doc_id", "text_hash"))
            rows = []
            for number in np.flatnonzero(np.diff(cuts)).tolist():
                part = slice(cuts[number], cuts[number + 1])
                inside, counts = np.unique(row[part], return_counts=True)
                rows.append((number, ids[inside].tobytes(), texts[inside].tobytes(), counts.astype(np.uint32).tobytes(),
                             trigger[part].tobytes(), phrase[part].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] + [pa.binary()] * 5)],
                    ["bucket", "doc_ids", "text_hashes", "counts", "triggers", "phrases"])

    return documents.mapInArrow(emit, "bucket long, doc_ids binary, text_hashes binary, counts binary, "
                                      "triggers binary, phrases binary")


def place_of(doc_id: np.ndarray, text_hash: np.ndarray, places: int) -> np.ndarray:
    """Group of documents that are looked at together."""
    return (doc_id ^ text_hash) % places


def judge_phrases(bucket: pa.Table, places: int) -> pa.Table:
    """Mark phrases that an earlier document has whole, and those that share a trigger with another one's.

    Returns the marks of all documents with any, packed by place.
    """
    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(bucket.column(name).to_pylist()), kind)

    counts = column("counts", np.uint32)
    owner = np.repeat(np.arange(len(counts)), counts)
    doc_ids, trigger, phrase = column("doc_ids", np.int64), column("triggers", np.uint32), column("phrases", np.uint64)
    doc = doc_ids[owner]
    order = np.lexsort([doc, phrase, trigger])
    doc, trigger, phrase = doc[order], trigger[order], phrase[order]
    new_trigger = np.concatenate([[True], trigger[1:] != trigger[:-1]])
    new_phrase = new_trigger | np.concatenate([[True], phrase[1:] != phrase[:-1]])
    firsts = doc[new_phrase]  # the first document of each phrase
    groups = np.flatnonzero(new_trigger[new_phrase])
    contested = np.minimum.reduceat(firsts, groups) != np.maximum.reduceat(firsts, groups)
    known = doc > firsts[np.cumsum(new_phrase) - 1]
    marks = np.zeros(len(doc), np.uint8)
    marks[order] = np.where(known, WHOLE, CONTESTED * contested[np.cumsum(new_trigger) - 1])
    begins = np.cumsum(counts, dtype=np.int64) - counts
    some = np.flatnonzero(np.add.reduceat(marks, begins, dtype=np.int64))
    text_hashes = column("text_hashes", np.int64)
    place = place_of(doc_ids[some], text_hashes[some], places)
    some, place = some[np.argsort(place, kind="stable")], np.sort(place)
    sizes = counts[some].astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    marks = marks[np.arange(ends[-1]) + np.repeat(begins[some] - ends[:-1], sizes)]
    filled, first = np.unique(place, return_index=True)
    parts = [(slice(a, b), slice(ends[a], ends[b])) for a, b in zip(first, [*first[1:], len(some)])]
    return pa.table({
        "place": filled, "bucket": np.full(len(filled), bucket.column("bucket")[0].as_py()),
        "doc_ids": pa.array([doc_ids[some[docs]].tobytes() for docs, _ in parts], pa.binary()),
        "text_hashes": pa.array([text_hashes[some[docs]].tobytes() for docs, _ in parts], pa.binary()),
        "counts": pa.array([sizes[docs].tobytes() for docs, _ in parts], pa.binary()),
        "marks": pa.array([marks[phrases].tobytes() for _, phrases in parts], pa.binary())})


def apply_marks(documents: pa.Table, marked: pa.Table, length: int, buckets: int) -> pa.Table:
    """Of documents of one place: spans known to be repeated, and the text of contested phrases."""
    notes: dict[tuple[int, int], dict[int, bytes]] = {}
    for bucket, *packed, marks in zip(*(marked.column(c).to_pylist() for c in ("bucket", "doc_ids", "text_hashes", "counts", "marks"))):
        at = 0
        for doc_id, text_hash, count in zip(*(np.frombuffer(x, np.int64).tolist() for x in packed)):
            notes.setdefault((doc_id, text_hash), {})[bucket] = marks[at:at + count]
            at += count
    rows = []
    for batch in text_batches(iter(documents.to_batches()), "text", BATCH_BYTES):
        texts = {}
        for doc_id, text_hash, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_hash")), texts_of(batch)):
            if (doc_id, text_hash) in notes:
                texts[doc_id, text_hash] = text
        own = [notes.pop(key) for key in texts]
        found = parse([*texts.values()], length)
        key = found.row * buckets + bucket_of(found.trigger, buckets)
        order = np.argsort(key, kind="stable")
        marks, ordered = np.zeros(len(key), np.uint8), key[order]
        keys = np.array([i * buckets + bucket for i, mine in enumerate(own) for bucket in mine], np.int64)
        parts = [part for mine in own for part in mine.values()]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        at = np.repeat(np.searchsorted(ordered, keys) - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        marks[order[at]] = np.frombuffer(b"".join(parts), np.uint8)
        first = np.concatenate([[0], np.cumsum([*map(len, texts.values())])]).astype(np.int64)
        names = [*texts]
        whole, open_ = np.flatnonzero(marks == WHOLE), np.flatnonzero(marks == CONTESTED)
        cuts = np.searchsorted(found.row[whole], np.arange(len(names) + 1))
        for i in np.flatnonzero(np.diff(cuts)).tolist():
            mine = whole[cuts[i]:cuts[i + 1]]
            begin = found.start[mine] - first[i]
            spans = merged(begin, begin + found.passages[mine] + length - 1)
            rows.append((*names[i], np.stack(spans, axis=1).tobytes(), None, None, None))
        data = found.data.tobytes()
        for i, start, size, trigger in zip(found.row[open_].tolist(), found.start[open_].tolist(),
                                           found.passages[open_].tolist(), found.trigger[open_].view(np.int64).tolist()):
            rows.append((*names[i], None, trigger, start - int(first[i]), data[start:start + size + length - 1]))
    columns = ["doc_id", "text_hash", "spans", "trigger", "start", "phrase"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.binary()]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)], columns)


def sort_suffixes(dictionary: pa.Table, length: int) -> pa.Table:
    """Spans of contested phrases that an earlier document holds, by the order of their suffixes."""
    phrases = dictionary.column("phrase").to_pylist()
    data = np.frombuffer(b"".join(phrases) + b"\0" * 8, np.uint8)
    sizes = np.fromiter(map(len, phrases), np.int64, len(phrases))
    passages = sizes - length + 1
    owner = np.repeat(np.arange(len(phrases)), passages)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(passages) - passages, passages)
    at = (np.cumsum(sizes) - sizes)[owner] + inside
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    words = [np.ascontiguousarray(eight[at + min(k, length - 8)]).view(">u8").ravel().astype(np.uint64)
             for k in range(0, length, 8)]
    doc = dictionary.column("doc_id").to_numpy()[owner]
    order = np.lexsort([doc, *reversed(words)])
    new = np.ones(len(order), bool)
    new[1:] = np.any([word[order[1:]] != word[order[:-1]] for word in words], axis=0)
    earliest = doc[order][new][np.cumsum(new) - 1]
    known = np.zeros(len(order), bool)
    known[order] = doc[order] > earliest
    edge = np.concatenate([inside == 0, [True]])
    begin = np.flatnonzero(known & (edge[:-1] | ~np.concatenate([[False], known[:-1]])))
    end = np.flatnonzero(known & (edge[1:] | ~np.concatenate([known[1:], [False]])))
    mine, start = owner[begin], dictionary.column("start").to_numpy()
    spans = np.stack([start[mine] + inside[begin], start[mine] + inside[end] + length], axis=1)
    return pa.table({"doc_id": dictionary.column("doc_id").take(mine), "text_hash": dictionary.column("text_hash").take(mine),
                     "spans": pa.array([span.tobytes() for span in spans], pa.binary())})


def group_passages(phrases: DataFrame, length: int) -> DataFrame:
    """What ``sort_suffixes`` finds, with the passages of one trigger spread over all tasks."""
    key = ["doc_id", "text_hash"]
    passages = phrases.select(*key, "start", "phrase", F.explode(F.sequence(F.lit(0), F.octet_length("phrase") - length)).alias("at"))
    passages = passages.select(*key, (F.col("start") + F.col("at")).alias("start"),
                               F.substring("phrase", F.col("at") + 1, F.lit(length)).alias("passage"))
    # Stored, so that the join can broadcast it or split what holds a very common passage.
    earliest = stored(passages.groupBy("passage").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
                      .where("earliest < latest").select("passage", "earliest"), "common-passages")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = batch.column("start").to_numpy()
            spans = np.stack([start, start + length], axis=1)
            yield pa.RecordBatch.from_arrays([*map(batch.column, key), pa.array([span.tobytes() for span in spans], pa.binary())],
                                             [*key, "spans"])

    return passages.join(earliest, "passage").where("doc_id > earliest").select(*key, "start").mapInArrow(
        emit, "doc_id long, text_hash long, spans binary")


def remove_repeats(documents: DataFrame, length: int = 50, bucket_bytes: int = 16 << 20,
                   place_bytes: int = 8 << 20, trigger_passages: int = 1 << 16) -> DataFrame:
    """Find every byte of a text inside ``length`` bytes that a document with a smaller doc_id also holds.

    ``documents`` has doc_id and text. Returns doc_id, text as UTF-8 bytes,
    removed (start and end of each maximal run) and kept (the other bytes).
    All texts are judged as given. Null texts are empty; rows with equal
    doc_id never repeat each other; a null doc_id counts as the largest.
    Triggers with more than ``trigger_passages`` undecided passages are spread over tasks.
    """
    documents = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
                                 F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, places = max(1, math.ceil(size / bucket_bytes)), max(1, math.ceil(size / place_bytes))
    key = ["doc_id", "text_hash"]

    marks = stored(parsed(documents, length, buckets).groupBy("bucket").applyInArrow(
        lambda bucket: judge_phrases(bucket, places),
        "place long, bucket long, doc_ids binary, text_hashes binary, counts binary, marks binary"), "phrase-marks")
    placed = documents.withColumn("place", F.pmod(F.col("doc_id").bitwiseXOR(F.col("text_hash")), F.lit(places)))
    applied = stored(placed.groupBy("place").cogroup(marks.groupBy("place")).applyInArrow(
        lambda some, marked: apply_marks(some, marked, length, buckets),
        "doc_id long, text_hash long, spans binary, trigger long, start long, phrase binary"), "repeated-phrases")
    phrases = applied.where("phrase is not null")
    crowded = stored(phrases.groupBy("trigger").agg(F.sum(F.octet_length("phrase") - (length - 1)).alias("passages"))
                     .where(F.col("passages") > trigger_passages).select("trigger"), "crowded-triggers")
    windows = (phrases.join(crowded, "trigger", "left_anti").withColumn("bucket", F.pmod("trigger", F.lit(buckets)))
               .groupBy("bucket").applyInArrow(lambda rows: sort_suffixes(rows, length),
                                               "doc_id long, text_hash long, spans binary"))
    spans = applied.where("spans is not null").select(*key, "spans").union(windows)
    if not crowded.isEmpty():
        spans = spans.union(group_passages(phrases.join(crowded, "trigger", "left_semi"), length))
    spans = spans.groupBy(*key).agg(F.collect_list("spans").alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            removed, kept = [], []
            for text, found in zip(texts_of(batch), batch.column("spans").to_pylist()):
                begin, end = merged(*np.frombuffer(b"".join(found or ()), np.int64).reshape(-1, 2).T)
                begin, end = begin.tolist(), end.tolist()
                removed.append([{"start": a, "end": b} for a, b in zip(begin, end)])
                kept.append(b"".join(text[a:b] for a, b in zip([0, *end], [*begin, len(text)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text").cast(pa.binary()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                ["doc_id", "text", "removed", "kept"])

    return documents.join(spans, key, "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, text binary, removed array<struct<start:long,end:long>>, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of earlier ones."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        (F.octet_length("text") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
