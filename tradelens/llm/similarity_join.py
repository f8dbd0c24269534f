"""Near copies: an exact Jaccard join on word shingles with adaptive prefixes.

All shingles have one global order, rare ones first. Two similar sets then
share shingles near their beginnings, so only prefixes are joined. A set whose
prefix would meet many others gets a longer prefix, of which correspondingly
more must be shared before the whole sets are compared.

Groups of copies would make pairs by the square of their size. Equal sets
are therefore joined as one, and each set is first compared with the most
typical holder of its shingles; only sets still in different components
after that are paired in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.components import connected_components
from tradelens.llm.storage import WorkTables
from tradelens.llm.words import BY_WHITE_SPACE, split_words, text_batches
from tradelens.sources.tables import read_table

#: Shingles are counted by the first bits of their hash, so counts need the same room for any corpus.
COUNT_BITS, CHUNKS = 20, 64
#: Texts are cut into shingles this many bytes at a time, which bounds a task's memory.
BATCH_BYTES = 2 << 20
MIX = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct ``size``-word shingles of each text.

    A shorter text has all its words as one shingle, an empty one has none.
    """
    words = split_words(texts, BY_WHITE_SPACE)
    hashes = words.hashes()

    def combined(parts: list[np.ndarray]) -> np.ndarray:
        total = np.full(len(parts[0]), len(parts), np.uint64)
        for part in parts:
            total = total * MIX[0] + part
        total = (total ^ total >> np.uint64(31)) * MIX[1]
        return total ^ total >> np.uint64(29)

    last = max(len(hashes) - size + 1, 0)
    shingles = combined([hashes[k:last + k] for k in range(size)])
    for begin, end in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
        if end - begin >= size:
            yield np.unique(shingles[begin:end - size + 1])
        elif end > begin:
            yield combined([hashes[k:k + 1] for k in range(begin, end)])
        else:
            yield shingles[:0]


def shingle_counts(documents: DataFrame, size: int) -> np.ndarray:
    """How many sets hold a shingle with each beginning of a hash."""
    width = (1 << COUNT_BITS) // CHUNKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in text_batches(batches, "text", BATCH_BYTES):
            sets = [*shingle_sets(batch.column("text"), size)]
            total += np.bincount((np.concatenate(sets) >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(CHUNKS)), pa.array(
                [part.tobytes() for part in total.reshape(CHUNKS, width)])], ["chunk", "counts"])

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in parts:
            for part in batch.column("counts").to_pylist():
                total += np.frombuffer(part, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total.tobytes()])], ["chunk", "counts"])

    schema, counts = "chunk long, counts binary", np.zeros((CHUNKS, width), np.int64)
    for chunk, part in documents.select("text").mapInArrow(count, schema).groupBy("chunk").applyInArrow(add, schema).collect():
        counts[chunk] = np.frombuffer(part, np.int64)
    return counts.ravel()


def needed_matches(frequencies: np.ndarray, least: int, most: int = 4, comparison: float = 8.0) -> int:
    """How many prefix shingles a set must share before it is compared.

    ``frequencies`` are those of the set's shingles in order; ``least`` is the
    smallest overlap with a similar set. With m matches the prefix is m - 1
    longer; all sets found there cost one step each, and at most one in m of
    them is compared.
    """
    choices = np.arange(1, min(most, least) + 1)
    met = np.cumsum(frequencies)[len(frequencies) - least + choices - 1]
    return int(choices[np.argmin(met * (1 + comparison / choices))])


def signatures(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, text_hash, set_id (equal for equal sets), shingles (number), matches and prefix of every document."""
    counts = shingle_counts(documents, size)
    usual = counts.mean() + 3 * np.sqrt(counts.mean())  # shingles that share a counter by chance
    shared = documents.sparkSession.sparkContext.broadcast(np.maximum(counts - usual, 1).astype(np.int64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text", BATCH_BYTES):
            rows = []
            for shingles in shingle_sets(batch.column("text"), size):
                number = len(shingles)
                set_id = int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)
                if number:
                    frequency = shared.value[(shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
                    order = np.argsort(frequency, kind="stable")
                    least = -(-percent * number // 100)
                    matches = needed_matches(frequency[order], least)
                    rows.append((set_id, number, matches, shingles[order[:number - least + matches]].view(np.int64)))
                else:
                    rows.append((None, 0, 0, None))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), *(pa.array(column, kind) for column, kind in
                                           zip(zip(*rows), [pa.int64()] * 3 + [pa.list_(pa.int64())]))],
                ["doc_id", "text_hash", "set_id", "shingles", "matches", "prefix"])

    return documents.select("doc_id", "text", "text_hash").mapInArrow(
        sign, "doc_id long, text_hash long, set_id long, shingles long, matches long, prefix array<long>")


def size_class(size: str) -> str:
    """SQL for a number that never falls as ``size`` grows: the size itself up to 15, then 8 steps per doubling."""
    return f"8 * greatest(length(bin({size})) - 4, 0) + shiftright({size}, greatest(length(bin({size})) - 4, 0))"


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are linked by a Jaccard similarity of ``percent`` or more.

    ``documents`` has doc_id and text. Returns doc_id, shingles (the set's
    size) and component_id: the smallest doc_id reachable over links. Texts
    without words have no links. Repeated rows stay; a null doc_id is never
    the smallest unless all are null.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    tables = WorkTables(documents.sparkSession)
    signed = tables.write(signatures(documents, size, percent), "signatures")
    numbered = tables.write(signed.drop("prefix"), "set-numbers")
    sets = numbered.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")).alias("first"),
        F.max("shingles").alias("shingles"), F.max("matches").alias("matches"))
    need = F.expr(f"ceil({percent} * (a.shingles + b.shingles) / {100 + percent}D - 1e-9)")
    # A common shingle lies in both prefixes or behind the one that ends first in the order.
    behind = F.expr("greatest(a.shingles - a.length, b.shingles - b.length)")

    # Prefix shingles that two sets or more hold. The others count against a set's overlap with any other.
    tokens = signed.select("set_id", F.explode("prefix").alias("token"))
    common = tokens.groupBy("token").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low <> high")
    held = tables.write(tokens.join(common.select("token"), "token").distinct(), "shared-shingles")
    tables.remove("signatures")
    length = F.expr(f"shingles - ({percent} * shingles + 99) div 100 + matches")
    overlap = held.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("held"),
        *(F.bit_or(F.expr(f"if(token >> 6 & 3 = {part}, shiftleft(1L, int(token & 63)), 0L)")).alias(f"marks{part}")
          for part in range(4)),
    ).join(sets.drop("first"), "set_id").withColumn("length", length).withColumn("most", F.expr("shingles - length + held"))
    held = tables.write(held.join(overlap, "set_id").where(f"100 * most >= {percent} * shingles"), "possible-copies")
    tables.remove("shared-shingles")

    # Whole sets of documents that may have a near copy.
    wanted = held.select("set_id").distinct().join(sets.select("set_id", "first"), "set_id")

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text", BATCH_BYTES):
            found = [shingles.view(np.int64) for shingles in shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.array(found, pa.list_(pa.int64()))],
                                             ["set_id", "members"])

    wanted = documents.join(wanted, documents["text_hash"].eqNullSafe(wanted["first.text_hash"])
                            & documents["doc_id"].eqNullSafe(wanted["first.doc_id"])).select("set_id", "text")
    whole = tables.write(wanted.mapInArrow(whole_sets, "set_id long, members array<long>"), "whole-sets")

    def similar(pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` (a, b) whose whole sets are similar."""
        both = (pairs.join(whole.toDF("a", "a_members"), "a").join(whole.toDF("b", "b_members"), "b")
                .withColumn("shared", F.size(F.array_intersect("a_members", "b_members"))))
        return both.where(F.expr(
            f"100 * shared >= {percent} * (size(a_members) + size(b_members) - shared)")).select("a", "b")

    # The most typical holder of a shingle has the fewest shingles of its own.
    typical = F.min(F.struct((1 - F.col("most") / F.col("shingles")).alias("own"), "set_id", "shingles", "most")).alias("b")
    hubs = held.groupBy("token").agg(typical).select("token", "b.*")
    near = (held.alias("a").join(hubs.alias("b"), "token").where("a.set_id <> b.set_id")
            .where(need <= F.least("a.most", "b.most"))
            .groupBy(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).count()
            .groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")))
    links = tables.write(similar(near), "links")

    # Everything that is still apart and shares enough of its prefixes.
    groups = connected_components(links)
    placed = held.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    apart = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    # The largest set that can be similar to this one, for what they may have in common.
    largest = F.expr(f"most * {100 + percent} div {percent} - shingles")
    placed = placed.join(apart.where("low <> high").select("token"), "token").withColumn("largest", largest)
    placed = tables.write(placed, "still-apart")
    tables.remove("possible-copies")
    # Each mark that one prefix has and the other lacks is a shingle that they don't share.
    lacking = [" + ".join(f"bit_count({x}.marks{part} & ~{y}.marks{part})" for part in range(4)) for x, y in ("ab", "ba")]
    met = F.least(F.col("a.held") - F.expr(lacking[0]), F.col("b.held") - F.expr(lacking[1]))
    # Sets meet at a common shingle only if their sizes let them be similar: the larger one asks for smaller ones.
    least_class, most_class = size_class(f"(({percent} * shingles + 99) div 100)"), size_class("least(shingles, largest)")
    larger = placed.where(f"100 * largest >= {percent} * shingles").withColumn(
        "size_class", F.explode(F.sequence(F.expr(least_class), F.expr(most_class))))
    smaller = placed.where("largest >= shingles").withColumn("size_class", F.expr(size_class("shingles")))
    rest = (larger.alias("a").join(smaller.alias("b"), ["token", "size_class"])
            .where("(a.shingles, a.set_id) > (b.shingles, b.set_id) and a.component <> b.component")
            .where((need <= F.least("a.most", "b.most")) & (need <= behind + met))
            .groupBy(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))
            .agg(F.count(F.lit(1)).alias("met"), F.max(F.greatest(F.least("a.matches", "b.matches"), need - behind)).alias("needed"))
            .where("met >= needed"))
    groups = connected_components(links.union(similar(rest)))
    tables.remove("links", "still-apart", "whole-sets")

    # Back from sets to documents.
    placed = sets.select("set_id", "first.doc_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = placed.join(smallest, "component").select("set_id", "component_id")
    return numbered.select("doc_id", "set_id", "shingles").join(found, "set_id", "left").select(
        "doc_id", "shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), 4, 85).withColumnRenamed("shingles", "n_shingles")
