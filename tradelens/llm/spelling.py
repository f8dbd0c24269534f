"""Spelling variants: words one edit apart, found in a trie of letter counts.

The letters are dealt into groups, and a word's path in the trie is how many
letters of each group it has. One edit takes a letter out of one group, puts
one into another, or both, so a depth-first search for a word's neighbours
may spend one surplus and one deficit on its way down. Words at the leaves it
reaches are compared letter by letter.

The trie's top counts letters of three wide groups. Each of its branches is
searched by a task of its own, and branches with very many words by several.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.storage import stored
from tradelens.llm.words import WHITE_SPACE, WordBatch, separators_to_spaces, split_words, text_batches

#: Letter groups of the trie's top, and groups into which each of them is split further down.
TOP, SPLIT = 3, 4
#: A branch's number holds the top's counts, this many bits each; higher counts are cut to fit.
COUNT_BITS = 21
#: What a word does in a branch.
HELD, ASKS_AT_HOME, ASKS_ABROAD = range(3)
#: Partial matches that a search follows at once, and characters compared at once.
FOLLOWED, COMPARED = 1 << 16, 1 << 21


def letter_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, which of them belong to A-Z, a-z or U+00C0 to U+00FF, and the texts' bounds."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    lower = data | 0x20
    wide = data == 0xC3  # begins U+00C0 to U+00FF, and nothing else holds it
    letters = (lower >= 0x61) & (lower <= 0x7A) & (data < 0x80) | wide
    letters[1:] |= wide[:-1]
    return data, letters, bounds - bounds[0]


def letter_runs(texts: pa.Array) -> WordBatch:
    """The maximal runs of letters of each text, with A-Z in lower case."""
    data, letters, bounds = letter_bytes(texts)
    masked = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.tobytes()), pa.py_buffer(np.where(letters, data, 0x20).astype(np.uint8).tobytes()))
    return split_words(masked, separators_to_spaces(WHITE_SPACE))


def count_words(documents: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """Words of ``shortest`` characters or more that stand ``least`` times or more in all texts: word, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text", 4 << 20):
            runs = letter_runs(batch.column("text"))
            number = np.bincount(runs.codes, minlength=len(runs.words))
            yield pa.RecordBatch.from_arrays([runs.words.cast(pa.string()), pa.array(number)], ["word", "n"])

    return (documents.select("text").mapInArrow(count, "word string, n long").where(F.length("word") >= shortest)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and the words' lengths."""
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    return points.astype(np.min_scalar_type(points.max(initial=0))), pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)


def letter_counts(points: np.ndarray, lengths: np.ndarray, top: int, split: int = 1) -> np.ndarray:
    """How many characters of each group a word has: ``top`` groups, each split into ``split``.

    The remainder of a code point chooses the group, and that of the quotient the part.
    """
    groups, points = top * split, points.astype(np.int64)
    rows = np.repeat(np.arange(len(lengths)) * groups, lengths)
    return np.bincount(rows + points % top * split + points // top % split, minlength=len(lengths) * groups).reshape(-1, groups)


def branches(words: DataFrame) -> DataFrame:
    """Send ``words`` (word, n) to branches of the trie, in up to three roles.

    HELD in its own branch, each word also asks for neighbours there
    (ASKS_AT_HOME) and in the branches one edit away (ASKS_ABROAD). Of two
    neighbours in different branches, only one is sent to the other's.
    """
    home = np.zeros(TOP, np.int64)
    out = [*-np.eye(TOP, dtype=np.int64)]
    steps = [(HELD, home), (ASKS_AT_HOME, home), *((ASKS_ABROAD, step) for step in out),
             *((ASKS_ABROAD, out[i] - out[j]) for i in range(TOP) for j in range(i))]
    highest = (1 << COUNT_BITS) - 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "word"):
            counts = np.minimum(letter_counts(*code_points(batch.column("word")), TOP), highest)
            for role, step in steps:
                target = counts + step
                there = np.flatnonzero(((target >= 0) & (target <= highest)).all(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(target[there] @ (1 << COUNT_BITS * np.arange(TOP))), pa.array(np.full(len(there), role)),
                     *batch.take(pa.array(there)).columns], ["branch", "role", "word", "n"])

    return words.select("word", "n").mapInArrow(send, "branch long, role long, word string, n long")


class CountTrie:
    """Rows of letter counts as a trie: one level per column, one leaf per distinct row."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1])
        self.width = int(counts.max(initial=0)) + 3
        node, self.levels = np.zeros(len(counts), np.int64), []
        for column in counts[self.order].T:
            children, node = np.unique(node * self.width + column + 1, return_inverse=True)
            self.levels.append(children)
        self.bounds = np.searchsorted(node, np.arange(len(children) + 1))

    def search(self, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(row of ``wanted``, leaf) wherever the counts differ by one surplus and one deficit at most."""
        start = np.arange(len(wanted))
        stack = [(0, start, np.zeros_like(start), np.zeros_like(start), np.zeros_like(start))]
        while stack:
            level, rows, nodes, surplus, deficit = stack.pop()
            if len(rows) > FOLLOWED:
                half = len(rows) // 2
                stack += [(level, *(x[part] for x in (rows, nodes, surplus, deficit))) for part in (slice(half, None), slice(half))]
                continue
            if level == len(self.levels):
                yield rows, nodes
                continue
            children, found = self.levels[level], []
            count = np.minimum(wanted[rows, level], self.width - 1)  # members have less, even with a surplus
            for step, may in ((0, slice(None)), (1, np.flatnonzero(surplus == 0)), (-1, np.flatnonzero(deficit == 0))):
                child = nodes[may] * self.width + np.clip(count[may] + step + 1, 0, self.width - 1)
                at = np.minimum(np.searchsorted(children, child), len(children) - 1)
                hit = children[at] == child
                found.append((rows[may][hit], at[hit], surplus[may][hit] + (step == 1), deficit[may][hit] + (step == -1)))
            stack.append((level + 1, *map(np.concatenate, zip(*found))))


def halves(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word's first and last characters, half as many as the shortest word has.

    One edit leaves one of the two as it was.
    """
    size = lengths.min(initial=words.shape[1]) // 2
    factor = np.cumprod(np.full(size, 0x9E3779B97F4A7C15, np.uint64))
    last = np.take_along_axis(words, lengths[:, None] - size + np.arange(size), axis=1)
    return words[:, :size] @ factor, last @ factor


def one_edit_apart(a: np.ndarray, a_length: np.ndarray, b: np.ndarray, b_length: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` becomes that of ``b`` by one character inserted, deleted or replaced."""
    differ = a != b
    near = (a_length == b_length) & (differ.sum(axis=1) == 1)
    first = differ.argmax(axis=1)
    for short, long, is_case in ((a, b, a_length + 1 == b_length), (b, a, b_length + 1 == a_length)):
        case = np.flatnonzero(is_case)
        shifted = (short[case, :-1] != long[case, 1:])[:, ::-1]
        last = np.where(shifted.any(axis=1), shifted.shape[1] - shifted.argmax(axis=1), 0)  # counted from 1
        near[case] = last <= first[case]
    return near


def neighbours(role: np.ndarray, words: pa.Array, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``words`` that are one edit apart, each once: one that asks and one that is held.

    ``place`` orders the words; it decides which of two at home may ask.
    """
    held, asking = np.flatnonzero(role == HELD), np.flatnonzero(role != HELD)
    flat, lengths = code_points(words)
    counts = letter_counts(flat, lengths, TOP, SPLIT)
    points = np.zeros((len(words), lengths.max(initial=0) + 1), flat.dtype)  # each word ends in a zero
    points[np.arange(points.shape[1]) < lengths[:, None]] = flat
    front, back = halves(points, lengths)
    trie, pairs = CountTrie(counts[held]), [(asking[:0], held[:0])]
    for rows, leaves in trie.search(counts[asking]) if len(held) else ():
        sizes = np.diff(trie.bounds)[leaves]
        ends = np.cumsum(sizes)
        step = max(1, COMPARED // points.shape[1])
        for begin in range(0, sizes.sum(), step):
            pair = np.arange(begin, min(begin + step, ends[-1]))
            at = np.searchsorted(ends, pair, "right")
            a, b = asking[rows[at]], held[trie.order[trie.bounds[leaves[at]] + pair - (ends - sizes)[at]]]
            once = (role[a] == ASKS_ABROAD) | (place[a] < place[b])
            a, b = a[once], b[once]
            alike = (front[a] == front[b]) | (back[a] == back[b])
            a, b = a[alike], b[alike]
            near = one_edit_apart(points[a], lengths[a], points[b], lengths[b])
            pairs.append((a[near], b[near]))
    return tuple(map(np.concatenate, zip(*pairs)))


def nearest_words(words: DataFrame, block: int = 400_000) -> DataFrame:
    """How many of ``words`` (word, n) are one edit away from each, and which of them has the largest n.

    Returns word, n_near, form and form_n. Ties go to the form that is first
    in code-point order. Words without neighbours are left out. A task gets
    about twice ``block`` words at most.
    """
    def search(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        words, number = group.column("word"), group.column("n").to_numpy()
        place = np.argsort(pc.sort_indices(words).to_numpy())
        one, other = neighbours(group.column("role").to_numpy(), words, place)
        one, other = np.concatenate([one, other]), np.concatenate([other, one])
        order = np.lexsort([place[other], -number[other], one])
        asked, first, near = np.unique(one[order], return_index=True, return_counts=True)
        best = other[order][first]
        return pa.table([words.take(pa.array(asked)), pa.array(near), words.take(pa.array(best)), pa.array(number[best])],
                        ["word", "n_near", "form", "form_n"])

    sent = stored(branches(words), "letter-branches")
    # A crowded branch is a square of tasks: every part of the words it holds meets every part of those that ask.
    parts = sent.groupBy("branch").agg(F.ceil(F.count(F.lit(1)) / block).alias("parts"))
    is_held, own = F.col("role") == HELD, F.pmod(F.xxhash64("word"), F.col("parts"))
    dealt = sent.join(parts, "branch").select("*", own.alias("own"), F.expr("explode(sequence(0L, parts - 1))").alias("other"))
    found = dealt.select("branch", "role", "word", "n", F.when(is_held, F.col("own")).otherwise(F.col("other")).alias("held_part"),
                         F.when(is_held, F.col("other")).otherwise(F.col("own")).alias("asking_part"))
    found = found.groupBy("branch", "held_part", "asking_part").applyInArrow(
        search, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (word, form) from every word to the last one: word, root.

    Forms must not run in circles. Each round doubles the length of the ways
    that are known, so there are as many rounds as the longest way's length
    has binary digits.
    """
    known = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = known.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = known.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        longer = stored(longer, "roots")
        known = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return known


def spelling_variants(documents: DataFrame, shortest: int = 5, least: int = 3, times: float = 2) -> DataFrame:
    """Group the words of ``documents`` (text) with the usual spelling that they vary.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, A-Z in lower
    case, with ``shortest`` characters and ``least`` occurrences or more. A
    word's form is the word one edit away that occurs most, if that is
    ``times`` as often as the word itself; ``times`` must be above 1. The
    root is where following forms ends.

    Returns word, form (null: none), root, n, n_near (words one edit away)
    and form_n. Null and empty texts have no words, repeated rows count
    again, and other columns are ignored.
    """
    words = stored(count_words(documents, shortest, least), "words")
    near = words.join(nearest_words(words), "word", "left").withColumn("usual", F.col("form_n") >= times * F.col("n"))
    near = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                              *(F.when(F.col("usual"), F.col(name)).alias(name) for name in ("form", "form_n"))), "forms")
    return near.join(roots(near.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
