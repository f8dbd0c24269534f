"""Language identification by unigram models over pieces of words.

Each language has a probability for every piece of a fixed public
vocabulary. A word's probability is the sum over all ways to cut it into
pieces, which a forward pass gives. A text's language is the one under which
its words are most probable.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.words import separators_to_spaces, split_words, text_batches
from tradelens.sources.tables import read_table

NOT_LETTERS = separators_to_spaces(b for b in range(128) if not chr(b).isalpha())
WORD_START = "▁"
UNDETERMINED = "und"


class Pieces:
    """The vocabulary as a trie whose steps work on arrays."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.unknown = model.get_piece_size()  # any single character that is no piece
        steps: dict[tuple[int, str], int] = {}
        ends = {}
        for number in range(self.unknown):
            if not (model.is_control(number) or model.is_unknown(number) or model.is_byte(number)):
                node = 0
                for character in model.id_to_piece(number):
                    node = steps.setdefault((node, character), len(steps) + 1)
                ends[node] = number
        keys = np.array([node << 21 | ord(character) for node, character in steps])
        order = np.argsort(keys)
        self.keys, self.nodes = keys[order], np.fromiter(steps.values(), np.int64)[order]
        self.piece = np.full(len(steps) + 1, -1)
        self.piece[list(ends)] = list(ends.values())

    def step(self, node: np.ndarray, character: np.ndarray) -> np.ndarray:
        """Next node, or -1."""
        key = node << 21 | character
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.nodes[at], -1)


class Segmentations:
    """All ways to cut words into pieces, as edges between places in the words."""

    def __init__(self, words: list[str], pieces: Pieces, longest: int = 32):
        """Words are cut after every ``longest`` characters first, so that products stay in range."""
        parts = [(i, word[at:at + longest]) for i, word in enumerate(WORD_START + w for w in words)
                 for at in range(0, len(word), longest)]
        self.words, self.owner = len(words), np.array([i for i, _ in parts], np.int64)
        sizes = np.array([len(part) for _, part in parts], np.int64)
        text = np.frombuffer("".join(part for _, part in parts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        first = np.cumsum(sizes) - sizes
        self.starts = first + np.arange(len(parts))  # each part has a place before each character and one at its end
        self.ends, self.places = self.starts + sizes, int(sizes.sum()) + len(parts)
        self.edges: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for begin in range(int(sizes.max(initial=0))):
            row, length = np.flatnonzero(sizes > begin), 0
            node = np.zeros(len(row), np.int64)
            while len(row):
                node = pieces.step(node, text[first[row] + begin + length])
                length += 1
                piece = np.where(node >= 0, pieces.piece[node], -1)
                if length == 1:
                    piece = np.where(piece < 0, pieces.unknown, piece)
                found = piece >= 0
                source = self.starts[row[found]] + begin
                self.edges.append((source, source + length, piece[found]))
                alive = (node >= 0) & (sizes[row] > begin + length)
                row, node = row[alive], node[alive]

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Summed probability of all cuts up to each place; ``weights`` is pieces by languages."""
        total = np.zeros((self.places, weights.shape[1]))
        total[self.starts] = 1
        for source, target, piece in self.edges:
            total[target] += total[source] * weights[piece]
        return total

    def log_probability(self, weights: np.ndarray) -> np.ndarray:
        """Of each word under each language."""
        parts = np.log(self.forward(weights)[self.ends])
        return np.stack([np.bincount(self.owner, column, self.words) for column in parts.T], axis=1)

    def expected_counts(self, weights: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all cuts by their probability, if word i comes ``times[i]`` times."""
        before = self.forward(weights)[:, 0]
        after = np.zeros(self.places)
        after[self.ends] = times[self.owner] / before[self.ends]
        counts = np.zeros(len(weights))
        for source, target, piece in reversed(self.edges):
            share = weights[piece, 0] * after[target]
            after[source] += share
            counts += np.bincount(piece, before[source] * share, len(weights))
        return counts


def letters_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Text number and word number of every word with a letter, and the distinct words in lower case."""
    batch = split_words(texts, NOT_LETTERS)
    words = [word.lower() for word in batch.words.to_pylist()]
    kept = np.fromiter((any(map(str.isalpha, word)) for word in words), bool, len(words))[batch.codes]
    return batch.rows()[kept], batch.codes[kept], words


def learn_pieces(examples: DataFrame, vocabulary_path: str, per_language: int = 1000, rounds: int = 4) -> DataFrame:
    """Piece probabilities (lang, weights) of every language in ``examples`` (doc_id, text, lang).

    Learns from ``per_language`` texts of each language at most, chosen by a
    hash of doc_id. Probabilities start equal and are fitted by expectation
    maximisation. Rows with null lang, or without a letter, teach nothing.
    """
    def fit(sample: pa.Table) -> pa.Table:
        pieces = Pieces(vocabulary_path)
        _, codes, words = letters_of(sample.column("text").combine_chunks())
        cuts, times = Segmentations(words, pieces), np.bincount(codes, minlength=len(words))
        weights = np.full((pieces.unknown + 1, 1), 1 / (pieces.unknown + 1))
        for _ in range(rounds):
            counts = cuts.expected_counts(weights, times) + 0.01
            weights = (counts / counts.sum())[:, None]
        return pa.table({"lang": sample.column("lang").slice(0, 1 if len(codes) else 0),
                         "weights": pa.array([weights[:, 0].tolist()] if len(codes) else [], pa.list_(pa.float64()))})

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    labelled = examples.where(F.col("lang").isNotNull())
    chosen = labelled.select("doc_id", "lang", place.alias("place")).where(F.col("place") <= per_language)
    return (labelled.join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"], "left_semi")
            .select("lang", "text").groupBy("lang").applyInArrow(fit, "lang string, weights array<double>"))


def identify(documents: DataFrame, models: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add lang_pred and score, the probability of that language among those learned.

    Texts without letters, null or empty, and all texts if nothing was
    learned, get ``und`` and score 0. Equal scores go to the first name.
    Input columns of these names are replaced.
    """
    learned = sorted(models.collect())  # one row of vocabulary size per language
    names = [row["lang"] for row in learned]
    shared = documents.sparkSession.sparkContext.broadcast(np.array([row["weights"] for row in learned]).T)
    documents = documents.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(vocabulary_path)
        for batch in text_batches(batches, "text", 16 << 20):
            label, score = np.full(batch.num_rows, UNDETERMINED, object), np.zeros(batch.num_rows)
            row, codes, words = letters_of(batch.column("text"))
            if names and len(codes):
                by_word = np.concatenate([Segmentations(words[at:at + 50_000], pieces).log_probability(shared.value)
                                          for at in range(0, len(words), 50_000)])
                total = np.stack([np.bincount(row, column[codes], batch.num_rows) for column in by_word.T], axis=1)
                some, best = np.bincount(row, minlength=batch.num_rows) > 0, total.argmax(axis=1)
                chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                label[some], score[some] = np.array(names, object)[best[some]], chance[some]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(label, pa.string()), pa.array(score)],
                                             [*batch.schema.names, "lang_pred", "score"])

    schema = ", ".join([f"`{name}` {kind}" for name, kind in documents.dtypes] + ["lang_pred string", "score double"])
    return documents.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out from learning."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    models = learn_pieces(documents.where(~held_out), path)
    return identify(documents.select("doc_id", held_out.alias("held_out"), "text"), models, path).drop("text")
