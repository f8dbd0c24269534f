"""Toxicity grades by cumulative-link ordinal regression.

One weight per text feature serves all grades; ordered thresholds cut the
weighted sum into grades. Features are a text's words and the beginnings of
its words, which carry inflected forms that no labelled text holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.words import BY_PUNCTUATION, split_words, text_batches
from tradelens.sources.tables import read_table

BEGINNINGS = (4, 5, 6, 7, 8)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def text_features(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs as two arrays.

    Features are 32-bit hashes. With ``known`` (sorted), only these count and
    are given by their place.
    """
    batch = split_words(texts, BY_PUNCTUATION)
    rows, words = batch.rows(), batch.words.cast(pa.binary()).to_pylist()
    pairs = []
    for size in (None, *BEGINNINGS):
        feature = np.fromiter((xxhash.xxh32_intdigest(w[:size], size or 0) for w in words), np.int64, len(words))
        if known is not None:
            place = np.minimum(np.searchsorted(known, feature), max(len(known) - 1, 0))
            feature = np.where(known[place] == feature, place, -1) if len(known) else np.full(len(feature), -1)
        feature = feature[batch.codes]
        kept = feature >= 0
        pairs.append(np.unique(rows[kept] << 32 | feature[kept]))
    pairs = np.unique(np.concatenate(pairs))
    return (pairs >> 32).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.uint32)


def numbered(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features and each one's place among them, with less memory than ``np.unique`` takes for it."""
    kinds = np.unique(features)
    return kinds, np.concatenate([np.searchsorted(kinds, part).astype(np.int32) for part in np.array_split(features, 16)])


def copy_weights(rows: np.ndarray, features: np.ndarray, texts: int) -> np.ndarray:
    """Weight of each text such that a text and its near copies together count about once.

    Near copies mostly share the smallest of their features' scrambled hashes;
    ``features`` should leave out those that many texts hold.
    """
    smallest = np.full(texts, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(smallest, rows, features.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, group, sizes = np.unique(smallest, return_inverse=True, return_counts=True)
    return 1 / sizes[group]


def telltale_features(toxic: np.ndarray, weight: np.ndarray, rows: np.ndarray, places: np.ndarray, count: int,
                      least_texts: int, odds: float = 20) -> np.ndarray:
    """Which of ``count`` features stand in toxic texts ``odds`` times as often as in others."""
    inside = np.bincount(places, (toxic * weight)[rows], count)
    outside = np.bincount(places, ((1 - toxic) * weight)[rows], count)
    share = (toxic * weight).sum() / max(((1 - toxic) * weight).sum(), 1)
    return (inside >= least_texts) & (inside > odds * share * (outside + 0.5))


def severity_grades(toxic: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Grade 0 for texts that aren't toxic, else 1, or 2 with more telltale features (at ``rows``) than in most."""
    telltale = np.bincount(rows, minlength=len(toxic))
    return toxic * (1 + (telltale > np.median(telltale[toxic == 1]))) if toxic.any() else toxic


def fit_ordinal(rows: np.ndarray, features: np.ndarray, count: int, grades: np.ndarray, weight: np.ndarray,
                steps: int = 200, rate: float = 0.1, penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights of ``count`` features and ascending thresholds, by gradient steps (Adam)."""
    levels = int(grades.max(initial=0))
    parameters = np.concatenate([np.zeros(count), [2.0], np.zeros(max(levels - 1, 0))])
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)

    def thresholds(of: np.ndarray) -> np.ndarray:
        return of[count] + np.concatenate([[0], np.cumsum(np.exp(of[count + 1:]))])

    for step in range(1, steps + 1):
        score = np.bincount(rows, parameters[features], len(grades))
        cuts = np.concatenate([[-np.inf], thresholds(parameters), [np.inf]])
        upper, lower = logistic(cuts[grades + 1] - score), logistic(cuts[grades] - score)
        upper, lower = np.where(grades == levels, 1, upper), np.where(grades == 0, 0, lower)
        inside = np.maximum(upper - lower, 1e-9)
        by_cut = (np.bincount(grades, weight * upper * (1 - upper) / inside, levels + 1)[:-1]
                  - np.bincount(grades, weight * lower * (1 - lower) / inside, levels + 1)[1:])
        gaps = [by_cut[k:].sum() * np.exp(parameters[count + k]) for k in range(1, levels)]
        slope = -np.concatenate([np.bincount(features, (weight * (upper + lower - 1))[rows], count), [by_cut.sum()], gaps])
        slope = slope / weight.sum()
        slope[:count] += penalty * parameters[:count]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        parameters = parameters - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return parameters[:count], thresholds(parameters)


def learn_severity(documents: DataFrame, labels: DataFrame, per_label: int = 3000, least_texts: int = 3) -> DataFrame:
    """Fit on the ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic) marks as toxic, 1, or not, 0.

    Learns from ``per_label`` texts of each label at most, chosen by a hash of doc_id.
    Returns one row with features (hashes that ``least_texts`` toxic texts or
    more hold, and few others), their weights and the thresholds, or none
    without usable labels.
    """
    def fit(sample: pa.Table) -> pa.Table:
        toxic = sample.column("toxic").to_numpy().astype(np.int64)
        parts, before = [], 0
        for batch in text_batches(iter(sample.to_batches()), "text", 2 << 20):
            rows, features = text_features(batch.column("text"))
            parts.append((rows + before, features))
            before += batch.num_rows
        rows, features = (np.concatenate(part) for part in zip(*parts))
        del parts
        kinds, places = numbered(features)
        rare = (np.bincount(places) <= max(20, len(toxic) // 50))[places]
        weight = copy_weights(rows[rare], features[rare], len(toxic))
        kept = telltale_features(toxic, weight, rows, places, len(kinds), least_texts)
        used, place = kept[places], np.cumsum(kept) - 1
        rows, places = rows[used], place[places[used]]
        grades = severity_grades(toxic, rows)
        weights, thresholds = fit_ordinal(rows, places, int(kept.sum()), grades, weight)
        return pa.table({"features": [kinds[kept].astype(np.int64)], "weights": [weights], "thresholds": [thresholds]})

    def cut_off(number: int) -> int:
        """A hash below which somewhat more than ``per_label`` of ``number`` ids lie."""
        return min(round((min(1, (1.2 * per_label + 100) / number) - 0.5) * 2**64), 2**63 - 1)

    place = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id"))
    usable = labels.where("toxic in (0, 1)").select("doc_id", "toxic").distinct().join(documents.select("doc_id"), "doc_id", "left_semi")
    # Only ids with small hashes are put in order, so no task sorts a whole label.
    small = [(F.col("toxic") == label) & (F.xxhash64("doc_id") <= cut_off(number))
             for label, number in usable.groupBy("toxic").count().collect()]
    usable = usable.where(reduce(or_, small, F.lit(False)))
    chosen = usable.withColumn("place", place).where(F.col("place") <= per_label).drop("place")
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").groupBy()
            .applyInArrow(fit, "features array<long>, weights array<double>, thresholds array<double>"))


def grade_toxicity(documents: DataFrame, model: DataFrame) -> DataFrame:
    """Add severity, the expected grade, and toxic, true where grade 0 is less likely than not.

    Null and empty texts have no features, so only the thresholds speak.
    Without a model nothing is toxic and severity is 0. Input columns of
    these names are replaced.
    """
    learned = model.first() or {"features": [], "weights": [], "thresholds": []}
    shared = documents.sparkSession.sparkContext.broadcast([np.array(learned[x]) for x in ("features", "weights", "thresholds")])
    documents = documents.drop("severity", "toxic")

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, weights, thresholds = shared.value
        for batch in text_batches(batches, "text", 2 << 20):
            rows, found = text_features(batch.column("text"), features)
            score = np.bincount(rows, weights[found] if len(found) else None, batch.num_rows)
            above = logistic(score[:, None] - thresholds)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(above.sum(axis=1)), pa.array((above[:, :1] > 0.5).any(axis=1))],
                [*batch.schema.names, "severity", "toxic"])

    schema = ", ".join([f"`{name}` {kind}" for name, kind in documents.dtypes] + ["severity double", "toxic boolean"])
    return documents.mapInArrow(grade, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, learned from the labelled ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return grade_toxicity(documents, learn_severity(documents, read_table(spark, data_dir, "labels"))).drop("text")
