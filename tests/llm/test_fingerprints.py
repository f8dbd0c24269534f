"""Fingerprints of texts: order, updates, likeness and odd texts."""

from collections import Counter

from llm.rows import ODD, documents, prose
from pyspark.sql import functions as F

from tradelens.llm.fingerprints import as_text, deleted, inserted, likeness, with_fingerprint


def lines(*numbers):
    return "\n".join(f"Line number {n} of a text." for n in numbers)


def fingerprints(spark, texts):
    rows = with_fingerprint(documents(spark, texts)).select("doc_id", as_text(F.col("fingerprint")).alias("f")).collect()
    return [r.f for r in sorted(rows)]


def test_order_does_not_matter_but_number_does(spark):
    first, moved, doubled, joined, shorter = fingerprints(
        spark, [lines(1, 2, 3), lines(3, 1, 2), lines(1, 2, 3, 3), lines(1, 2, 3).replace("\n", "  "), lines(1, 2)])
    assert first == moved == joined
    assert len({first, doubled, shorter}) == 3


def test_odd_texts(spark):
    found = fingerprints(spark, ODD)
    assert found[0] == found[1] == found[2] == "0" * 512
    assert found[5] == found[6]
    assert len(set(found)) == len(ODD) - 3
    assert fingerprints(spark, []) == []


def test_updates_equal_a_new_fingerprint(spark):
    # More sentences than a place can count.
    texts = documents(spark, [lines(*range(40_000)), lines(*range(30_000, 40_000)), lines(*range(30_000))])
    whole, part, rest = (with_fingerprint(texts.where(f"doc_id = {k}")).select(F.col("fingerprint").alias(f"f{k}")) for k in range(3))
    f0, f1, f2 = map(F.col, ("f0", "f1", "f2"))
    assert tuple(whole.join(part).join(rest).select(inserted(f1, f2) == f0, deleted(f0, f1) == f2, deleted(f0, f0) == deleted(f1, f1)).first()) == (True,) * 3


def test_likeness_estimates_the_common_share(spark):
    pairs = [(prose(k, 400).replace(",", "."), prose(k, 400)[:200 * (k % 9)].replace(",", ".") + prose(1000 + k, 200).replace(",", "."))
             for k in range(60)]
    both = spark.createDataFrame(pairs, "a string, b string")
    both = with_fingerprint(with_fingerprint(both, "a", "fa"), "b", "fb")
    errors = []
    for a, b, near in both.select("a", "b", likeness(F.col("fa"), F.col("fb"))).collect():
        x, y = (Counter(t.rstrip(".") for t in text.split(". ")) for text in (a, b))
        errors.append(near - 2 * (x & y).total() / (x.total() + y.total()))
    assert max(map(abs, errors)) < 0.35
    assert abs(sum(errors) / len(errors)) < 0.04
