"""Operators against plain versions on many small random texts, made up for the tests, and odd tables."""

import os
import random
import re

import numpy as np
import pytest
from llm.rows import ODD, documents, prose
from tradelens.llm.decontamination import find_passages
from tradelens.llm.packing import pack_examples
from tradelens.llm.personal_data import find_personal_data, mask_personal_data
from tradelens.llm.sharding import shuffle_into_shards
from tradelens.llm.topk_search import best_matches, quantised

PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_real(kind, match):
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and doubled % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_fixed_forms_match_plain_patterns(spark):
    rng = random.Random(5)
    parts = ["1", "25", "256", "4111", "0000000", ".", ".", "-", " ", "+", "(", "@", "a", "b.c", "é", "😀", "_", "%", "10.0.0.1", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(4000)]
    for row in find_personal_data(documents(spark, texts)).collect():
        for kind, pattern in PLAIN_PATTERNS.items():
            plain = [m.span() for m in re.finditer(pattern, row.text) if is_real(kind, m.group())]
            assert [tuple(span) for span in row[kind]] == plain, (kind, row.text)


def test_benchmark_words_match_every_window(spark):
    rng = random.Random(6)

    def words(n):
        return [rng.choice(["Ab", "b", "ü9"]) for _ in range(n)]

    texts = [rng.choice([" ", ", "]).join(words(rng.randrange(60))) for _ in range(400)]
    items = [" ".join(words(rng.choice([0, 3, 5, 9, 10, 11, 14]))) for _ in range(40)]
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = [(str(i), tuple(found[k:k + 10])) for i, item in enumerate(items) if (found := split(item.lower()))
               for k in range(max(1, len(found) - 9))]
    marked = find_passages(documents(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    for row in marked.collect():
        own, hit, found = split(row.text.lower()), set(), set()
        for item, window in windows:
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found.add(item)
        assert row.n_words == len(own) and {k for s in row.spans or () for k in range(s.first, s.end)} == hit
        assert set(row["items"] or ()) == found


@pytest.mark.parametrize("limits, sequences", [
    (dict(max_tokens=100), 10), (dict(max_tokens=100, max_segments=5), 20), (dict(max_tokens=100, max_loss_tokens=40), 13),
])
def test_each_packing_limit_can_decide(spark, limits, sequences):
    # 100 examples of 10 tokens; every second one is trained on in full.
    examples = spark.range(100).selectExpr("id", "10L AS length", "10L * (id % 2) AS loss_tokens", "'kept' AS _order", "1 AS _BUCKET")
    rows = pack_examples(examples, 1, **limits).collect()
    held = {}
    for r in rows:
        held.setdefault(r.sequence_id, []).append((r.length, 1, r.loss_tokens))
    totals = np.array([np.sum(x, axis=0) for x in held.values()])
    assert (totals <= [limits["max_tokens"], limits.get("max_segments", 256), limits.get("max_loss_tokens", 4096)]).all()
    assert len(held) == sequences and {r._order for r in rows} == {"kept"} and len({r.id for r in rows}) == 100


def test_input_columns_named_like_helpers_stay(spark):
    source = documents(spark, ODD[5:8]).selectExpr("*", "doc_id AS _order", "1 AS _bucket", "'a' AS _email", "'b' AS _cut", "'c' AS __cut")
    for result in (shuffle_into_shards(source, ["doc_id"], "text", 2), find_personal_data(source), mask_personal_data(source)):
        rows = result.collect()
        assert len(rows) == 3 and {(r._order == r.doc_id, r._bucket, r._email, r._cut, r["__cut"]) for r in rows} == {(True, 1, "a", "b", "c")}


def test_vectors_without_an_id_take_no_part(spark):
    rows = quantised(spark.createDataFrame([(None, [1.0]), (0, [1.0]), (1, [0.5]), (1, [0.5])], "vec_id long, embedding array<float>"))
    found = best_matches(rows, rows.where("vec_id = 0")).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 32768), (0, 2, 1, 32768)]
    assert best_matches(rows.limit(0), rows.limit(0)).count() == 0
