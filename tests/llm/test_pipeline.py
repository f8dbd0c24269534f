"""Each stage of the pipeline on small tables made up for the tests."""

import os
import tempfile

import pytest
from llm.rows import prose

from corpus_pipeline import STAGES

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = prose(901, 15)


@pytest.fixture(scope="module")
def data_dir(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # The insult is made up.
    texts = [prose(s) + (" you grumblewort" if s % 4 == 0 else "") for s in range(100)]
    texts += [prose(1), f"{prose(201)} {PASSAGE} {prose(202)}", PASSAGE, "write to a.b@c.example", None, ""]
    rows = [(i, text, None, "web", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(folder, "labels.parquet"))
    spark.createDataFrame([("q1", PASSAGE)], "item_id string, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def test_stages_keep_what_they_should(spark, data_dir):
    stages = dict(STAGES)
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    before = {r.doc_id: r.text for r in docs.collect()}

    def after(name):
        result = stages[name](spark, docs, data_dir)
        assert result.columns == docs.columns
        return {r.doc_id: r.text for r in result.collect()}

    assert after("toxicity") == {i: text for i, text in before.items() if i >= 100 or i % 4}
    assert after("near copies") == {i: text for i, text in before.items() if i != 100}
    cut = after("benchmark decontamination")
    assert before.keys() - cut.keys() == {102} and {i for i in cut if cut[i] != before[i]} == {101} and PASSAGE not in cut[101]
    masked = after("personal data")
    assert masked == before | {103: "write to <email>"}
    packed = stages["packing"](spark, docs, data_dir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == before.keys()


def test_stages_take_empty_tables(spark, data_dir):
    for _, stage in STAGES:
        assert stage(spark, spark.createDataFrame([], COLUMNS), data_dir).count() == 0
