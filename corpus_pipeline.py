"""From raw documents to packed training sequences, in stages.

Each stage takes the session, the documents that the stage before kept, and
the data folder. All but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tradelens.llm.decontamination import without_passages
from tradelens.llm.packing import pack_documents
from tradelens.llm.personal_data import mask_personal_data
from tradelens.llm.similarity_join import similar_documents
from tradelens.llm.storage import stored
from tradelens.llm.toxicity import grade_toxicity, learn_severity
from tradelens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely harmless than toxic, as learned from the labelled ones."""
    model = learn_severity(docs, read_table(spark, sf_dir, "labels"))
    return grade_toxicity(docs, model).where("not toxic").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    kept = similar_documents(docs).where("doc_id <=> component_id").select("doc_id")
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts; a text that is nothing else goes."""
    return without_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put placeholders in place of personal data and secrets."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
