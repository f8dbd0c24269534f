"""Global shuffle of a corpus into shards of equal row counts.

Two passes, as for data larger than any memory: a seeded hash scatters the
records uniformly into buckets that fit one task; a Fisher-Yates shuffle
orders each bucket. Buckets laid end to end are the shuffled corpus, which
is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.storage import spare_name, stored
from tradelens.sources.tables import read_table


def shuffle_into_shards(records: DataFrame, keys: list[str], size: str, shards: int = 16, seed: int = 17,
                        bucket_bytes: int = 32 << 20) -> DataFrame:
    """Write ``records`` in random order as ``shards`` shards and return them.

    ``size`` names the text column that decides how much memory a record
    needs. The same seed and rows give the same order. Adds ``shard`` and
    ``slot`` (position in the shard, from 0); input columns of these names
    are replaced. Null keys and texts are values like others. Rows equal in
    all of ``keys`` and ``size`` share a bucket, so keys should tell most
    rows apart. An empty table gives an empty result.
    """
    records = records.drop("shard", "slot")
    text_bytes = records.agg(F.sum(F.octet_length(size))).first()[0] or 0
    buckets = max(1, math.ceil(text_bytes / bucket_bytes))
    order = F.xxhash64(F.lit(seed), *keys, size)
    order_name, bucket_name = spare_name(records, "_order"), spare_name(records, "_bucket")
    scattered = records.withColumns({order_name: order, bucket_name: F.pmod(order, F.lit(buckets)).cast("int")})
    # One count for each memory-sized bucket: a few bytes for every bucket_bytes of data.
    counts = np.zeros(buckets, np.int64)
    for bucket, n in scattered.groupBy(bucket_name).count().collect():
        counts[bucket] = n
    firsts = np.cumsum(counts) - counts
    cuts = np.arange(shards + 1) * int(counts.sum()) // shards

    def shuffle_bucket(bucket: pa.Table) -> pa.Table:
        number = bucket.column(bucket_name)[0].as_py()
        bucket = bucket.sort_by(order_name).drop_columns([order_name, bucket_name])
        # Generator.permutation is a Fisher-Yates shuffle.
        bucket = bucket.take(np.random.default_rng([seed, number]).permutation(bucket.num_rows))
        position = firsts[number] + np.arange(bucket.num_rows)
        shard = np.searchsorted(cuts, position, "right") - 1
        return bucket.append_column("shard", pa.array(shard, pa.int32())).append_column(
            "slot", pa.array(position - cuts[shard], pa.int64()))

    schema = T.StructType([*records.schema.fields, T.StructField("shard", T.IntegerType()),
                           T.StructField("slot", T.LongType())])
    return stored(scattered.groupBy(bucket_name).applyInArrow(shuffle_bucket, schema), "shards", "shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards; one row per document tells where it went."""
    documents = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(documents, ["doc_id"], "text").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
