"""The corpus pipeline: from raw documents to shards of clean, mixed training text.

Each stage takes (spark, docs, folder), works on all rows that the stage before it kept
and returns a DataFrame. ``run`` writes every stage's result as Parquet in the shared
workspace and reads it back as the next stage's input, so a lost executor repeats tasks
of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare.llm.decontamination import benchmark_leaks
from aerofare.llm.mixing import mix_sources, token_count
from aerofare.llm.near_duplicates import near_duplicate_groups
from aerofare.llm.quality_model import learn_quality, score_quality
from aerofare.llm.sharding import SHARDS, assign_shards
from aerofare.sources.tables import read_table
from aerofare.workspace import stored

ROW = "_row"


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model, learned from ``labels``, rejects."""
    weights = learn_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, weights).filter("predicted = 1").select(docs.columns)


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, so that rows with equal or missing ids stay apart."""
    return stored(spark, docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed-documents")


def by_row(docs: DataFrame) -> DataFrame:
    """The texts under their row keys, as the operators on documents take them."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose keys are not in ``dropped``, without their key."""
    return docs.join(dropped.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").drop(ROW)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, exact copies included, keep one row.

    Texts without words are no duplicates of each other and stay.
    """
    keyed = with_row_keys(spark, docs)
    return without(keyed, near_duplicate_groups(spark, by_row(keyed)).filter("not kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the rows that hold a passage of ``benchmark``."""
    keyed = with_row_keys(spark, docs)
    return without(keyed, benchmark_leaks(spark, by_row(keyed), read_table(spark, folder, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat the documents of small sources towards even weights; each stays at least once."""
    return mix_sources(spark, docs.withColumn("tokens", token_count())).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put every row into one of 24 shards of equal row count, with its slot there."""
    return assign_shards(spark, docs, ["doc_id"], SHARDS)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns its columns, ``shard`` and ``slot``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
