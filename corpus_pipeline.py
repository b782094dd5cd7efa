"""From raw documents to training sequences: drop toxic and poor texts, keep one of each near copy, pack the rest.

``run`` applies the stages to the ``documents`` table of a folder.  Each stage
takes all that the one before it kept, and its result is written to the
cluster's shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.llm import near_duplicates, packing, quality, tokens, toxicity
from crumbline.llm.scratch import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the toxicity model, learned from ``labels``, doesn't reject."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    judged = written(quality.measure_quality(docs, quality.language_references(docs)), "judged")
    return judged.where("_quality.kept").drop("_quality")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, and one row of rows that are the same in all columns.

    Documents without an id can't be named in a group, so they all stay but for such rows.
    """
    groups = near_duplicates.group_near_duplicates(docs).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
    left = docs.join(groups.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    # Only rows whose id is missing or repeated can be the same, so only their texts are compared.
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 AND doc_id IS NOT NULL").select("doc_id")
    alone = left.where("doc_id IS NOT NULL").join(repeated, "doc_id", "left_anti")
    copies = left.join(repeated, "doc_id", "left_semi").union(left.where("doc_id IS NULL").select("doc_id", *[c for c in docs.columns if c != "doc_id"]))
    return alone.unionByName(copies.dropDuplicates()).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents' ids in training sequences of 4096."""
    encoded = tokens.encode_documents(docs, tokens.read_tokenizer(None, "word_bpe_49k.json"), end_id=2)
    return packing.pack_sequences(encoded, packing.groups_for(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
