"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each group of near copies stays, passages that still repeat
are cut out, sources are mixed to set shares, and the result is packed into token sequences.
Each stage is written as Parquet and read again by the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetwise.llm.packing import pack_documents
from sheetwise.llm.repeated_passages import remove_repeated_passages
from sheetwise.llm.shingle_join import similar_documents
from sheetwise.llm.source_mix import mix_sources, mixed_rows
from sheetwise.llm.toxic_spans import labelled_sample, learn, score_toxicity
from sheetwise.session import checkpoint_root

SOURCE_WEIGHTS = [1, 2, 3]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learnt from ``labels`` doesn't find toxic."""
    model = learn(labelled_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), 3000))
    return score_toxicity(docs, model).where("score < 0.5").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of similar texts, that with the smallest id or one without an id if there is no other; texts without words all stay."""
    worded = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    # Ids can be missing or shared, so rows are told apart by id and text; rows equal in both are copies.
    rows = docs.where(worded).select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    groups = similar_documents(rows.select("key", "row.text"), id_column="key", width=5, percent=80).select(F.col("id").alias("key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    kept = rows.select("key", "row.doc_id").join(groups.distinct(), "key").groupBy("component_id").agg(first.alias("first")).select("first.key")
    found = rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
    return found.unionByName(docs.where(~worded))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 35 words that occur more than once among them."""
    left = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    changed = {"text": left}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.char_length(left).cast(docs.schema["n_chars"].dataType)
    return remove_repeated_passages(docs).select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that each source has its share of words; some come more than once."""
    return mixed_rows(mix_sources(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).drop("ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what they write lies below the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
