"""The corpus pipeline: from raw documents to encoded text, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.llm.decontamination import benchmark_matches
from quantfold.llm.jaccard import similarity_groups
from quantfold.llm.pieces import default_model, with_pieces
from quantfold.llm.quality import TRUE_FROM, held_out, train, with_scores
from quantfold.llm.surrogates import surrogate_key, with_surrogates
from quantfold.session import frees_shuffles, fresh_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out()))
    return with_scores(docs, model).where(F.col("quality_score") >= TRUE_FROM).drop("quality_score")


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies."""
    copies = similarity_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    matches = benchmark_matches(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id")
    return docs.join(matches, "doc_id", "left_anti").select(docs.columns)


def replace_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with surrogates for personal data, and n_chars brought up to date."""
    out = with_surrogates(docs, surrogate_key(spark))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return out.select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of each document, and whether they decode to its text."""
    return with_pieces(docs, default_model())


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_copy),
    ("benchmark", drop_benchmark),
    ("private_data", replace_private),
    ("pieces", encode_text),
]


@frees_shuffles
def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again as the next input."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    work = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
