"""Prepares a corpus for training: from raw documents to packed sequences.

Every stage takes the documents its predecessor kept and returns documents with
the same columns; the last returns the packed pieces.  Each result is stored as
Parquet in the shared folder before the next stage reads it, so a lost executor
costs one stage's tasks at most.

The stages lower the session's Arrow batch size, see ``small_batches``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, packing, secret_scan, set_join, toxicity
from strata.llm.encoder import tokenizer_file
from strata.workspace import run_dir, table_path


# Documents that a Python worker holds at a time.
BATCH_DOCUMENTS = 1_000


def small_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python in small batches.  Spark's 10,000 rows a batch
    are meant for narrow rows; of documents, each worker would hold hundreds of
    megabytes, and keep them for the stages that follow."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_DOCUMENTS))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below one half; null and empty texts stay unless empty
    texts are labelled toxic."""
    small_batches(spark)
    scored = toxicity.trained(spark, sf_dir).score(docs, score="_toxicity")
    return scored.filter(F.col("_toxicity") < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates (80%
    of their five-word shingles).  Documents without text or id all stay."""
    small_batches(spark)
    groups = set_join.near_duplicates(docs)
    path = run_dir(spark, "near_duplicates")
    groups.filter("component_id < doc_id").select("doc_id").write.parquet(path)
    return docs.join(spark.read.parquet(path), "doc_id", "left_anti").select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    small_batches(spark)
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return decontaminate.without_leaks(docs, benchmark)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    small_batches(spark)
    clean = secret_scan.scan_documents(docs).withColumn("text", F.col("secrets.clean"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents packed into sequences of 2048 ids."""
    small_batches(spark)
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = run_dir(spark, f"corpus_{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
