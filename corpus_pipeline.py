"""From raw documents to packed training sequences, stage by stage.

Each stage gets what the one before kept, read from Parquet. All but the last return the columns of the
documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.decontamination import find_benchmark_passages
from gridcast.llm.queries import CONTEXT_TOKENS, read_table, vocabulary_file
from gridcast.llm.packing import pack_documents
from gridcast.llm.similarity_join import link_similar
from gridcast.llm.storage import shared_folder, stored
from gridcast.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the classifier, trained on all labels, finds toxic for their language."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where("not is_toxic").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by 80 % of their five-word shingles.

    Texts without words aren't copies of each other; of those with the same id, one stays. Rows with a null id are kept.
    An id may stand for several texts, so rows are told apart by id and text.
    """
    keyed = docs.where("doc_id is not null").withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = link_similar(docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row_key")
    rows = keyed.groupBy("doc_id", "row_key").agg(F.count("*").alias("row_copies"))
    named = rows.join(groups.select("row_key", "n_shingles", "component_id").distinct(), "row_key")
    group = [F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("group"), F.when(F.col("n_shingles") == 0, F.col("doc_id")).alias("blank")]
    kept = stored(named.groupBy(*group).agg(F.min(F.struct("doc_id", "row_key", "row_copies")).alias("first")).select("first.*"), "kept-rows")
    found = keyed.join(kept, ["doc_id", "row_key"])
    single = found.where("row_copies = 1").unionByName(found.where("row_copies > 1").dropDuplicates(["doc_id", "row_key"]))  # few texts are moved
    return single.select(docs.columns).unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    leaks = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of full length, with the sources in their proportions throughout."""
    return pack_documents(docs, vocabulary_file("byte_bpe_50k.tiktoken"), CONTEXT_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to the written result of the one before."""
    folder = f"{shared_folder(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
