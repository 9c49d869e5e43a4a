"""Jobs over the corpus tables: each reads whole tables from a folder and returns a DataFrame.

Vocabulary files come from the folder that ``TOKENIZER_DIR`` names on the driver; it has to hold the same files on
all nodes.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.chat import format_conversations, read_learned, read_turns
from gridcast.llm.conversation_repair import repair_conversations
from gridcast.llm.decontamination import find_benchmark_passages
from gridcast.llm.licences import scan_licences
from gridcast.llm.manifest import build_manifest, proof_text, root_of, row_digest
from gridcast.llm.mixing import mix_sources
from gridcast.llm.packing import pack_documents
from gridcast.llm.sharding import shuffle_into_shards
from gridcast.llm.similarity_join import link_similar
from gridcast.llm.token_counts import count_tokens
from gridcast.llm.toxicity import fit_toxicity, score_toxicity

CONTEXT_TOKENS = 2048
SHARDS = 40


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(parts: int, fold: int) -> Column:
    """Whether the checksum of the id puts a document into a fold; a null id is in none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == fold, F.lit(False))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that has seen the labels of three folds of four."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(~_in_fold(4, 2)))
    scored = score_toxicity(docs.select("doc_id", "lang", "text"), model)
    score = F.col("toxicity").alias("score")
    return scored.select("doc_id", _in_fold(4, 2).alias("held_out"), score, (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "is_toxic")


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the context."""
    counted = count_tokens(read_table(spark, data_dir, "documents"), vocabulary_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their three-word shingles."""
    return link_similar(read_table(spark, data_dir, "documents"), width=3, percent=90)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its tokens."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"), CONTEXT_TOKENS)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into shards whose row counts are at most one apart."""
    placed = shuffle_into_shards(read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of formatted conversations, all read back from the formatted strings."""
    formatted = format_conversations(turns)
    read = formatted.select("conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"), read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def received_rows(docs: DataFrame) -> DataFrame:
    """Check documents as received against the manifest of the originals.

    ``docs`` has the columns of documents and ``received``, the text as it arrived. A row is verified if its proof leads
    from the digest of what arrived to the root of the manifest.
    """
    def leaf(text: str) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col(text))

    same = F.col("text").eqNullSafe(F.col("received"))
    leaves = docs.select("doc_id", "lang", leaf("text").alias("leaf"), F.when(~same, leaf("received")).alias("other"))
    proved = build_manifest(leaves, "leaf", "lang", "doc_id")
    folded = proved.withColumn("folded_root", root_of(F.coalesce("other", "leaf"), F.col("proof")))
    digest = F.sha2(proof_text(F.col("proof")), 256).alias("proof_sha256")
    return folded.select("doc_id", "leaf", "subroot", "root", digest, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns for each of ``conversations``."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repair_conversations(turns, conversations).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("repaired")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources, in the proportions 5, 2 and 1, takes of every document."""
    return mix_sources(read_table(spark, data_dir, "documents")).documents.drop("source")
