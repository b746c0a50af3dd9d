"""The corpus operators over whole tables, one query each.

``sf_dir`` is a folder or URL with one Parquet table per name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm.chat_format import chat_digests
from reeltally.llm.importance_sampling import draw_like_target
from reeltally.llm.near_duplicates import near_duplicates
from reeltally.llm.near_vectors import near_vectors
from reeltally.llm.page_text import extract_pages
from reeltally.llm.piece_tokens import PieceModel, decode_documents, encode_documents
from reeltally.llm.posting_lists import nearest_vectors
from reeltally.llm.quality_rules import judge_quality
from reeltally.llm.sharding import shard_documents
from reeltally.llm.source_mix import mix_shares
from reeltally.llm.token_alignment import TokenizerPair, align_documents
from reeltally.llm.toxicity import TOXIC_FROM, fit_toxicity, held_out, score_toxicity
from reeltally.llm.url_filter import judge_urls


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """The 32k BPE vocabulary in ``tokenizer_dir``, or in the folder that TOKENIZER_DIR names."""
    return PieceModel.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def tokenizer_pair(tokenizer_dir: str | None = None) -> TokenizerPair:
    """The 50k byte-level and the 32k piece vocabulary in ``tokenizer_dir``, or in the folder TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TokenizerPair.load(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    return mix_shares(table(spark, sf_dir, "documents"))


def near_vector_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of near-equal embeddings of each embedding, and the group they form."""
    return near_vectors(table(spark, sf_dir, "embeddings"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of each page, without markup and everything around it."""
    return extract_pages(table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def chat_transcripts(turns: DataFrame) -> DataFrame:
    """Sizes and digests of conversations formatted for training; ``turns`` as in the conversations table."""
    return chat_digests(turns)


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicates of each document."""
    return near_duplicates(table(spark, sf_dir, "documents"))


def piece_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of each document."""
    model = piece_model()
    tokens = decode_documents(encode_documents(table(spark, sf_dir, "documents"), model), model)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents in shards whose row counts differ by one at most, equal texts together."""
    return shard_documents(table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and the verdict of voting quality rules for each document."""
    return judge_quality(table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages to keep, judged by their address."""
    return judge_urls(table(spark, sf_dir, "pages"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document, learned from labels outside the held-out quarter."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def target_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tenth of the documents that a weighted draw finds most like the benchmark texts."""
    return draw_like_target(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth embedding."""
    return nearest_vectors(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def token_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in each document, with a digest of the groups."""
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    return align_documents(table(spark, sf_dir, "documents"), tokenizer_pair(), digest).withColumnRenamed(
        "groups", "groups_sha256"
    )
