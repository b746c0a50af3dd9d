"""From raw documents to training tokens, in five stages.

    python corpus_pipeline.py TABLES OUTPUT

reads ``documents.parquet`` and ``labels.parquet`` in the folder TABLES and
writes the tokens to OUTPUT.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm.near_duplicates import drop_near_duplicates
from reeltally.llm.piece_tokens import decode_documents, encode_documents
from reeltally.llm.quality_rules import drop_low_quality
from reeltally.llm.queries import piece_model, table
from reeltally.llm.source_mix import mix_sources
from reeltally.llm.stash import stash
from reeltally.llm.toxicity import drop_toxic, fit_toxicity, held_out


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier takes for toxic."""
    labels = table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    return drop_toxic(docs, fit_toxicity(docs, labels))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return drop_low_quality(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or cut the sources to their shares of the mix."""
    return mix_sources(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text they decode to: doc_id, ids, decoded."""
    model = piece_model()
    return decode_documents(encode_documents(docs, model), model)


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", good_quality),
    ("near-duplicates", one_of_each),
    ("source mix", mixed),
    ("piece tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of the documents table; each stage reads what the one before it wrote."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    from reeltally.session import build_session

    run(build_session("corpus"), sys.argv[1]).write.parquet(sys.argv[2])
