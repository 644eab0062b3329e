"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

The stages drop toxic documents, keep one of each group of near duplicates,
blank out secrets, mix the sources, and pack token ids into sequences. Each
stage's result is written before the next one reads it.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from cinelake.llm import mixing, packing, queries, secrets, simhash_dedup, toxicity
from cinelake.llm.tables import saved
from cinelake.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose score is below their language's threshold."""
    kept = toxicity.classify(docs, queries.toxicity_model(spark, sf_dir), keep_toxic=False)
    return kept.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group."""
    return simhash_dedup.drop_near_duplicates(docs, shingle=4, radius=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without their secrets."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated towards the sources' shares, and shuffled."""
    return mixing.mix_sources(docs, exponent=0.5, epochs=1.0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs, queries.tokenizer_file(), capacity=1024)


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("redact_secrets", redact_secrets),
    ("mix_sources", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
