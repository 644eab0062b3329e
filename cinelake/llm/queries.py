"""The corpus operators over the tables of a data folder.

Each function takes a session and the folder that holds ``documents.parquet``,
the other tables that the function names, and covers them whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import (
    alignment,
    embedding_dedup,
    lm_scoring,
    mixing,
    packing,
    ranked_search,
    secrets,
    simhash_dedup,
    substring_dedup,
    token_files,
    toxicity,
    url_rules,
)
from cinelake.llm.tables import saved
from cinelake.session import new_location


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names, by default the byte-level one."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A third of all documents, whose labels nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Model:
    return toxicity.fit(read(spark, data_dir, "documents"), read(spark, data_dir, "labels").where(~held_out()))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of one epoch in which small sources gain on large ones: shares follow the root of a source's size."""
    return mixing.mix_sources(read(spark, data_dir, "documents"), exponent=0.5, epochs=1.0)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by SimHash fingerprints of four-word shingles that differ in four bits at most."""
    found = simhash_dedup.near_duplicates(read(spark, data_dir, "documents"), shingle=4, radius=4)
    return found.select("doc_id", "fingerprint", "component_id")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, with a fixed verdict (predicted) and that of its language's threshold (toxic)."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    scored = toxicity.classify(docs, toxicity_model(spark, data_dir), drop=("text", "lang"))
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted, "threshold", "toxic")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words or more that occur earlier."""
    kept = substring_dedup.drop_repeated_passages(read(spark, data_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of one label linked at a cosine of 0.93 or more."""
    return embedding_dedup.near_duplicate_vectors(read(spark, data_dir, "embeddings"), least=0.93)


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document."""
    return secrets.find_secrets(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids in sequences of 1024."""
    return packing.pack(read(spark, data_dir, "documents"), tokenizer_file(), capacity=1024)


def token_files_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return what these say of each document."""
    path = new_location(spark, "token-files")
    token_files.write_token_files(read(spark, data_dir, "documents"), tokenizer_file(), path)
    return token_files.read_token_files(spark, path)


def documents_like_good_ones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's cross-entropy difference between documents labelled as good and all others."""
    good = read(spark, data_dir, "labels").where("quality = 1")
    return lm_scoring.cross_entropy_difference(read(spark, data_dir, "documents"), good)


#: Sections of sites by language that are wanted or not, and a top-level domain that is wanted but for these.
URL_RULES = """SELECT * FROM VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
    AS rules(host, path, verdict)"""


def documents_for_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item's words best, to find passages that leaked into the corpus."""
    path = new_location(spark, "search-index")
    ranked_search.write_index(read(spark, data_dir, "documents"), path)
    # Rows that share an item_id, or lack one, are items of their own.
    items = saved(read(spark, data_dir, "benchmark").select(F.monotonically_increasing_id().alias("query"), "item_id", "text"), "items")
    hits = ranked_search.search(spark, path, items.select("query", "text"), k=20)
    return hits.join(items.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed by the rules for sites and their sections."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, spark.sql(URL_RULES)).drop("url")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in each document."""
    return alignment.align_tokens(read(spark, data_dir, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
