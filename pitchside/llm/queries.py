"""Jobs over a folder of Parquet tables, each taking a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from pitchside.llm.contamination import find_passages
from pitchside.llm.licenses import find_licenses
from pitchside.llm.near_duplicates import find_groups
from pitchside.llm.packing import pack_documents
from pitchside.llm.pivot_search import nearest_rows
from pitchside.llm.privacy import KINDS, find_personal_data, span_text
from pitchside.llm.quality import judge_documents
from pitchside.llm.records import record_digests, write_records
from pitchside.llm.sharding import assign_shards
from pitchside.llm.toxicity import score_toxicity
from pitchside.llm.url_rules import ALLOW, BLOCK, judge_urls
from pitchside.session import scratch_path

SHARDS = [f"shard-{i:03d}" for i in range(256)]

URL_RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among 256, for training jobs that read one each."""
    return assign_shards(_table(spark, folder, "documents"), "doc_id", SHARDS)


def token_records(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token records and read them back: where each one's ids
    start in the whole corpus, how many they are and their checksum."""
    records = scratch_path(spark, "records")
    write_records(_table(spark, folder, "documents"), records, tokenizer or tokenizer_path(), end_id=2)
    return record_digests(spark, records)


def packed_pieces(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Place all documents in sequences of 2048 tokens: one row per piece."""
    _, placed = pack_documents(_table(spark, folder, "documents"), tokenizer or tokenizer_path())
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return find_groups(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    judged = judge_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and place."""
    return find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in documents, with their places."""
    return find_licenses(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how much of each kind, and all spans."""
    found = find_personal_data(_table(spark, folder, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = span_text(F.filter("spans", lambda x: x["kind"].isin(KINDS)))
    return found.select("doc_id", *map(of_kind, KINDS), F.sha2(base, 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document.  A fifth of them, by a hash of doc_id,
    teach nothing, so that the scores can be tested on them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    scored = score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels").filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's URL."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner products for every fiftieth vector."""
    return nearest_rows(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
