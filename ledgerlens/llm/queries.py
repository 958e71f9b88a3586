"""Named jobs over the training tables: each reads its tables from a folder, applies one
operator with production parameters and returns a compact, comparable result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import find_benchmark_items
from ledgerlens.llm.embedding_dedup import near_duplicate_vectors
from ledgerlens.llm.filter_audit import audit_filters
from ledgerlens.llm.language_id import identify_languages, train_language_model
from ledgerlens.llm.license_scan import scan_licenses
from ledgerlens.llm.piece_tokens import encode_texts
from ledgerlens.llm.sharding import shard_by_size
from ledgerlens.llm.simhash_dedup import near_duplicate_groups
from ledgerlens.llm.source_divergence import audit_sources
from ledgerlens.llm.substring_dedup import remove_earlier_passages
from ledgerlens.llm.suffix_dedup import remove_repeated_strings
from ledgerlens.llm.url_templates import judge_urls
from ledgerlens.llm.word_tokens import encode_words

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def _sha256(column: str):
    return F.sha2(F.col(column).cast("binary"), 256)


def piece_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def word_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def earlier_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occurred before."""
    out = remove_earlier_passages(_table(spark, data_dir, "documents", "doc_id", "text"))
    return out.select("doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents, with its differences from the known wording."""
    found = scan_licenses(_table(spark, data_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", F.explode("licenses").alias("notice")).select("doc_id", "notice.*")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere."""
    out = remove_repeated_strings(_table(spark, data_dir, "documents", "doc_id", "text"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", _sha256("kept").alias("kept_sha256"))


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids and the text decoded from them, as digests."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    return encode_texts(docs, piece_model(), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge_urls(_table(spark, data_dir, "pages", "page_id", "url"), URL_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, by a model that hasn't seen a fifth of the labels."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies that it belongs to."""
    out = near_duplicate_groups(_table(spark, data_dir, "documents", "doc_id", "text"))
    return out.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least 0.8 of a benchmark item, with each such item."""
    out = find_benchmark_items(_table(spark, data_dir, "documents", "doc_id", "text"), _table(spark, data_dir, "benchmark", "item_id", "text"))
    return out.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.share")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near equal size."""
    out = shard_by_size(_table(spark, data_dir, "documents", "doc_id", "text"), n_shards=8)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's number of near copies and the group that it belongs to."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings", "vec_id", "embedding"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters removes, by language and for all orders of the filters."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text", "lang")
    return audit_filters(docs, _table(spark, data_dir, "labels", "doc_id", "quality", "toxic"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each one apart."""
    return audit_sources(_table(spark, data_dir, "documents", "doc_id", "text", "lang", "source"))


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids by the lower-case word tokenizer and the text decoded from them, as digests."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    return encode_words(docs, word_tokenizer(), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )
