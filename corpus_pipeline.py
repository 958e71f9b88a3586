"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before kept, is written as Parquet, and can be run
again from there. All but the last return documents with their original columns:

1. ``languages`` drops texts without a letter and fills in missing language labels.
2. ``near_copies`` keeps one document, the one with the smallest id, of each group of near copies.
3. ``repeated_strings`` cuts out passages that occurred before, from about forty words on.
4. ``benchmark_leaks`` drops documents that hold benchmark items.
5. ``tokens`` encodes the texts and decodes them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import find_benchmark_items
from ledgerlens.llm.language_id import UNKNOWN, identify_languages, train_language_model
from ledgerlens.llm.piece_tokens import encode_texts
from ledgerlens.llm.queries import piece_model
from ledgerlens.llm.rows import identified
from ledgerlens.llm.simhash_dedup import near_duplicate_groups
from ledgerlens.llm.suffix_dedup import remove_repeated_strings
from ledgerlens.sources.storage import materialize

#: The shortest passage that is cut out when it returns. Fifty words are over 250 bytes in most languages.
REPEATED_BYTES = 240


def languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their language; null texts and texts without a letter go. Others get the likeliest learned language."""
    judged = identify_languages(docs, train_language_model(docs)).where(F.col("lang_pred") != UNKNOWN)
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked by two bits or fewer."""
    rows = identified(docs, "doc_id", "text")
    groups = near_duplicate_groups(rows.select("row_id", "row.text"), id_col="row_id", shingle_words=3, max_distance=2)
    kept = groups.where("row_id = component_id").select("row_id")
    return rows.join(kept, "row_id", "left_semi").select("row.*")


def repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without strings of ``REPEATED_BYTES`` bytes that also start earlier; the first copy stays."""
    cut = remove_repeated_strings(docs, least_bytes=REPEATED_BYTES, seed_bytes=REPEATED_BYTES // 2, keep_first=True, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, lang, source, n_tokens, ids, decoded``: the documents as token ids, and back."""
    encoded = encode_texts(docs, piece_model(), round_trip=True)
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("languages", languages),
    ("near_copies", near_copies),
    ("repeated_strings", repeated_strings),
    ("benchmark_leaks", benchmark_leaks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
