"""The operators of this subpackage over whole tables: functions of ``(spark, root)`` that
read ``root/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dockflow.llm import decontamination, license_scan, line_dedup, main_text, packing, quality, resampling, simhash, substring_dedup, suffix_dedup, token_counts as counting, token_files as files
from dockflow.llm.encoder import tokenizer_json
from dockflow.llm.stages import run_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return counting.count_tokens(_table(spark, root, "documents"), tokenizer_json())


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's ids to binary files and describe what is read back."""
    folder = run_folder(spark, "token_files")
    files.write_token_files(_table(spark, root, "documents"), folder, tokenizer_json())
    return files.with_checksum(files.read_token_files(spark, folder))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document into sequences of at most 1024 ids beside similar documents."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_json()).drop("ids")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_main_text(_table(spark, root, "pages"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and which items."""
    found = decontamination.mark_benchmark(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    left = substring_dedup.remove_repeated_passages(_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.judge_quality(_table(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document when one occurrence of each line stays."""
    left = line_dedup.remove_repeated_lines(_table(spark, root, "documents"))
    return left.select("doc_id", "n_lines", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without long byte strings that occur more than once."""
    left = suffix_dedup.remove_repeated_strings(_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents so that their words resemble the benchmark's."""
    drawn = resampling.draw_like(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Names and notices of licenses in every document."""
    return license_scan.find_licenses(_table(spark, root, "documents"))
