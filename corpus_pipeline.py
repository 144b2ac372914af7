"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``: it takes all documents that the stage
before it kept and returns what it keeps, with the columns of ``documents``; the last one
returns the packed pieces. ``sf_dir`` is the folder of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dockflow.llm.decontamination import mark_benchmark
from dockflow.llm.encoder import tokenizer_json
from dockflow.llm.line_dedup import remove_repeated_lines
from dockflow.llm.packing import pack_documents
from dockflow.llm.quality import judge_quality
from dockflow.llm.simhash import near_duplicates
from dockflow.llm.stages import kept


def _with_text(docs: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    """The documents with another text; those without a word left go. Rows that share an id
    are one document and get one text."""
    new = texts.select("doc_id", F.col(column).alias("text")).dropDuplicates(["doc_id"]).alias("new")
    joined = docs.alias("old").join(new, F.col("old.doc_id") == F.col("new.doc_id")).where(F.col("new.text").rlike("[^ \\t-\\r]"))
    changed = {"text": F.col("new.text"), "n_chars": F.length("new.text").cast("long")}
    return joined.select(*(changed.get(c, F.col(f"old.`{c}`")).alias(c) for c in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return docs.join(judge_quality(docs).where("kept").select("doc_id").distinct(), "doc_id", "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one occurrence of lines that many documents share, in the same words or nearly."""
    return _with_text(docs, remove_repeated_lines(docs), "kept_text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return docs.join(near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return _with_text(docs, mark_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")), "clean_text")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 1024 token ids."""
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written and reread."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name.lower().replace(" ", "_"))
    return docs
