"""Drawing documents that resemble a target text, by importance resampling.

Words and runs of words are hashed into buckets. Documents whose buckets are more common
in the target than in the corpus weigh more; random noise of the Gumbel distribution on
their log-weights makes the highest scores a weighted draw without replacement (Xie et al.,
"Data Selection for Language Models via Importance Resampling", 2023).

Texts are read in batches: all texts of a batch are joined by line breaks, which no word
contains, and one pass of a regular expression finds the words of all of them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from dockflow.llm.hashing import pieces
from dockflow.llm.stages import kept

#: Letters, digits and everything beyond ASCII, in UTF-8 with A-Z in lower case.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BUCKETS, PERCENT, MIN_WORDS, SEED = 10_000, 10, 20, 2024
#: The logarithms are kept as whole thousandths, so sums do not depend on their order.
SCALE = 1000


def hashed_runs(texts: list[bytes | None], sizes: range, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a batch of texts: words of each, and text and bucket of each run of words."""
    texts = [t or b"" for t in texts]
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    found = [(m.start(), m[0]) for m in WORD.finditer(b"\n".join(texts).lower())]
    words = [w for _, w in found]
    text = np.searchsorted(offsets, np.fromiter((at for at, _ in found), np.int64, len(found)), "right") - 1
    owners, hashed = [], []
    for size in sizes:
        n = max(0, len(words) - size + 1)
        runs = words if size == 1 else map(b" ".join, zip(*(words[k:] for k in range(size))))
        bucket = np.fromiter(map(zlib.crc32, runs), np.uint32, n) % np.uint32(buckets)
        inside = text[:n] == text[size - 1 :]  # a run does not go on in the next text
        owners.append(text[:n][inside])
        hashed.append(bucket[inside])
    return np.bincount(text, minlength=len(texts)), np.concatenate(owners), np.concatenate(hashed)


def packed_type(buckets: int) -> str:
    """Smallest flat unsigned type that holds every bucket."""
    return "<u2" if buckets <= 1 << 16 else "<u4"


def hashed_features(docs: DataFrame, sizes: range, buckets: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``n_words`` and the packed buckets of all runs of each whole text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in pieces(whole, 1)):
            n_words, text, bucket = hashed_runs(batch.column(1).to_pylist(), sizes, buckets)
            ordered = bucket[np.argsort(text, kind="stable")].astype(packed_type(buckets))
            parts = np.split(ordered, np.cumsum(np.bincount(text, minlength=batch.num_rows))[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words), pa.array([p.tobytes() for p in parts], pa.binary())], ["doc_id", "n_words", "features"]
            )

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(read, "doc_id long, n_words long, features binary")


def bucket_totals(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs: one row for each bucket and task reaches the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for data in batch.column(0):
                total += np.bincount(np.frombuffer(data.as_buffer(), packed_type(buckets)), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for bucket, n in features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-ratio of each bucket's smoothed share of the target to that of the corpus."""
    size = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + float(size)) / ((corpus + 1.0) * (target.sum() + float(size)))
    return np.floor(SCALE * np.log(ratio)).astype(np.int64)


def draw_like(
    docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS, percent: int = PERCENT, min_words: int = MIN_WORDS,
    seed: int = SEED, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every
    document.

    Features are all runs of 1 to ``longest`` words, repeats counted. Of the documents with
    at least ``min_words`` words, ``percent`` of a hundred are drawn, highest score first and
    smaller id first among equal ones; ``rank`` numbers them from 1 and is NULL for all others.
    The noise depends on ``seed`` and the document's id alone, so a draw can be repeated.

    NULL and empty texts have no features and weight 0. Rows that repeat an id are drawn
    each. An empty target gives every bucket its smoothed share; an empty corpus gives no
    rows. Only the counts of the buckets reach the driver."""
    sizes = range(1, longest + 1)
    features = kept(hashed_features(docs, sizes, buckets, id_col, text_col), "features")
    wanted = hashed_features(target.select(F.lit(0).alias("item"), F.col(target_text_col).alias("text")), sizes, buckets, "item", "text")
    gains = bucket_gains(bucket_totals(features, buckets), bucket_totals(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(data.as_buffer(), packed_type(buckets)) for data in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(x) for x in own], pa.int64()), pa.array([int(gains[x].sum()) for x in own], pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    weighed = features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-SCALE * F.log(-F.log((F.coalesce(chance, F.lit(0)) + 0.5) / float(1 << 32)))).cast("long")
    scored = kept(weighed.withColumn("score", F.col("weight") + noise).withColumn("eligible", F.col("n_words") >= min_words), "scores")

    # Ranks: rows in order over many partitions, each row's place in its partition, and the
    # number of rows in the partitions before.
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id")]
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = kept(placed.withColumn("part", F.shiftright("place", 33)), "ranks")
    before, drawn, starts = 0, 0, []
    for part, rows, eligible in sorted(placed.groupBy("part").agg(F.count("*"), F.count_if("eligible")).collect()):
        starts.append((part, before))
        before, drawn = before + rows, drawn + eligible
    start = F.broadcast(docs.sparkSession.createDataFrame(starts, "part long, start long"))
    rank = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(start, "part").select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(rank <= drawn * percent // 100, rank).alias("rank")
    )
