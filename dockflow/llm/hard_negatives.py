"""Hard negatives for contrastive training: rows of another label that an anchor's vector
resembles almost as much as it resembles a row of its own label.

Vectors become whole numbers, so scores are exact. Several candidates share one number:
their components, made non-negative, stand in separate fields of its bits, and one product
with the anchor's component serves them all (Kronecker substitution). Fields are wide
enough that no sum spills into the next one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from dockflow.llm.stages import kept

#: Factor before components are rounded down.
SCALE = 256
#: Rows compared in one task, at most and (where there are enough) at least.
MOST_ROWS, LEAST_ROWS = 250_000, 4096
#: Scores held at a time.
SCORES = 1 << 22
#: Bits of a double that hold a whole number exactly.
EXACT_BITS = 53
#: Components beyond this are multiplied as Python's integers, apart from all others.
LARGE = 1 << 20


def packed_products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors: a row for each of ``rows``, a column for
    each of ``anchors``. Values beyond 64 bits become the nearest 64-bit number."""
    size = rows.shape[1]
    if not (len(rows) and len(anchors) and size):
        return np.zeros((len(rows), len(anchors)), np.int64)
    low_row, low_anchor = -int(rows.min()), -int(anchors.min())
    bits = max(1, (size * (int(rows.max()) + low_row) * (int(anchors.max()) + low_anchor)).bit_length())
    fields = max(1, EXACT_BITS // bits)
    if bits > EXACT_BITS:
        whole = np.frompyfunc(int, 1, 1)
        rows, anchors = whole(rows), whole(anchors)
    height = -(-len(rows) // fields)
    wide = np.zeros((height, size), rows.dtype)
    for k in range(fields):
        part = rows[k * height : (k + 1) * height] + low_row
        wide[: len(part)] += part * (1 << bits * k)
    products = wide @ (anchors + low_anchor).T
    if bits <= EXACT_BITS:
        products = products.astype(np.int64)
    fields_of = [products >> bits * k & (1 << bits) - 1 for k in range(fields)]
    biased = np.concatenate(fields_of)[: len(rows)]
    exact = biased - low_row * anchors.sum(axis=1) - low_anchor * rows.sum(axis=1)[:, None] - size * low_row * low_anchor
    return np.clip(exact, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def inner_products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """``packed_products``, with the few vectors of very large components apart."""
    big = [np.abs(x).max(axis=1, initial=0) > LARGE for x in (rows, anchors)]
    if not (big[0].any() or big[1].any()):
        return packed_products(rows, anchors)
    out = np.empty((len(rows), len(anchors)), np.int64)
    for i in (np.flatnonzero(big[0]), np.flatnonzero(~big[0])):
        for j in (np.flatnonzero(big[1]), np.flatnonzero(~big[1])):
            out[np.ix_(i, j)] = packed_products(rows[i], anchors[j])
    return out


def whole_numbers(column: pa.Array, scale: int) -> np.ndarray:
    """Vectors times ``scale``, rounded down; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = np.floor(column.flatten().to_numpy().astype(np.float64) * scale)
    out = np.zeros((len(column), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def best(scores: np.ndarray, ids: np.ndarray, chosen: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` of the ``chosen`` places with the highest scores, smaller ids first among
    equal ones."""
    if len(chosen) > most:
        own = scores[chosen]
        chosen = chosen[own >= np.partition(own, len(own) - most)[len(own) - most]]
    return chosen[np.lexsort((ids[chosen], -scores[chosen]))[:most]]


def _search(vectors: DataFrame, anchors: DataFrame, blocks: int, most: int, least_percent: int, scale: int) -> DataFrame:
    """For each anchor the best rows: of its own label where ``levels`` is NULL, else, for each
    level, of other labels with scores from ``least_percent`` of a hundred of it to it.

    Every block of rows meets all anchors, which pass by in batches: a task holds one block
    and one batch, however many anchors there are."""

    def matches(ids: np.ndarray, places: dict, rows: np.ndarray, batch: pa.RecordBatch) -> Iterator[tuple]:
        rows, points = same_width(rows, whole_numbers(batch.column("vector"), scale))
        step = max(1, SCORES // len(rows))
        owners, labels, levels = (batch.column(c).to_pylist() for c in ("id", "label", "levels"))
        for at in range(0, len(points), step):
            scores = np.ascontiguousarray(inner_products(rows, points[at : at + step]).T)
            for own, anchor, label, goals in zip(scores, owners[at:], labels[at:], levels[at:]):
                start, end = places.get(label, (0, 0))
                if goals is None:
                    alike = np.arange(start, end)
                    found = [(None, best(own, ids, alike[ids[alike] != anchor], most))]
                else:
                    other = np.concatenate([np.arange(start), np.arange(end, len(own))])
                    of_other = own[other]
                    found = [(goal, best(own, ids, other[(of_other >= -(-least_percent * goal // 100)) & (of_other <= goal)], most)) for goal in goals]
                for goal, places_found in found:
                    yield from ((anchor, goal, int(ids[k]), int(own[k])) for k in places_found)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, ready = None, [], None
        kinds = pa.schema([("anchor_id", pa.int64()), ("level", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])
        for batch in batches:
            tags = np.stack([batch.column("block").to_numpy(), batch.column("anchor").to_numpy(zero_copy_only=False)])
            edges = np.flatnonzero((np.diff(tags, axis=1) != 0).any(axis=0)) + 1
            for a, b in zip([0, *edges], [*edges, batch.num_rows]):
                part = batch.slice(a, b - a)
                if not part.num_rows:
                    continue
                if tags[0, a] != block:
                    block, held, ready = tags[0, a], [], None
                if not tags[1, a]:
                    held.append(part.select(["id", "label", "vector"]))
                elif held:
                    if ready is None:
                        rows = pa.Table.from_batches(held).combine_chunks()
                        labels = rows["label"].to_pylist()
                        starts = [k for k in range(len(labels)) if not k or labels[k] != labels[k - 1]]
                        places = {labels[k]: (k, end) for k, end in zip(starts, [*starts[1:], len(labels)])}
                        ready = rows["id"].to_numpy(), places, whole_numbers(rows["vector"].chunk(0), scale)
                    if out := list(matches(*ready, part)):
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds.types)], schema=kinds)

    own = vectors.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("anchor"), "id", "label", "vector", F.lit(None).cast("array<long>").alias("levels"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("anchor"), "id", "label", "vector", "levels")
    met = own.unionByName(asked).repartition(blocks, "block").sortWithinPartitions("block", "anchor", "label", "id")
    return met.mapInArrow(search, "anchor_id long, level long, id long, score long")


def _ranked(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The ``most`` best of all blocks, numbered by ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = SCALE,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Anchors are the rows for which the condition ``anchors`` holds. The positives of one are
    its ``positives`` best-scoring other rows of the same label. For each of them come the
    ``negatives`` best rows of other labels that score at most as much as the positive and at
    least ``least_percent`` of a hundred of it. Scores are inner products of the components times ``scale``, rounded
    down; of equal ones the smaller id comes first.

    Rows without an id, a label or a vector, or with a NULL or non-finite component, take no
    part. Rows that share an id count as one, the smallest. Vectors of different lengths are
    compared as if the shorter one ended in zeros. An anchor without positives, or a positive
    without such negatives, gives no rows."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    own = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector"), anchors.alias("anchor")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    rows = kept(own.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"), "vectors")
    count = rows.count()
    share = max(LEAST_ROWS, count // max(1, vectors.sparkSession.sparkContext.defaultParallelism))
    blocks = max(1, -(-count // min(MOST_ROWS, share)))

    asked = rows.where("anchor")
    found = _search(rows, asked.withColumn("levels", F.lit(None).cast("array<long>")), blocks, positives, least_percent, scale)
    pairs = kept(_ranked(found, ["anchor_id"], positives).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    levels = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("levels"))
    found = _search(rows, asked.join(levels, "id"), blocks, negatives, least_percent, scale)
    near = _ranked(found, ["anchor_id", "level"], negatives).withColumnRenamed("level", "positive_score")
    return pairs.join(near, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
