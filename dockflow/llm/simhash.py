"""Near-duplicate documents by 64-bit SimHash fingerprints of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from dockflow.llm.bk_trees import Forest, joined
from dockflow.llm.components import connected_groups
from dockflow.llm.stages import kept

SHINGLE, DISTANCE, SEED = 4, 4, 42
#: Fingerprints searched together in one task.
TOGETHER = 1 << 20


def fingerprint(text: bytes | None, size: int = SHINGLE) -> int:
    """Bits set in over half of the XXH64 hashes of the text's shingles: ``size`` words, A-Z
    in lower case, joined by a space; of all words if there are fewer; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined_words = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[size - 1 :] if len(words) > size else ends[-1:]
    starts = np.concatenate([[0], ends + 1])[: len(last)]
    hashes = np.array([xxh64_intdigest(joined_words[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every whole text; the fingerprint as a signed long."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), size) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(sign, "doc_id long, fingerprint long")


def by_shared_block(prints: DataFrame, distance: int, column: str = "fingerprint") -> DataFrame:
    """Every row once for each of ``distance + 1`` blocks of its fingerprint's bits, with the
    block and its value as ``block``. Two fingerprints within ``distance`` bits share one."""
    edges = [64 * k // (distance + 1) for k in range(distance + 2)]
    blocks = [
        F.shiftrightunsigned(F.col(column), a).bitwiseAND((1 << b - a) - 1) * (distance + 1) + k
        for k, (a, b) in enumerate(zip(edges, edges[1:]))
    ]
    return prints.withColumn("block", F.explode(F.array(*blocks)))


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``distance`` bits.

    The fingerprints that share a block are a shard with a BK-tree of its own. A shard sends
    a spanning set of its links, at most one for each fingerprint, never all its pairs."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            points = rows[1].view(np.uint64)
            label = np.arange(len(points))
            for a, b in Forest(points, rows[0]).pairs(distance):
                label = joined(label, a, b)
            tied = np.flatnonzero(label != np.arange(len(points)))
            return pa.RecordBatch.from_arrays([pa.array(rows[1][tied]), pa.array(rows[1][label[tied]])], ["a", "b"])

        size = 0
        for batch in batches:
            held.append(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
            size += batch.num_rows
            if size >= TOGETHER and batch.num_rows:
                rows = np.concatenate(held, axis=1)
                whole = int(np.searchsorted(rows[0], rows[0][-1]))  # the last shard may go on
                if whole:
                    yield links(rows[:, :whole])
                held, size = [rows[:, whole:]], rows.shape[1] - whole
        if size:
            yield links(np.concatenate(held, axis=1))

    shards = by_shared_block(prints.select("fingerprint").distinct(), distance).select("block", "fingerprint")
    return shards.repartition("block").sortWithinPartitions("block").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = SHINGLE, distance: int = DISTANCE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``: the smallest
    document id reachable over fingerprints that differ in at most ``distance`` bits.

    Texts without words share fingerprint 0 and are linked like any others. Copies meet as
    one fingerprint before any search, whatever their number. Repeated rows give repeated
    rows; an empty table gives none."""
    prints = kept(fingerprints(docs, size, id_col, text_col), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_groups(near_links(prints, distance))
    member = groups.join(first, groups.node == first.fingerprint).select("fingerprint", "root", "first")
    lowest = member.groupBy("root").agg(F.min("first").alias("lowest"))
    linked = member.join(lowest, "root").select("fingerprint", "lowest")
    classes = first.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("lowest", "first").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
