"""Removing word sequences that stand in earlier documents.

A first pass over the corpus counts windows of words in a count-min sketch: every task
sends the cells its windows fall into, and the merged cells tell which windows may occur
twice. The estimate is never too low, so a second pass that groups only those windows
exactly misses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from dockflow.llm.hashing import mix, pieces, run_hashes, smallest, split_words, text_data, window_starts, word_hashes
from dockflow.llm.stages import text_bytes

WINDOW = 13
#: Rows of the sketch, and the largest number of cells in a row. A corpus with more windows
#: than that has more of them grouped exactly; the result is the same.
ROWS, LARGEST_ROW = 2, 1 << 30
#: Cells merged by one task.
SLICE = 1 << 22
#: Windows of a task that are counted together, and candidates that are compared together.
COUNTED, COMPARED = 1 << 22, 1 << 20
#: Text for which one group of windows is made; its candidates are compared in one task.
GROUP_BYTES = 2 << 20
#: Text that one portion of candidates comes from, about, and portions merged at a time.
PORTION_BYTES, MERGED = 4 << 20, 1024
#: Words whose hashes compete to be a window's anchor, which decides its group.
ANCHOR_WORDS = 3


def _cells(hashes: np.ndarray, row: int, width: int) -> np.ndarray:
    return (mix(hashes + np.uint64(row)) & np.uint64(width - 1)).astype(np.int64)


def _packed(cells: np.ndarray) -> bytes:
    """Sorted cells as steps of one byte; 255 is a step on which no cell lies."""
    steps = np.diff(cells, prepend=0)
    long = steps // 255
    out = np.full(len(steps) + int(long.sum()), 255, np.uint8)
    out[np.arange(len(steps)) + np.cumsum(long)] = steps % 255
    return out.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps != 255]


def _windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Hash, anchor, document and first word of every window, in portions of bounded size.

    The anchor is the smallest hash of a few words inside the window; windows beside each
    other mostly share it, and equal windows always do."""
    few = min(ANCHOR_WORDS, size)
    for batch in (p for b in batches for p in pieces(b, 1)):
        words = split_words(*text_data(batch.column(1)))
        start = window_starts(words.first, size)
        if not len(start):
            continue
        hashes = word_hashes(words)
        anchors = smallest(run_hashes(hashes, few), size - few + 1)[start]
        text = np.searchsorted(words.first, start, "right") - 1
        yield run_hashes(hashes, size)[start], anchors, batch.column(0).to_numpy()[text], start - words.first[text]


def _gathered(portions: Iterator[tuple[np.ndarray, ...]], amount: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The same arrays in portions of about ``amount`` windows."""
    held: list[tuple[np.ndarray, ...]] = []
    size = 0
    for portion in portions:
        held.append(portion)
        size += len(portion[0])
        if size >= amount:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*held)))


def repeated_cells(docs: DataFrame, size: int, width: int) -> list[np.ndarray]:
    """For each row of the sketch, one bit per cell: whether two windows fall into it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (hashes,) in _gathered(((h,) for h, *_ in _windows(batches, size)), COUNTED):
            for row in range(ROWS):
                cells = np.sort(_cells(hashes, row, width))
                # A third window in a cell says no more than a second.
                cells = cells[np.concatenate([[True, True], cells[2:] != cells[:-2]])[: len(cells)]]
                cut = np.searchsorted(cells, np.arange(0, width + 1, SLICE))
                own = [k for k in range(len(cut) - 1) if cut[k] < cut[k + 1]] if width > SLICE else [0]
                parts = [cells[cut[k] : cut[k + 1]] - k * SLICE for k in own] if width > SLICE else [cells]
                yield pa.RecordBatch.from_arrays([pa.array([row] * len(own), pa.int32()), pa.array(own, pa.int32()), pa.array(map(_packed, parts), pa.binary())], ["row", "slice", "cells"])

    def merge(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(min(SLICE, width), bool), np.zeros(min(SLICE, width), bool)
        for data in (x for part in parts for x in part.column("cells")):
            cells = _unpacked(data.as_py())
            twice[cells[once[cells]]] = True
            twice[cells[1:][cells[1:] == cells[:-1]]] = True
            once[cells] = True
        yield pa.RecordBatch.from_arrays([pa.array([k.as_py()], pa.int32()) for k in key] + [pa.array([np.packbits(twice, bitorder="little").tobytes()], pa.binary())], ["row", "slice", "bits"])

    counted = docs.mapInArrow(count, "row int, slice int, cells binary")
    merged = counted.groupBy("row", "slice").applyInArrow(merge, "row int, slice int, bits binary")
    bits = [np.zeros(max(1, width // 8), np.uint8) for _ in range(ROWS)]
    # ROWS * LARGEST_ROW bits at most, whatever the size of the corpus.
    for row, part, data in merged.toLocalIterator():
        bits[row][part * SLICE // 8 : part * SLICE // 8 + len(data)] = np.frombuffer(data, np.uint8)
    return bits


PACKED = "group long, part long, hashes binary, docs binary, at binary"


def _later(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which of the windows, sorted by hash and document, a smaller document has too."""
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)]
    return doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1]


def _apart(number: int) -> int:
    """A group for repeats already told, which nothing else falls into."""
    return -1 - int(mix(np.array([number], np.uint64))[0] >> np.uint64(2))


def _packed_rows(group: np.ndarray, part: int, hashes: np.ndarray, doc: np.ndarray, at: np.ndarray, told: int) -> pa.RecordBatch:
    """A row for each group of the windows that are first here, and one for the repeats,
    without hashes, in the group ``told``. The windows are sorted by hash and document."""
    later = _later(hashes, doc)
    repeats = np.flatnonzero(later)
    repeats = repeats[np.lexsort((at[repeats], doc[repeats]))]
    first = np.flatnonzero(~later)
    first = first[np.lexsort((at[first], doc[first], group[first]))]
    cut = np.concatenate([np.flatnonzero(np.diff(group[first], prepend=-1)), [len(first)]])
    parts = [first[a:b] for a, b in zip(cut[:-1], cut[1:])]
    keys = group[first[cut[:-1]]].tolist()
    values = [hashes[own].tobytes() for own in parts]
    if len(repeats):
        parts, keys, values = [*parts, repeats], [*keys, told], [*values, b""]
    columns = [
        pa.array(keys, pa.int64()), pa.array([part] * len(keys), pa.int64()), pa.array(values, pa.binary()),
        pa.array([doc[own].tobytes() for own in parts], pa.binary()), pa.array([at[own].astype("<i4").tobytes() for own in parts], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["group", "part", "hashes", "docs", "at"])


def _group_windows(parts: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document and first word of a group's windows, sorted by hash and document;
    repeats already told have no hashes."""
    columns = zip(*((part.column("hashes"), part.column("docs"), part.column("at")) for part in parts))
    hashes, doc, at = (np.frombuffer(b"".join(x.as_py() for c in column for x in c), kind) for column, kind in zip(columns, ("<u8", "<i8", "<i4")))
    if len(hashes):
        order = np.lexsort((doc, hashes))
        hashes, doc, at = hashes[order], doc[order], at[order]
    return hashes, doc, at


def packed_candidates(docs: DataFrame, size: int, width: int, groups: int, bits: list[np.ndarray]) -> DataFrame:
    """The windows that may occur twice, packed by group. Of those looked at together, only
    the first document's go to their group; the other ones' are known to be repeats."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def estimated() -> Iterator[tuple[np.ndarray, ...]]:
            for portion in _windows(batches, size):
                for row, own in enumerate(shared.value):
                    cells = _cells(portion[0], row, width)
                    twice = own[cells >> 3] >> (cells & 7).astype(np.uint8) & 1 == 1
                    portion = tuple(x[twice] for x in portion)
                yield portion

        for k, portion in enumerate(_gathered(estimated(), COMPARED)):
            order = np.lexsort((portion[2], portion[0]))
            hashes, anchors, doc, at = (x[order] for x in portion)
            told = _apart(TaskContext.get().partitionId() << 32 | k)
            yield _packed_rows((anchors % np.uint64(groups)).astype(np.int64), -1 - told, hashes, doc, at, told)

    return docs.mapInArrow(candidates, PACKED)


def merged_candidates(found: DataFrame, lanes: int) -> DataFrame:
    """The same windows after comparing those of a group in ``lanes`` lots."""

    def merge(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, lane = (k.as_py() for k in key)
        if group < 0:
            yield from parts
            return
        hashes, doc, at = _group_windows(parts)
        yield _packed_rows(np.full(len(hashes), group), lane, hashes, doc, at, _apart(1 << 63 | group << 24 | lane))

    return found.groupBy("group", F.pmod("part", F.lit(lanes)).alias("lane")).applyInArrow(merge, PACKED)


def repeated_windows(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``(doc_id, at)``: first words of the windows of each document that a document with a
    smaller id has too, in lists of which a document may have several.

    ``docs`` is ``(doc_id, text)``. A passage in very many documents reaches its group once
    for each portion of the corpus, and where there are many portions, they are merged in
    lots first; all its other places go past the groups."""
    amount = text_bytes(docs)
    width = min(LARGEST_ROW, max(1 << 10, 1 << (amount // 4).bit_length()))
    found = packed_candidates(docs, size, width, 1 + amount // GROUP_BYTES, repeated_cells(docs, size, width))
    lanes = 1 + amount // PORTION_BYTES
    while lanes > MERGED:
        lanes = -(-lanes // MERGED)
        found = merged_candidates(found, lanes)

    def compare(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, doc, at = _group_windows(parts)
        if len(hashes):
            later = _later(hashes, doc)
            doc, at = doc[later], at[later]
        order = np.lexsort((at, doc))
        doc, at = doc[order], at[order]
        cut = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]])[: len(doc)])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([cut, [len(at)]]), pa.int32()), pa.array(at, pa.int32()))
        yield pa.RecordBatch.from_arrays([pa.array(doc[cut]), lists], ["doc_id", "at"])

    return found.groupBy("group").applyInArrow(compare, "doc_id long, at array<int>")


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every document.

    A word goes if a window of ``size`` consecutive words that covers it also starts in a
    document with a smaller id, judged on the texts as given; the words left are joined by a
    space. Words are parted by white space and compared as they are. NULL and empty texts
    have no words and an empty ``kept_text``; a text shorter than a window keeps all words;
    rows that repeat an id are judged as parts of one document's input."""
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    repeats = repeated_windows(own, size).groupBy("doc_id").agg(F.flatten(F.collect_list("at")).alias("at"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, texts = [], [], []
            for text, at in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or b"").split()
                total.append(len(words))
                removed.append(0)
                if at.is_valid:
                    cover = np.zeros(len(words) + 1, np.int64)
                    starts = at.values.to_numpy()
                    starts = starts[starts + size <= len(words)]
                    np.add.at(cover, starts, 1)
                    np.add.at(cover, starts + size, -1)
                    left = np.flatnonzero(np.cumsum(cover)[:-1] == 0)
                    removed[-1] = len(words) - len(left)
                    words = [words[k] for k in left.tolist()]
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    joined = own.select("doc_id", F.col("text").cast("binary").alias("text")).join(repeats, "doc_id", "left")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")
