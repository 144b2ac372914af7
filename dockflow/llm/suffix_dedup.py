"""Removing long byte strings that occur more than once in a corpus.

Every string of ``SIZE`` bytes has an anchor: the place of the smallest hash among its short
substrings, which depends on nothing but the string. Neighbouring strings share anchors, so a
text falls into spans, each holding the strings of one anchor. Equal strings lie in spans
with equal anchors. Spans that recur whole are counted. Those that share an anchor and half a
string's text on one side of it, but differ elsewhere, go to shards of bounded size: each
sorts the suffixes of its spans and finds the strings that follow one another in that order. An anchor with more spans than a shard
holds has several shards; these exchange sorted hashes of their distinct strings, and a
binary search finds those that more than one of them holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from dockflow.llm.hashing import BASE, BYTE_VALUES, INVERSE, PIECE, mix, pieces, powers, span_hashes, text_data
from dockflow.llm.stages import kept

SIZE = 400
#: Bytes of the substrings that compete to be anchors.
ANCHOR = 32
#: Low bits that tell places apart among equal hashes; no value in Spark has more bytes.
PLACE_BITS = 31
#: Contested spans in one suffix array, on average; an anchor with more is split.
SHARD_SPANS = 2048
#: Places whose common prefixes are measured at a time.
LANES = 1 << 15


def anchors(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``size`` bytes, the place of its anchor; and the hash at each place."""
    count = len(data) - ANCHOR + 1
    bits = max(PIECE.bit_length(), len(data).bit_length())
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers(BASE, bits)[: len(data)])])
    hashes = mix((total[ANCHOR:] - total[:-ANCHOR]) * powers(INVERSE, bits)[:count])
    value = hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(count, dtype=np.uint64)
    # Smallest value of each window: of the rest of its block, and of the next block's start.
    width = size - ANCHOR + 1
    blocks = np.concatenate([value, np.full(-count % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    before = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    least = np.minimum(after[: count - width + 1], before[width - 1 : count])
    return (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64), hashes


def _spans(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchor, hash, document, first byte and number of strings of every span, and hashes
        of the text up to and from its anchor. A string reaches over half of what the anchor
        leaves of it on one side at least; the side is NULL if none of the span's does there."""
        half = -(-(size - ANCHOR) // 2)
        for batch in (p for b in batches for p in pieces(b, 1)):
            data, at = text_data(batch.column(1))
            if len(data) < size:
                continue
            place, hashes = anchors(data, size)
            text = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(place)]
            start = np.flatnonzero(np.arange(len(place)) + size <= at[text + 1])
            if not len(start):
                continue
            new = np.concatenate([[True], (np.diff(place[start]) != 0) | (np.diff(start) != 1)])
            first = start[new]
            count = np.diff(np.concatenate([np.flatnonzero(new), [len(start)]]))
            last, anchor = first + count - 1 + size, place[first]
            before, after = anchor - half >= first, anchor + ANCHOR + half <= last
            start = np.concatenate([first, np.where(before, anchor - half, anchor), anchor])
            end = np.concatenate([last, anchor + ANCHOR, np.where(after, anchor + ANCHOR + half, anchor)])
            span, left, right = span_hashes(BYTE_VALUES[data], start, end).view(np.int64).reshape(3, -1)
            columns = [pa.array(hashes[anchor].view(np.int64)), pa.array(span), batch.column(0).take(pa.array(text[first]))]
            columns += [pa.array((first - at[text[first]]).astype(np.int32)), pa.array(count.astype(np.int32))]
            columns += [pa.array(left, mask=~before), pa.array(right, mask=~after)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "span", "doc_id", "at", "strings", "left", "right"])

    return cut


def suffix_order(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places, ordered by the text from there to its end; equal ones by place. ``ends``
    is, for each place, where its text ends.

    Larsson and Sadakane's refinement: places are ranked by their first bytes, and only
    groups of equal rank are ranked again, by the ranks of the places that follow at that
    distance, as many as fit into 64 bits."""
    size = len(data)
    live = np.arange(size)
    rank = np.zeros(size, np.uint64)
    longest = int((ends - live).max(initial=0))
    # Seven bytes, zeros after the end, and how many of them there are.
    left = np.minimum(ends - live, 7).astype(np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key = np.ndarray(size, ">u8", padded, strides=(1,)).astype(np.uint64)
    spare = np.uint64(64) - np.uint64(8) * left
    key = key >> spare << spare | left
    depth = 7
    bits = size.bit_length()
    several_ranks = 64 // bits if bits else 1
    while len(live):
        order = np.argsort(key)
        live, key = live[order], key[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        starts = np.flatnonzero(new)
        sizes = np.diff(starts, append=len(live))
        # A group's ranks stay within those of the group it was part of.
        old = rank[live[starts]]
        outer = np.concatenate([[True], old[1:] != old[:-1]])
        old += (starts - np.repeat(starts[outer], np.diff(np.flatnonzero(outer), append=len(starts)))).astype(np.uint64)
        rank[live] = np.repeat(old, sizes)
        live = live[np.repeat(sizes > 1, sizes)]
        if depth >= longest:
            break
        key = rank[live]
        for k in range(1, several_ranks):
            after = live + k * depth
            key = key << np.uint64(bits) | np.where(after < ends[live], rank[np.minimum(after, size - 1)] + np.uint64(1), np.uint64(0))
        depth *= several_ranks
    # Texts that are equal to their ends.
    live = live[np.lexsort((live, rank[live]))]
    same = rank[live]
    rank[live] += (np.arange(len(live)) - np.searchsorted(same, same)).astype(np.uint64)
    out = np.empty(size, np.int64)
    out[rank.astype(np.int64)] = np.arange(size)
    return out


def common_prefixes(data: np.ndarray, ends: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix in ``order``, how many bytes it shares with the one before it.

    Kasai's observation: the next place in the text shares at most one byte less, so each
    comparison goes on where the last one ended. Many stretches of text advance side by side,
    eight bytes at a time."""
    size = len(order)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(size, "<u8", padded, strides=(1,))
    limits = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)
    out = np.zeros(size, np.int64)
    stretch = -(-size // LANES)
    lanes = np.arange(0, size, max(1, stretch))
    shared = np.zeros(len(lanes), np.int64)
    for k in range(stretch):
        at = lanes[lanes + k < size] + k
        other = before[at]
        most = np.where(other < 0, 0, np.minimum(ends[at] - at, ends[other] - other))
        shared = np.minimum(np.maximum(shared[: len(at)] - 1, 0), most)
        going = np.flatnonzero(shared < most)
        while len(going):
            differ = eight[at[going] + shared[going]] ^ eight[other[going] + shared[going]]
            equal = np.where(differ == 0, 8, np.searchsorted(limits, differ & (~differ + np.uint64(1)), "right"))
            shared[going] = np.minimum(shared[going] + equal, most[going])
            going = going[(equal == 8) & (shared[going] < most[going])]
        out[at] = shared
    return out[order]


def _runs(rows: pa.Table, at: np.ndarray, found: np.ndarray) -> list[pa.Array]:
    """Span, first string and number of strings of each run of the sorted places ``found``."""
    row = np.searchsorted(at, found, "right") - 1
    new = np.concatenate([[True], (np.diff(found) != 1) | (np.diff(row) != 0)])[: len(found)]
    count = np.diff(np.concatenate([np.flatnonzero(new), [len(found)]]))
    first, row = found[new] - at[row[new]], row[new]
    return [rows["span"].combine_chunks().take(pa.array(row)), pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32))]


def _compared(size: int, slices: int):
    def compare(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of strings that a shard holds twice; and of split anchors, the sorted hashes of
        its distinct strings, in slices."""
        rows = pa.Table.from_batches(list(parts))
        data, at = text_data(rows["text"].combine_chunks())
        ends = np.repeat(at[1:], np.diff(at))
        order = suffix_order(data, ends)
        again = common_prefixes(data, ends, order) >= size
        runs = _runs(rows, at, np.sort(order[again | np.concatenate([again[1:], [False]])]))
        split = np.repeat(np.asarray(rows["split"].combine_chunks().cast(pa.uint8())), np.diff(at)) > 0
        one = order[~again]
        one = one[split[one] & (one + size <= ends[one])]
        hashes = np.sort(span_hashes(BYTE_VALUES[data], one, one + size))
        cut = np.searchsorted(_slice(hashes, slices), np.arange(slices + 1))
        filled = np.flatnonzero(np.diff(cut))
        yield _batch(key[0].as_py(), runs)
        for k in filled.tolist():
            yield _batch(key[0].as_py(), None, k, hashes[cut[k] : cut[k + 1]].tobytes())

    return compare


def _slice(hashes: np.ndarray, slices: int) -> np.ndarray:
    """The slice of each hash; larger hashes are never in an earlier one."""
    return ((hashes >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)


COMPARED = "shard long, span long, from int, count int, slice int, strings binary"


def _batch(shard: int, runs: list[pa.Array] | None, part: int | None = None, strings: bytes | None = None) -> pa.RecordBatch:
    runs = runs or [pa.array([None], t) for t in (pa.int64(), pa.int32(), pa.int32())]
    count = len(runs[0])
    columns = [pa.array([shard] * count, pa.int64()), *runs, pa.array([part] * count, pa.int32()), pa.array([strings] * count, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["shard", "span", "from", "count", "slice", "strings"])


def _merged(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each shard's sorted hashes in a slice, those that another shard has too."""
    rows = pa.Table.from_batches(list(parts))
    own = [np.frombuffer(strings.as_py(), np.uint64) for strings in rows["strings"]]
    together = np.sort(np.concatenate(own))
    for shard, hashes in zip(rows["shard"].to_pylist(), own):
        several = np.searchsorted(together, hashes, "right") - np.searchsorted(together, hashes, "left") > 1
        if several.any():
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int64()), pa.array([hashes[several].tobytes()], pa.binary())], ["shard", "strings"])


def _found_elsewhere(size: int):
    def find(rows: pa.Table, others: pa.Table) -> pa.Table:
        """Runs of a shard's strings whose hashes other shards have too."""
        data, at = text_data(rows["text"].combine_chunks())
        wanted = np.sort(np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(s.as_py(), np.uint64) for s in others["strings"])]))
        place = np.flatnonzero(np.arange(len(data)) + size <= np.repeat(at[1:], np.diff(at)))
        hashes = span_hashes(BYTE_VALUES[data], place, place + size)
        hit = np.searchsorted(wanted, hashes, "right") > np.searchsorted(wanted, hashes, "left")
        return pa.Table.from_arrays(_runs(rows, at, place[hit]), ["span", "from", "count"])

    return find


def _span_texts(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, chosen in zip(batch.column(0), batch.column(1).to_pylist()):
                data = text.as_py()
                parts = [data[s["at"] : s["at"] + s["strings"] - 1 + size] for s in chosen]
                columns = [pa.array([s[c] for s in chosen], t) for c, t in (("shard", pa.int64()), ("split", pa.bool_()), ("span", pa.int64()))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(parts, pa.binary())], ["shard", "split", "span", "text"])

    return cut


def repeated_strings(docs: DataFrame, size: int = SIZE, shard_spans: int = SHARD_SPANS) -> DataFrame:
    """``(doc_id, at, count)``: places of ``docs(doc_id, text)`` from which ``count``
    consecutive strings of ``size`` bytes start that all occur elsewhere too. Places may be
    listed more than once."""
    columns = "anchor long, span long, doc_id long, at int, strings int, left long, right long"
    spans = kept(docs.mapInArrow(_spans(size), columns), "spans")
    one = F.min(F.struct("doc_id", "at", "strings", "left", "right")).alias("first")
    distinct = kept(spans.groupBy("anchor", "span").agg(F.count("*").alias("n"), one), "distinct_spans")
    sides = F.explode(F.array(F.struct(F.lit(0).alias("of"), F.col("first.left").alias("hash")), F.struct(F.lit(1).alias("of"), F.col("first.right").alias("hash"))))
    sides = distinct.select("anchor", "span", F.col("first.doc_id"), F.col("first.at"), F.col("first.strings"), sides.alias("side")).where("side.hash is not null")
    shared = sides.groupBy("side").agg(F.count("*").alias("spans")).where("spans > 1")
    alike = kept(sides.join(shared, "side", "left_semi").drop("side").dropDuplicates(["anchor", "span"]), "alike_spans")
    contested = alike.groupBy("anchor").agg(F.count("*").alias("spans"))
    contested = contested.withColumn("parts", F.ceil(F.col("spans") / shard_spans))
    shards = 1 + contested.agg(F.coalesce(F.sum("spans"), F.lit(0))).first()[0] // shard_spans
    shard = F.pmod(F.xxhash64("anchor", F.pmod("span", "parts")), F.lit(shards))
    asked = alike.join(contested, "anchor").select("doc_id", "at", "strings", "span", shard.alias("shard"), (F.col("parts") > 1).alias("split"))
    asked = asked.groupBy("doc_id").agg(F.collect_list(F.struct("shard", "split", "span", "at", "strings")).alias("chosen"))
    texts = docs.join(asked, "doc_id").select("text", "chosen").mapInArrow(_span_texts(size), "shard long, split boolean, span long, text binary")
    texts = kept(texts, "span_texts")

    compared = kept(texts.groupBy("shard").applyInArrow(_compared(size, shards), COMPARED), "shared_strings")
    others = compared.where("slice is not null").select("slice", "shard", "strings").groupBy("slice").applyInArrow(_merged, "shard long, strings binary")
    across = texts.where("split").groupBy("shard").cogroup(others.groupBy("shard")).applyInArrow(_found_elsewhere(size), "span long, from int, count int")
    within = compared.where("slice is null").select("span", "from", "count")
    whole = distinct.where("n > 1").select("span", F.lit(0).alias("from"), F.col("first.strings").alias("count"))
    return spans.select("doc_id", "at", "span").join(whole.unionByName(within).unionByName(across), "span").select("doc_id", (F.col("at") + F.col("from")).alias("at"), "count")


def remove_repeated_strings(
    docs: DataFrame, size: int = SIZE, id_col: str = "doc_id", text_col: str = "text", shard_spans: int = SHARD_SPANS
) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_bytes`` of every document.

    A byte goes if a string of ``size`` bytes that covers it also starts anywhere else, in
    the same document or another; all occurrences go, strings don't span documents, and they
    are judged on the texts as given. ``n_spans`` counts the runs of removed bytes. What is
    left may begin or end inside a character. NULL texts are empty. Document ids must be
    unique."""
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    found = repeated_strings(own, size, shard_spans).groupBy("doc_id").agg(F.collect_list(F.struct("at", "count")).alias("gone"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, gone in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                left, last, runs = [], 0, 0
                for at, end in sorted((g["at"], g["at"] + g["count"] - 1 + size) for g in gone or ()):
                    if at > last or not runs:
                        left.append(text[last:at])
                        runs += 1
                    last = max(last, end)
                kept_bytes = b"".join([*left, text[last:]])
                rows.append((doc, len(text), len(text) - len(kept_bytes), runs, kept_bytes))
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])

    return own.join(found, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary")
