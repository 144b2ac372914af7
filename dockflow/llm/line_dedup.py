"""Keeping one occurrence of lines that recur in a corpus, exactly or with small changes.

Lines are compared as words: letters and digits, A-Z in lower case, without punctuation.
Equal lines meet first, as counts. Distinct lines of some words are cut into two to four parts, each
with a SimHash fingerprint. By the pigeonhole principle, a line with fewer changed words than
parts keeps one part as it was, so lines that share the fingerprint of a part are compared:
they are alike if few enough characters need editing. All lines connected by such links
count as one, and its first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from dockflow.llm.components import connected_groups
from dockflow.llm.hashing import ALPHANUMERIC, LOWER, mix, pieces, span_hashes, split_words, text_data, word_hashes
from dockflow.llm.stages import kept

#: Lines of fewer words are only compared as a whole.
MIN_WORDS = 5
#: Words for each part of a line, and the fewest and most parts.
PART_WORDS, FEWEST_PARTS, MOST_PARTS = 5, 2, 4
#: Smallest edit similarity of two copies of a line.
SIMILARITY = 0.8
#: Where more lines share a part, only those of about the same length are compared.
COMMON_PART = 1000
#: After so many texts were compared one by one, more than ``FEW`` others are compared in blocks of ``PAIRS`` pairs.
SINGLE_PASSES, FEW, PAIRS = 4, 32, 16384

LINE_BREAK = 10

#: The bits of each byte as eight one-byte counters.
COUNTERS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def line_prints(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A fingerprint for each line ``hashes[first:last]``, none of them empty: the bits set
    in over half of the hashes of its words, where only the 1st, 2nd, 4th, 8th, ...
    occurrence of a word counts."""
    sizes = last - first
    line = np.repeat(np.arange(len(first), dtype=np.uint64), sizes)
    place = np.arange(len(line)) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    words = np.sort(line << np.uint64(32) | hashes[place] >> np.uint64(32))
    new = np.concatenate([[True], words[1:] != words[:-1]])
    before = np.arange(len(words)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    words = words[before & before + 1 == 0]
    at = np.searchsorted(words, np.arange(len(first) + 1, dtype=np.uint64) << np.uint64(32))
    sizes = np.diff(at)
    # One-byte counters hold 255 words, so longer lines are counted in parts.
    starts = np.flatnonzero((np.arange(len(words)) - np.repeat(at[:-1], sizes)) % 255 == 0)
    octets = mix(words & np.uint64(0xFFFFFFFF)).view(np.uint8).reshape(-1, 8)
    parts = np.stack([np.add.reduceat(COUNTERS[octets[:, k]], starts) for k in range(8)], axis=1).view(np.uint8)
    counts = np.add.reduceat(parts, np.searchsorted(starts, at[:-1]), axis=0, dtype=np.int32)
    return np.packbits(2 * counts > sizes[:, None], axis=1, bitorder="little").view("<i8")[:, 0]


def line_parts(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each of ``MOST_PARTS`` parts, the lines ``hashes[first:last]`` that have it, and a key
    of its fingerprint and place. Parts are counted from the nearer end of the line, so most
    survive an added or missing word elsewhere."""
    sizes = last - first
    parts = np.clip(sizes // PART_WORDS, FEWEST_PARTS, MOST_PARTS)
    words = np.maximum(sizes // parts, (MIN_WORDS + 1) // 2)
    out = []
    for k in range(MOST_PARTS):
        own = np.flatnonzero((parts > k) & (sizes >= MIN_WORDS))
        n, size = parts[own], words[own]
        start = np.where(2 * k < n, first[own] + k * size, last[own] - (n - k) * size)
        prints = line_prints(hashes, start, start + size) if len(own) else np.empty(0, np.int64)
        place = ((size * (MOST_PARTS + 1) + n) * MOST_PARTS + k).astype(np.uint64)
        out.append((own, mix(prints.view(np.uint64) ^ mix(place)).view(np.int64)))
    return out


PART_COLUMNS = [f"part{k}" for k in range(MOST_PARTS)]


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash, place and parts of every line that has a word."""
    for batch in (p for b in batches for p in pieces(b, 1)):
        data, at = text_data(batch.column(1))
        breaks = np.flatnonzero(data == LINE_BREAK) + 1
        line_at = np.sort(np.concatenate([at, breaks]))  # an empty text is an empty line
        words = split_words(LOWER[data], line_at, ALPHANUMERIC)
        first, last = words.first[:-1], words.first[1:]
        some = np.flatnonzero(last > first)
        if not len(some):
            continue
        hashes = word_hashes(words)
        text = np.searchsorted(at, line_at[some], "right") - 1
        line = np.searchsorted(breaks, line_at[some], "right") - np.searchsorted(breaks, at[text], "right")
        columns = [pa.array(span_hashes(hashes, first[some], last[some]).view(np.int64)), batch.column(0).take(pa.array(text)), pa.array(line.astype(np.int32))]
        for own, keys in line_parts(hashes, first[some], last[some]):
            values, none = np.zeros(len(some), np.int64), np.ones(len(some), bool)
            values[own], none[own] = keys, False
            columns.append(pa.array(values, mask=none))
        yield pa.RecordBatch.from_arrays(columns, ["line", "doc_id", "at", *PART_COLUMNS])


def normal(line: bytes) -> str:
    """The words of a line as they are compared."""
    data = LOWER[np.frombuffer(line, np.uint8)]
    return np.where(ALPHANUMERIC[data], data, 32).astype(np.uint8).tobytes().decode()


def edit_distance(a: str, b: str) -> int:
    """Levenshtein distance by Myers's bit vectors, as Python integers of any length."""
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for k, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << k
    mask, last = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = mask, 0, len(a)
    for c in b:
        same = places.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        more, less = down | ~(across | up) & mask, up & across
        distance += bool(more & last) - bool(less & last)
        more, less = more << 1 | 1, less << 1
        up, down = (less | ~((same | down) | more)) & mask, more & (same | down)
    return distance


def _shared(a: str, b: str, part: Callable[[str, int], str], most: int) -> int:
    """The largest number of characters, up to ``most``, whose parts are equal."""
    least = 0
    while least < most:
        middle = (least + most + 1) // 2
        least, most = (middle, most) if part(a, middle) == part(b, middle) else (least, middle - 1)
    return least


def _edits_at_most(a: str, b: str, enough: int) -> int:
    """An upper bound of the edit distance: differing stretches count whole, and the texts
    are read on from where a few characters agree again. Tells most copies of very long
    lines at once."""
    cost = 0
    while a and b and cost <= enough:
        same = _shared(a, b, lambda s, n: s[:n], min(len(a), len(b)))
        a, b = a[same:], b[same:]
        for step in (4, 8, 16, 32, 64, 128):
            place = b.find(a[step : step + 16], 0, 4 * step + 32) if len(a) >= step + 16 else -1
            if place >= 0:
                cost += max(step, place)
                a, b = a[step:], b[place:]
                break
        else:
            break
    return cost + max(len(a), len(b))


def alike(a: str, b: str, least: float = SIMILARITY) -> bool:
    """Whether one line can be edited into the other with few enough changed characters."""
    allowed = int((1 - least) * max(len(a), len(b)) + 1e-9)
    if abs(len(a) - len(b)) > allowed:
        return False
    start = _shared(a, b, lambda s, n: s[:n], min(len(a), len(b)))
    a, b = a[start:], b[start:]
    end = _shared(a, b, lambda s, n: s[len(s) - n :], min(len(a), len(b)))
    a, b = a[: len(a) - end], b[: len(b) - end]
    return _edits_at_most(a, b, allowed) <= allowed or edit_distance(a, b) <= allowed


def least_edits(data: np.ndarray, at: np.ndarray, own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """A lower bound of the edit distance for each pair of texts, the texts being the codes
    ``data[at[k]:at[k + 1]]`` below 64; the distance itself where different characters have different codes.

    Myers's bit vectors as in :func:`edit_distance`, in words of 64 bits and for all pairs at once."""
    order = np.argsort(-np.diff(at)[other], kind="stable")  # texts that have ended are then the last ones
    own, other = own[order], other[order]
    sizes, length = np.diff(at)[own], np.diff(at)[other]
    patterns, pattern = np.unique(own, return_inverse=True)
    words = int(sizes.max() + 63) // 64
    places = np.zeros((words, len(patterns) * 64), np.uint64)
    for k, text in enumerate(patterns):
        place = np.arange(at[text + 1] - at[text])
        np.bitwise_or.at(places, (place // 64, k * 64 + data[at[text] : at[text + 1]]), np.uint64(1) << (place % 64).astype(np.uint64))
    one, top = np.uint64(1), np.uint64(63)
    ups, downs = np.full((words, len(own)), ~np.uint64(0)), np.zeros((words, len(own)), np.uint64)
    row, start = pattern * 64, at[other]
    for k, n in enumerate(np.searchsorted(-length, -np.arange(length.max())).tolist()):
        code = row[:n] + data.take(start[:n] + k)
        more_in, less_in = one, np.uint64(0)
        for w in range(words):
            up, down, same = ups[w, :n], downs[w, :n], places[w].take(code)
            below = same | down
            same |= less_in
            across = (((same & up) + up) ^ up) | same
            more, less = down | ~(across | up), up & across
            more_out, less_out = more >> top, less >> top
            more, less = more << one | more_in, less << one | less_in
            ups[w, :n], downs[w, :n] = less | ~(below | more), more & below
            more_in, less_in = more_out, less_out
    bits = np.clip(sizes - 64 * np.arange(words)[:, None], 0, 64)
    used = np.where(bits > 0, ~np.uint64(0) >> (64 - np.maximum(bits, 1)).astype(np.uint64), np.uint64(0))
    distance = np.empty(len(own), np.int64)
    distance[order] = length + np.bitwise_count(ups & used).sum(0, np.int64) - np.bitwise_count(downs & used).sum(0, np.int64)
    return distance


def alike_links(texts: list[str]) -> list[tuple[int, int]]:
    """Links that connect all texts that are alike, directly or through others.

    Texts are compared with all they are not connected to yet. The largest group needs no
    comparisons within itself, so many copies of one line cost one pass. Different lines that only have
    a phrase in common stay apart, so if many are left, they are compared by :func:`least_edits`."""
    label, lengths = np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts))
    waiting, links, passes = np.ones(len(texts), bool), [], 0
    by_length, data = np.argsort(lengths, kind="stable"), None

    def near(own: np.ndarray) -> np.ndarray:
        return np.minimum(lengths, lengths[own, None]) >= SIMILARITY * np.maximum(lengths, lengths[own, None]) - 1

    while True:
        largest = np.bincount(label).argmax()
        left = by_length[(waiting & (label != largest))[by_length]]
        if not len(left):
            return links
        passes += 1
        many = passes > SINGLE_PASSES and len(left) > FEW
        block = left[: max(1, PAIRS // np.count_nonzero(waiting)) if many else 1]
        waiting[block] = False
        # Texts compared before met all others then; within the block, each pair meets once.
        met = np.repeat(waiting[None], len(block), axis=0)
        met[:, block] = np.tri(len(block), dtype=bool).T & ~np.eye(len(block), dtype=bool)
        own, other = np.nonzero(near(block) & met & (label != label[block, None]))
        own = block[own]
        if many and len(own):
            if data is None:
                data = np.unique(np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), return_inverse=True)[1] % 64
                at = np.concatenate([[0], np.cumsum(lengths)])
            allowed = (1 - SIMILARITY) * np.maximum(lengths[own], lengths[other]) + 1e-9
            close = least_edits(data, at, own, other) <= allowed
            own, other = own[close], other[close]
        for a, b in zip(own.tolist(), other.tolist()):
            if label[a] != label[b] and alike(texts[a], texts[b]):
                links.append((a, b))
                label[label == label[b]] = label[a]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between lines that share a part and are alike; rows come sorted by part."""
    lines: list[int] = []
    texts: list[str] = []
    part, found = None, []
    for batch in batches:
        for key, line, text in zip(*(c.to_pylist() for c in batch.columns)):
            if key != part:
                found += [(lines[a], lines[b]) for a, b in alike_links(texts)] if len(lines) > 1 else []
                part, lines, texts = key, [], []
            lines.append(line)
            texts.append(text)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["a", "b"])
            found = []
    if len(lines) > 1 and (last := [(lines[a], lines[b]) for a, b in alike_links(texts)]):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*last)], ["a", "b"])


def _line_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of chosen lines, from (text, array of (line, at))."""
    for batch in (p for b in batches for p in pieces(b, 0)):
        rows: list[tuple[int, str]] = []
        for text, chosen in zip(batch.column(0), batch.column(1).to_pylist()):
            lines = text.as_py().split(b"\n")
            rows += [(own["line"], " ".join(normal(lines[own["at"]]).split())) for own in chosen]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["line", "text"])


def like_lines(own: DataFrame, distinct: DataFrame) -> DataFrame:
    """``(node, root)`` for all distinct lines connected with others that are alike."""
    parts = distinct.select("line", "first", F.explode(F.array(*PART_COLUMNS)).alias("part")).where("part is not null")
    shared = parts.groupBy("part").agg(F.count("*").alias("lines")).where("lines > 1")
    near = kept(parts.join(shared, "part"), "line_parts")
    chosen = near.select("line", "first").distinct().groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_list(F.struct("line", "first.at")).alias("chosen"))
    texts = own.join(chosen, "doc_id").select("text", "chosen").mapInArrow(_line_texts, "line long, text string")
    # Alike lines differ in length by a fifth at most: they share one of two classes.
    size = F.floor(F.log(F.greatest(F.length("text"), F.lit(1))) / F.log(F.lit(1 / SIMILARITY)) + 1e-9)
    classes = F.when(F.col("lines") > COMMON_PART, F.array(size, size + 1)).otherwise(F.array(F.lit(0).cast("long")))
    met = near.select("line", "part", "lines").join(texts, "line").select("part", F.explode(classes).alias("size"), "line", "text")
    met = met.select(F.xxhash64("part", "size").alias("part"), "line", "text")
    return connected_groups(met.repartition("part").sortWithinPartitions("part").mapInArrow(_links, "a long, b long"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_removed`` and ``kept_text`` of every document.

    Of each connected group of like lines, the occurrence in the document with the smallest
    id, and there the first, stays. Lines without a letter or digit always stay; those of
    fewer than ``MIN_WORDS`` words go only as exact copies. NULL texts have no lines and give an
    empty text. Document ids must be unique for a line's place to be one place; rows that
    repeat an id lose and keep the same lines.

    Equal lines are merged before any comparison, however many there are. The distinct
    lines of about one length that share a part are compared in one task."""
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    found = kept(own.mapInArrow(_lines, "line long, doc_id long, at int, " + ", ".join(f"{c} long" for c in PART_COLUMNS)), "lines")
    first = F.min(F.struct("doc_id", "at")).alias("first")
    distinct = kept(found.groupBy("line").agg(first, F.count("*").alias("n"), *(F.max(c).alias(c) for c in PART_COLUMNS)), "distinct_lines")
    grouped = distinct.select("line", "first", "n").join(like_lines(own, distinct).select(F.col("node").alias("line"), "root"), "line", "left")
    keep = grouped.where("root is not null").groupBy("root").agg(F.min("first").alias("keep"))
    keeper = grouped.where("root is not null or n > 1").join(keep, "root", "left").select("line", F.coalesce("keep", "first").alias("keep"))

    gone = found.select("line", "doc_id", "at").join(keeper, "line").where("doc_id != keep.doc_id or at != keep.at").groupBy("doc_id").agg(F.collect_set("at").alias("gone"))
    lines = F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n")
    return (
        own.join(gone, "doc_id", "left").withColumn("_lines", lines).withColumn("gone", F.coalesce("gone", F.array().cast("array<int>")))
        .select(
            "doc_id", F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines")).cast("long").alias("n_lines"), F.size("gone").cast("long").alias("n_removed"),
            F.array_join(F.filter("_lines", lambda line, k: ~F.array_contains("gone", k)), "\n").alias("kept_text"),
        )
    )
