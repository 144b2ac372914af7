"""Finding and removing benchmark passages in a corpus.

Each shard of the corpus is indexed by the words that the benchmark uses, and the
benchmark's phrases are searched in it; nothing is shuffled. Words are runs of letters,
digits and non-ASCII characters, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from dockflow.llm.hashing import ALPHANUMERIC, LOWER, Words, pieces, split_words, text_data, word_hashes
from dockflow.llm.phrase_index import PhraseIndex

#: Consecutive words that count as taken from an item.
WINDOW = 10
#: Benchmark text sent to the executors at a time; a larger benchmark is searched in turns.
BLOCK_BYTES = 8 << 20

def _words(column: pa.Array) -> tuple[Words, np.ndarray]:
    data, at = text_data(column)
    words = split_words(LOWER[data], at, ALPHANUMERIC)
    return words, word_hashes(words)


class Phrases(NamedTuple):
    """Distinct phrases of some items: their words' numbers, right-aligned; and each pair
    of a phrase and an item that has it."""

    vocabulary: np.ndarray  # sorted hashes; the k-th word has number k + 1
    words: np.ndarray
    lengths: np.ndarray
    phrase: np.ndarray
    item: np.ndarray


def phrases_of(items: list[str | None], size: int = WINDOW) -> Phrases:
    """All windows of ``size`` words; an item with fewer words is one phrase."""
    words, hashes = _words(pa.array(items, pa.string()))
    vocabulary = np.unique(hashes)
    numbers = np.searchsorted(vocabulary, hashes) + 1
    rows, lengths, owner = [], [], []
    for k, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        for start in range(a, max(a + min(b - a, 1), b - size + 1)):
            own = numbers[start : min(b, start + size)]
            rows.append(np.concatenate([np.zeros(size - len(own), np.int64), own]))
            lengths.append(len(own))
            owner.append(k)
    table, phrase = np.unique(np.array(rows, np.int64).reshape(-1, size), axis=0, return_inverse=True)
    return Phrases(vocabulary, table, (table > 0).sum(axis=1), phrase.reshape(-1), np.array(owner, np.int64))


def _runs(numbers: np.ndarray, first: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in runs of at least ``least`` known words of one text."""
    known = numbers > 0
    start = known & ~np.roll(known, 1)
    start[first[:-1][first[:-1] < len(known)]] = True
    run = np.cumsum(start | ~known)
    return known & (np.bincount(run, weights=known, minlength=1)[run] >= least) if len(run) else known


def search(words: Words, hashes: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where phrases occur in some texts: first word, number of words, phrase."""
    none = np.empty(0, np.int64)
    if not len(phrases.words) or not len(hashes):
        return none, none, none
    number = np.searchsorted(phrases.vocabulary, hashes)
    number[phrases.vocabulary[np.minimum(number, len(phrases.vocabulary) - 1)] != hashes] = -1
    kept = np.flatnonzero(_runs(number + 1, words.first, int(phrases.lengths.min())))
    if not len(kept):
        return none, none, none
    # A 0 after each run: where the next kept word isn't the next word of the same text.
    text = np.searchsorted(words.first, kept, "right")
    last = np.concatenate([(np.diff(kept) > 1) | (np.diff(text) > 0), [True]])
    place = np.arange(len(kept)) + np.cumsum(last) - last
    sequence = np.zeros(len(kept) + int(last.sum()), np.int64)
    sequence[place] = number[kept] + 1
    origin = np.full(len(sequence), -1)
    origin[place] = kept
    row, at = PhraseIndex(sequence).find(phrases.words, phrases.lengths)
    return origin[at], phrases.lengths[row], row


def mark_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """For each document: ``n_words``, ``n_hit`` (words inside any benchmark phrase),
    ``items`` (ids of the items found, as sorted strings) and ``clean_text``, the text
    without those words.

    A phrase is ``size`` consecutive words of an item, or the whole of a shorter one; items
    without words are never found, and an item without id marks words but isn't listed.
    NULL texts have no words and stay NULL; repeated rows are judged each. The benchmark is
    a table of test questions; one larger than ``BLOCK_BYTES`` is searched in several
    turns, each over all documents."""
    spark = docs.sparkSession
    found = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    schema = found.schema

    def marker(block: list[tuple[str | None, str | None]]):
        ids = spark.sparkContext.broadcast([i for i, _ in block])
        phrases = spark.sparkContext.broadcast(phrases_of([t for _, t in block], size))

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = np.array(ids.value, object)
            for batch in (p for b in batches for p in pieces(b, 1)):
                words, hashes = _words(batch.column(1))
                start, length, phrase = search(words, hashes, phrases.value)
                cover = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(cover, start, 1)
                np.add.at(cover, start + length, -1)
                hit = np.flatnonzero(np.cumsum(cover)[:-1] > 0)
                doc = np.searchsorted(words.first, hit, "right") - 1
                # Pairs of a document and a phrase, then of a document and an item.
                pair = np.unique(np.stack([np.searchsorted(words.first, start, "right") - 1, phrase]), axis=1)
                by_phrase = np.argsort(phrases.value.phrase, kind="stable")
                low, high = (np.searchsorted(phrases.value.phrase[by_phrase], pair[1], side) for side in ("left", "right"))
                hits = batch.column(3).to_pylist()
                items = batch.column(4).to_pylist()
                for k in np.unique(doc):
                    hits[k] = sorted({*hits[k], *(hit[doc == k] - words.first[k]).tolist()})
                for k, a, b in zip(pair[0], low, high):
                    items[k] = [*items[k], *(x for x in names[phrases.value.item[by_phrase[a:b]]] if x is not None)]
                out = [batch.column(0), batch.column(1), pa.array(np.diff(words.first)), pa.array(hits, pa.list_(pa.int32())), pa.array([sorted(set(x)) for x in items], pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(out, ["doc_id", "text", "n_words", "hits", "items"])

        return mark

    block, room = [], BLOCK_BYTES
    for row in benchmark.select(F.col(item_col).cast("string"), F.col(item_text)).toLocalIterator():
        block.append(tuple(row))
        room -= len(row[1] or "")
        if room <= 0:
            found, block, room = found.mapInArrow(marker(block), schema), [], BLOCK_BYTES
    found = found.mapInArrow(marker(block), schema)
    return found.mapInArrow(_without_hits, "doc_id long, n_words long, n_hit long, items array<string>, clean_text string")


def _without_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the marked words out of each text, from the first of a run to its last."""
    for batch in batches:
        hits = batch.column(3).to_pylist()
        texts = batch.column(1).to_pylist()
        for k in (k for k, own in enumerate(hits) if own):
            data = texts[k].encode()
            words, _ = _words(pa.array([texts[k]]))
            at = np.array(hits[k])
            ends = np.flatnonzero(np.concatenate([np.diff(at) > 1, [True]]))
            starts = np.concatenate([[0], ends[:-1] + 1])
            kept, last = [], 0
            for a, b in zip(words.start[at[starts]], words.end[at[ends]]):
                kept.append(data[last:a])
                last = b
            texts[k] = b"".join([*kept, data[last:]]).decode()
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([len(h) for h in hits], pa.int64()), batch.column(4), pa.array(texts, pa.string())], ["doc_id", "n_words", "n_hit", "items", "clean_text"])
