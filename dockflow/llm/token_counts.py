"""Counting greedy word pieces without building them.

A word is matched against the vocabulary from its start, always taking the longest piece.
The vocabulary is a trie; each node knows how many pieces are complete once the text
leaves it and where the rest of what was read continues (its failure link), so every byte
is looked at a bounded number of times and no piece is cut out (the linear matching of
"Fast WordPiece Tokenization", 2021).
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from dockflow.llm.encoder import BYTE_LETTERS

#: Words remembered by one Python process.
REMEMBERED_WORDS = 1 << 19
COUNTS = "doc_id long, n_words long, n_pieces long, n_unknown long"


class LongestMatch:
    """``count(word)``: pieces of a word of bytes, 0 if the vocabulary can't spell it."""

    def __init__(self, initial: Iterable[bytes], continuing: Iterable[bytes] | None = None):
        """``initial`` pieces begin a word and ``continuing`` ones follow another piece;
        without the latter, any piece can stand anywhere."""
        self.edges: dict[int, int] = {}  # node * 256 + byte -> node
        self.ends: set[int] = set()
        self.parent = [(-1, 0)]
        self._insert(0, initial)
        self.rest = 0
        if continuing is not None:
            self.rest = self._node(-1, 0)
            self._insert(self.rest, continuing)
        self._link()

    def _node(self, parent: int, byte: int) -> int:
        self.parent.append((parent, byte))
        return len(self.parent) - 1

    def _insert(self, root: int, pieces: Iterable[bytes]) -> None:
        for piece in filter(None, pieces):
            node = root
            for byte in piece:
                key = node << 8 | byte
                node = self.edges.get(key) or self.edges.setdefault(key, self._node(node, byte))
            self.ends.add(node)

    def _link(self) -> None:
        """Failure link and number of pieces popped on the way, for every node; -1: none."""
        size = len(self.parent)
        self.link, self.popped = [-1] * size, [0] * size
        depth = [0] * size
        for node, (parent, _) in enumerate(self.parent):  # parents come before children
            depth[node] = depth[parent] + 1 if parent >= 0 else 0
        for node in sorted(range(size), key=depth.__getitem__):
            parent, byte = self.parent[node]
            if parent < 0:
                continue
            if node in self.ends:
                self.link[node], self.popped[node] = self.rest, 1
                continue
            at, popped = self.link[parent], self.popped[parent]
            while at >= 0 and (at << 8 | byte) not in self.edges:
                popped += self.popped[at]
                at = self.link[at]
            if at >= 0:
                self.link[node], self.popped[node] = self.edges[at << 8 | byte], popped

    def count(self, word: bytes) -> int:
        edges, link, popped = self.edges, self.link, self.popped
        node = total = 0
        for byte in word:
            while (to := edges.get(node << 8 | byte)) is None:
                total += popped[node]
                node = link[node]
                if node < 0:
                    return 0
            node = to
        while self.parent[node][0] >= 0:  # until a root: all that was read is popped
            total += popped[node]
            node = link[node]
            if node < 0:
                return 0
        return total


def byte_pieces(tokenizer: str) -> list[bytes]:
    """The vocabulary of a byte-level tokenizer file (its JSON) as bytes."""
    spec = json.loads(tokenizer)
    special = {t["content"] for t in spec["added_tokens"]}
    value = {letter: byte for byte, letter in enumerate(BYTE_LETTERS)}
    return [bytes(map(value.__getitem__, piece)) for piece in spec["model"]["vocab"] if piece not in special]


@functools.lru_cache(maxsize=1)
def _counter(tokenizer: str):
    return functools.lru_cache(REMEMBERED_WORDS)(LongestMatch(byte_pieces(tokenizer)).count)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words of each whole text and the greedy longest-match pieces of all its words.

    Words are parted by white space, and a word is matched with a space before it, as the
    vocabulary writes words inside a text. A word that the vocabulary can't spell counts as
    one piece and in ``n_unknown``. NULL and empty texts have no words; repeated rows are
    counted each; an empty table gives no rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of = _counter(tokenizer)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                pieces = [pieces_of(b" " + w) for w in words]
                unknown = pieces.count(0)
                rows.append((len(words), sum(pieces) + unknown, unknown))
            counts = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts.T)], ["doc_id", "n_words", "n_pieces", "n_unknown"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(count, COUNTS)
