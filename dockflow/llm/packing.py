"""Packing documents into training sequences along a space-filling curve.

Each document's token ids are hashed into a few signed sums (a random projection of its
bag of tokens), scaled to unit length and placed on a Hilbert curve. Documents are
range-sorted by their place on the curve, so that neighbours have similar vocabulary, and
cut into sequences one after another.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from dockflow.llm.encoder import END_ID, id_type, text_encoder, vocabulary_size
from dockflow.llm.hashing import mix, pieces as slices
from dockflow.llm.stages import kept

#: Dimensions of the projection and bits for each; together at most 63.
DIMENSIONS, BITS = 4, 12
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``points`` (unsigned integers of ``bits`` bits) on the Hilbert
    curve, by Skilling's transposition ("Programming the Hilbert curve", 2004)."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        q, low = 1 << level, (1 << level) - 1
        for i in range(n):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> level & 1
    return key


def token_signs(size: int) -> np.ndarray:
    """For each token id, one of -1 and 1 in each dimension, from a hash of the id."""
    h = mix(np.arange(size, dtype=np.uint64))
    return np.stack([(h >> np.uint64(d) & np.uint64(1)).astype(np.int32) * 2 - 1 for d in range(DIMENSIONS)], axis=1)


def projected(ids: list[bytes], dtype: str, signs: np.ndarray) -> np.ndarray:
    """The sum of the signs of each document's packed ids, for a batch of documents at once."""
    ends = np.cumsum([0, *map(len, ids)]) // np.dtype(dtype).itemsize
    total = np.zeros((ends[-1] + 1, DIMENSIONS), np.int32)
    np.cumsum(signs[np.frombuffer(b"".join(ids), dtype)], axis=0, out=total[1:])
    return np.diff(total[ends], axis=0).astype(np.float32)


def curve_places(vectors: np.ndarray) -> np.ndarray:
    """Hilbert keys of projected documents; the zero vector lies in the middle."""
    norm = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit = vectors / np.where(norm == 0, 1, norm)
    return hilbert_key(np.minimum((unit + 1) * (1 << BITS - 1), (1 << BITS) - 1).astype(np.int64), BITS)


def cut(length: int, size: int) -> list[int]:
    """Lengths of the sequences that hold ``length`` ids without padding: full ones, then
    one for each power of two in the rest."""
    return [size] * (length // size) + [1 << b for b in range(size.bit_length() - 1, -1, -1) if length % size >> b & 1]


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it lies in the document (``start``,
    ``length``) and in its sequence (``sequence_id``, ``offset``), its packed unsigned
    32-bit ids and their CRC-32.

    A document is the ids of its whole text (NULL: none) and the end id. Every id lies in
    exactly one piece. Sequences hold ``size`` ids; each partition's last ids fill shorter
    sequences whose lengths are powers of two, so none needs padding. Copies of a text
    share a place on the curve and are told apart by their document ids, which keeps a
    large group of copies divisible between tasks. An empty table gives no rows."""
    dtype, size_of_vocabulary = id_type(tokenizer), vocabulary_size(tokenizer)
    end = np.array([END_ID], dtype).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, signs = text_encoder(tokenizer, dtype), token_signs(size_of_vocabulary)
        for batch in (part for whole in batches for part in slices(whole, 1)):
            ids = [encoder(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(curve_places(projected(ids, dtype, signs))), pa.array([x + end for x in ids], pa.binary())], ["doc_id", "place", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple] = []  # pieces of the sequence that is not full yet
        filled = 0

        def rows(pieces: list[tuple], lengths: list[int]) -> Iterator[tuple]:
            """Deal pieces (doc, start, ids, doc_tokens) to sequences of these lengths."""
            nonlocal sequence
            room, at, lengths = 0, 0, iter(lengths)
            for doc, start, ids, total in pieces:
                while len(ids):
                    if not room:
                        room, at, sequence = next(lengths), 0, sequence + 1
                    part, ids = ids[:room], ids[room:]
                    data = part.astype("<u4").tobytes()
                    yield doc, start, len(part), zlib.crc32(data), total, sequence - 1, at, data
                    start, at, room = start + len(part), at + len(part), room - len(part)

        def table(out: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64()] * 7 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], [c.split()[0] for c in PIECES.split(", ")])

        for batch in (part for whole in batches for part in slices(whole, 1)):
            out: list[tuple] = []
            for doc, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(data.as_buffer(), dtype)
                held.append((doc, 0, ids, len(ids)))
                filled += len(ids)
                if full := filled // size:
                    spare = filled - full * size
                    last = held[-1]
                    cut_at = len(last[2]) - spare
                    out += rows([*held[:-1], (doc, 0, last[2][:cut_at], last[3])], [size] * full)
                    held, filled = ([(doc, cut_at, last[2][cut_at:].copy(), last[3])] if spare else []), spare
            if out:
                yield table(out)
        if out := list(rows(held, cut(filled, size))):
            yield table(out)

    encoded = kept(docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(encode, "doc_id long, place long, ids binary"), "packing")
    along = encoded.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    return along.select("doc_id", "ids").mapInArrow(pack, PIECES)
