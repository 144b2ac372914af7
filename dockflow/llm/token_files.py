"""Token ids of a corpus in flat binary files.

A written corpus is a folder of files, each covering consecutive documents in order of
their ids:

* ``<name>.ids``: the token ids of its documents one after another, little-endian unsigned
  integers of 2 or 4 bytes (the smallest that holds the vocabulary);
* ``<name>.idx``: little-endian signed 64-bit integers: the n document ids, then n + 1
  offsets into the ids, counted in tokens;
* ``manifest/``: a Parquet table with a row for each file that belongs to the corpus
  (name, first document id, documents, tokens, id type). Files of repeated or failed task
  attempts are not in it.

A file's place in the whole corpus is the sum of the tokens of the files before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from dockflow.llm.encoder import END_ID, id_type, text_encoder

MANIFEST = "name string, first_doc long, n_docs long, n_tokens long, id_type string"
READ = "doc_id long, start long, n_tokens long, ids binary"


def _place(folder: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder; local files are memory-mapped when read."""
    fs, path = pafs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (pafs.LocalFileSystem(), folder)
    return (pafs.LocalFileSystem(use_mmap=True) if isinstance(fs, pafs.LocalFileSystem) else fs), path


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, end it with id 0, and write the files; returns the manifest.

    A NULL or empty text is a document of the end id alone. Documents are range-partitioned
    by id, so equal ids (which a table with a key does not have) stay together in any order.
    An empty table gives an empty manifest. ``tokenizer`` is the tokenizer file's JSON."""
    dtype = id_type(tokenizer)
    end = np.array([END_ID], dtype).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer, dtype)
        fs, path = _place(folder)
        ids, counts, name, out = [], [], uuid.uuid4().hex, None
        for batch in batches:
            if out is None:
                fs.create_dir(path, recursive=True)
                out = fs.open_output_stream(f"{path}/{name}.ids")
            ids.append(batch.column(0).to_numpy(zero_copy_only=False).astype("<i8"))
            for text in batch.column(1):
                packed = encode(text.as_py()) + end
                counts.append(len(packed) // len(end))
                out.write(packed)
        if out is None:
            return
        out.close()
        all_ids, offsets = np.concatenate(ids), np.concatenate([[0], np.cumsum(counts, dtype="<i8")])
        with fs.open_output_stream(f"{path}/{name}.idx") as index:
            index.write(all_ids.tobytes())
            index.write(offsets.astype("<i8").tobytes())
        if len(all_ids):
            yield pa.RecordBatch.from_pydict({"name": [name], "first_doc": [int(all_ids[0])], "n_docs": [len(all_ids)], "n_tokens": [int(offsets[-1])], "id_type": [dtype]})

    ordered = docs.select(F.col(id_col).cast("long"), F.col(text_col)).repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col)
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: its id, the ids of all documents before it (``start``), its
    number of ids with the end id, and the ids as packed unsigned 32-bit integers."""
    before = Window.orderBy("first_doc", "name").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    # One row per file: the running sum is over file sizes, never over documents.
    placed = files.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _place(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            n, dtype = row["n_docs"], np.dtype(row["id_type"])
            with fs.open_input_file(f"{path}/{row['name']}.idx") as index:
                table = np.frombuffer(index.read_buffer(), "<i8")
            doc_ids, offsets = table[:n], table[n:]
            with fs.open_input_file(f"{path}/{row['name']}.ids") as ids:
                for k in range(0, n, 1000):
                    own = offsets[k : k + 1001]
                    ids.seek(int(own[0]) * dtype.itemsize)
                    tokens = np.frombuffer(ids.read_buffer(int(own[-1] - own[0]) * dtype.itemsize), dtype)
                    packed = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(own[:-1] - own[0], own[1:] - own[0])]
                    yield pa.RecordBatch.from_arrays([pa.array(doc_ids[k : k + 1000]), pa.array(own[:-1] + row["base"]), pa.array(np.diff(own)), pa.array(packed, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    # Each file is read by whichever task gets its row.
    return placed.repartition(spark.sparkContext.defaultParallelism * 4, "name").mapInArrow(read, READ)


def with_checksum(read: DataFrame) -> DataFrame:
    """Documents of ``read_token_files`` with the unsigned CRC-32 of their packed ids."""
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
