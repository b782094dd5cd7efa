"""Token ids as flat binary files that training jobs can map into memory.

A folder of token files holds, for each written range of documents,

* ``NAME.ids``: the ids of all its documents, one after another, as
  little-endian unsigned integers of ``id_bytes`` bytes,
* ``NAME.offsets``: for each document, and once more at the end, the number
  of ids before it, as little-endian 64-bit integers,
* ``NAME.docs``: the documents' ids as little-endian 64-bit integers,

and ``manifest``, a Parquet table with a row per NAME in document order:
its sizes and ``base``, the number of ids in all files before it.  A task
that runs twice writes under two names, and the manifest lists the one that
counts, so lost executors never leave half-written or repeated documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crumbline.llm.tokens import NO_ID, worker_encoder

_WRITTEN = "name string, first_doc long, n_docs long, n_ids long, id_bytes int"


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_bytes: int = 2
) -> None:
    """Write the ids of every document's whole ``text`` and ``end_id``, in ascending ``doc_id`` order.

    ``folder`` is a URI that every executor can write to.  A null text is an
    empty one; rows that repeat a ``doc_id`` are written each; an empty table
    gives an empty manifest.  Documents without an id come first and are read
    back without one.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(tokenizer_json, id_bytes), end_id.to_bytes(id_bytes, "little")
        store, root = fs.FileSystem.from_uri(folder)
        name, out, doc_ids, offsets = f"tokens-{uuid.uuid4().hex}", None, [], [0]
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                out = out or store.open_output_stream(f"{root}/{name}.ids")
                out.write(ids)
                doc_ids.append(doc_id)
                offsets.append(offsets[-1] + len(ids) // id_bytes)
        if out:
            out.close()
            for suffix, numbers in (("offsets", offsets), ("docs", doc_ids)):
                with store.open_output_stream(f"{root}/{name}.{suffix}") as file:
                    file.write(np.array(numbers, "<i8").tobytes())
            row = {"name": name, "first_doc": doc_ids[0], "n_docs": len(doc_ids), "n_ids": offsets[-1], "id_bytes": id_bytes}
            yield pa.RecordBatch.from_pylist([row], pa.schema([
                ("name", pa.string()), ("first_doc", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64()), ("id_bytes", pa.int32()),
            ]))

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    ordered = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, _WRITTEN).write.parquet(f"{folder}/written")
    # One row per file, so the running sum is over a short table.
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    files = documents.sparkSession.read.schema(_WRITTEN).parquet(f"{folder}/written")
    files.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).write.parquet(f"{folder}/manifest")


def _map_file(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """The numbers of one file: mapped into memory where the store is a local or mounted disk, else read."""
    if isinstance(store, fs.LocalFileSystem):
        source = pa.memory_map(path)
    else:
        source = store.open_input_file(path)
    return np.frombuffer(source.read_buffer(), dtype)


def read_token_files(spark: SparkSession, folder: str, batch_ids: int = 4_000_000) -> DataFrame:
    """Every document of a folder of token files, read from the files themselves.

    ``start`` is the number of ids of all documents before it in the whole
    folder, ``ids`` holds its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            path = f"{root}/{row['name']}"
            ids = _map_file(store, f"{path}.ids", f"<u{row['id_bytes']}")
            offsets, doc_ids = _map_file(store, f"{path}.offsets", "<i8"), _map_file(store, f"{path}.docs", "<i8")
            first = 0
            while first < len(doc_ids):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + batch_ids, "right")) - 1)
                texts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(offsets[first:last], offsets[first + 1 : last + 1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids[first:last]), pa.array(offsets[first:last] + row["base"]), pa.array(texts, pa.binary())],
                    ["doc_id", "start", "ids"],
                )
                first = last

    manifest = spark.read.parquet(f"{folder}/manifest")
    one_each = manifest.select("name", "id_bytes", "base").coalesce(1).repartition(max(1, manifest.count()))
    documents = one_each.mapInArrow(read, "doc_id long, start long, ids binary")
    return documents.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
