"""Token ids of documents in compressed blocks with an index.

Each document is compressed on its own with one zstandard dictionary, trained
on a bounded sample of serialized id arrays, so that a short document can be
read alone and still compresses well.  A block is a row of a Parquet table: the
compressed frames of neighbouring documents, where each frame ends, how many
ids each holds, and the hash of the dictionary.  Spark writes the table, so
it can lie in any store and survives lost executors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .columns import read, sized
from .word_ids import default_tokenizer, encoder

BLOCK_BYTES = 1 << 20  # of compressed frames; a longer document has a block of its own
SAMPLE_DOCUMENTS = 1000  # that the dictionary is trained on, and the most characters of each
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 64 << 10

BLOCKS = pa.schema([
    ("part", pa.int64()), ("start", pa.int64()), ("dictionary_hash", pa.string()), ("doc_ids", pa.list_(pa.int64())),
    ("n_tokens", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("frames", pa.binary())])
BLOCKS_DDL = ("part long, start long, dictionary_hash string, doc_ids array<long>, n_tokens array<long>, "
              "ends array<long>, frames binary")


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """A dictionary for the ids of ``docs`` (text); empty where they are too few to train one."""
    short = docs.filter(F.length("text").between(1, SAMPLE_CHARS)).select("text")
    texts = [r["text"] for r in short.limit(SAMPLE_DOCUMENTS).collect()]
    end = end_id.to_bytes(4, "little")
    samples = [encoder(tokenizer).encode(t) + end for t in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of ``docs`` (doc_id, text), each with ``end_id`` behind it, to ``path``.

    Documents are stored by ascending ``doc_id``, null first; rows that share one
    stay side by side, in an order that depends on their ids alone.  Null and empty texts have the end id alone.
    """
    dictionary = train_dictionary(docs, tokenizer, end_id)
    name = hashlib.sha256(dictionary).hexdigest()
    spark = docs.sparkSession
    spark.createDataFrame([(name, dictionary)], "hash string, content binary").write.parquet(f"{path}/dictionary")

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        compress = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(dictionary), write_checksum=True).compress
        for batch in batches:
            counts, frames = [], []
            for text in batch.column("text"):
                ids = encode(text.as_py()) + end
                counts.append(len(ids) // 4)
                frames.append(compress(ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(frames, pa.binary())],
                                             ["doc_id", "n_tokens", "frame"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        ids, counts, frames, size, start = [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(f) for f in frames]).tolist()
            row = [part, start, name, ids, counts, ends, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCKS)], schema=BLOCKS)

        for batch in batches:
            for doc_id, n_tokens, frame in zip(*[c.to_pylist() for c in batch.columns]):
                if frames and size + len(frame) > BLOCK_BYTES:
                    yield block()
                    ids, counts, frames, size, start = [], [], [], 0, at
                ids.append(doc_id)
                counts.append(n_tokens)
                frames.append(frame)
                size += len(frame)
                at += n_tokens
        if frames:
            yield block()

    # written before they are sorted: finding the ranges of ids reads its input twice
    (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compressed, "doc_id long, n_tokens long, frame binary")
     .write.option("compression", "none").parquet(f"{path}/unsorted"))
    (spark.read.parquet(f"{path}/unsorted").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "frame")
     .mapInArrow(blocks, BLOCKS_DDL).write.option("compression", "none").parquet(f"{path}/blocks"))


def read_ids(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.  With ``doc_ids``, only the frames of these
    documents are decompressed.
    """
    stored = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, wanted = bytes(stored["content"]), None if doc_ids is None else set(doc_ids)
    if hashlib.sha256(dictionary).hexdigest() != stored["hash"]:
        raise ValueError(f"The dictionary in {path} does not have the hash it was stored with.")
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(F.col("part").alias("_part"), F.coalesce(before, F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary)).decompress
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, name, ids, counts, ends, frames = [c[row] for c in batch.columns]
                if name.as_py() != stored["hash"]:
                    raise ValueError(f"A block in {path} needs another dictionary.")
                ids, counts, ends, frames = ids.as_py(), counts.as_py(), ends.as_py(), frames.as_buffer()
                starts = start.as_py() + np.concatenate([[0], np.cumsum(counts)[:-1]])
                keep = [i for i, d in enumerate(ids) if wanted is None or d in wanted]
                yield pa.RecordBatch.from_arrays([
                    pa.array([part.as_py()] * len(keep), pa.int64()), pa.array([ids[i] for i in keep], pa.int64()),
                    pa.array([int(starts[i]) for i in keep], pa.int64()), pa.array([counts[i] for i in keep], pa.int64()),
                    pa.array([decompress(frames[ends[i - 1] if i else 0:ends[i]]) for i in keep], pa.binary()),
                ], ["part", "doc_id", "start", "n_tokens", "ids"])

    if wanted is not None:
        blocks = blocks.filter(F.arrays_overlap("doc_ids", F.lit(list(wanted)).cast("array<long>")))
    read_back = blocks.select(*BLOCKS.names).mapInArrow(
        documents, "part long, doc_id long, start long, n_tokens long, ids binary")
    return read_back.join(sized(parts), F.col("part") == F.col("_part")).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def stored_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Encode all documents, store their ids, and digest what is read back."""
    path = new_run_dir(spark, "token-ids")
    write_ids(read(spark, base, "documents").select("doc_id", "text"), path, default_tokenizer(), end_id=2)
    return read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
