"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text, with one space before it, into tokens that cover its bytes.  Where tokens of both end at
the same byte, a group ends; tokens of one group are linked.  How many documents link a pair of ids tells which
id of one vocabulary stands for an id of the other.

Copies are tokenised once: documents are shuffled by their full text, and the pairs of each distinct text count as often
as it occurs.  The measures of a text then go back to all documents that hold it.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .byte_ids import byte_encoder
from .columns import read, sized

ALIGNED = pa.schema([
    ("digest", pa.binary()), ("copies", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("links", pa.list_(pa.int64()))])
ALIGNED_DDL = ("digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
               "pairs array<long>, links array<long>")
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2... for each of ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _written(size: int, turn: str) -> np.ndarray:
    """Each id as text, at 2 * id before another id of its tokenizer, at 2 * id + 1 before ``turn``."""
    return np.array([f"{i}{end}".encode() for i in range(size) for end in (",", turn)], object)


class Aligner:
    """Aligns the byte-level tokenizer file ``bytes_path`` (A) with the sentencepiece model ``pieces_path`` (B)."""

    def __init__(self, bytes_path: str, pieces_path: str):
        self.a, self.b = byte_encoder(bytes_path, plain=True), sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        # one character of a byte-level token stands for one byte
        a_tokens = map(self.a.tokenizer.id_to_token, range(self.a.tokenizer.get_vocab_size()))
        self.a_size = np.array([len(token or "") for token in a_tokens])
        self.b_bytes = np.array([bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                 for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))], object)
        self.b_size = np.array([len(b) for b in self.b_bytes])
        self.a_text, self.b_text = _written(len(self.a_size), "|"), _written(len(self.b_size), ";")

    def align(self, text: str) -> tuple | None:
        """``(n_a, n_b, n_groups, n_links, digest of the groups, pairs, links of each pair)``; a pair is A id << 32 | B id.

        None if B does not give the text back; A keeps every byte.
        """
        whole = f" {text}".encode()
        a, b = self.a.encode(f" {text}").astype(np.int64), np.array(self.b.encode(text), np.int64)
        if b"".join(self.b_bytes[b].tolist()) != whole:
            return None
        a_ends, b_ends, ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b]), np.zeros(len(whole) + 1, np.int8)
        ends[a_ends] = 1
        ends[b_ends] += 1
        groups = np.cumsum(ends == 2)  # that end at or before each byte
        a_group, b_group = groups[a_ends - 1], groups[b_ends - 1]
        in_a, in_b = np.bincount(a_group), np.bincount(b_group)
        before_b = np.cumsum(in_b) - in_b

        # every A token meets every B token of its group
        meets = in_b[a_group]
        links = np.sort((a << 32).repeat(meets) | b[before_b[a_group].repeat(meets) + _within(meets)])
        first = np.flatnonzero(np.append(True, links[1:] != links[:-1]))

        written = np.empty(len(a) + len(b), object)
        for ids, group, others, texts in ((a, a_group, before_b, self.a_text), (b, b_group, np.cumsum(in_a), self.b_text)):
            last = np.append(group[1:] != group[:-1], True)
            written[np.arange(len(ids)) + others[group]] = texts[2 * ids + last]
        digest = hashlib.sha256(b"".join(written.tolist())[:-1]).hexdigest()
        return len(a), len(b), len(in_a), len(links), digest, links[first], np.diff(np.append(first, len(links)))


@functools.cache
def aligner(bytes_path: str, pieces_path: str) -> Aligner:
    """One aligner per Python worker and pair of tokenizers."""
    return Aligner(bytes_path, pieces_path)


def align_texts(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """Each distinct text of ``docs`` (text) once: its SHA-256, its copies and what ``Aligner.align`` gives.

    Texts that are null or empty, or that a tokenizer does not give back, are left out.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(bytes_path, pieces_path).align
        for batch in batches:
            rows = [(hashlib.sha256(text.encode()).digest(), copies, *found) for text, copies in zip(*[c.to_pylist() for c in batch.columns])
                    if (found := align(text))]
            columns = zip(*rows) if rows else [[]] * len(ALIGNED)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ALIGNED)], schema=ALIGNED)

    texts = docs.filter("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    return texts.mapInArrow(aligned, ALIGNED_DDL)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents link each ``pair`` of ids, as ``n``, and whether no pair with its A id has more, as ``best``."""
    counts = aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("n"))
    # a partition holds the partners of one A id, at most the other vocabulary
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "n", (F.col("n") == most).alias("best"))


def align_documents(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the measures of its alignment.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links.  ``count_sum`` adds up over the links how
    many documents hold that pair, and ``n_best`` counts those whose pair is the most frequent of its A id, ties included.
    ``groups_sha256`` digests the groups.  Texts that are null or empty, or that a tokenizer does not give back, have
    zeros and an empty digest.  Other columns of ``docs`` are left out.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "aligned")
    align_texts(docs.select("text"), bytes_path, pieces_path).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    pair_counts(texts).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs").withColumnRenamed("pair", "_pair")

    linked = texts.select("digest", F.explode(F.arrays_zip("pairs", "links")).alias("p")).select("digest", "p.pairs", "p.links")
    sums = linked.join(sized(pairs), F.col("pairs") == F.col("_pair")).groupBy(F.col("digest").alias("_digest")).agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("n")).alias("count_sum"))
    measured = texts.drop("pairs", "links", "copies").join(sums, F.col("digest") == F.col("_digest")).drop("_digest")

    rows = docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2("text", 256)).alias("_text"))
    return rows.join(measured, F.col("_text") == F.col("digest"), "left").select(
        "doc_id", *[F.coalesce(m, F.lit(0)).alias(m) for m in MEASURES], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def document_alignments(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of all documents align in a byte-level vocabulary and one of word pieces."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_documents(read(spark, base, "documents").select("doc_id", "text"),
                           os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
