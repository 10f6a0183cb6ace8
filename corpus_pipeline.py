"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, as it wrote them, and
returns documents with the same columns; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import decontamination, jaccard_join, packing, private_data, quality_rules
from sensorflow.llm.columns import read
from sensorflow.llm.word_ids import default_tokenizer
from sensorflow.session import new_run_dir


LEAST_WORDS = 3  # of a benchmark text that a document must hold; shorter ones are common phrases


def _texts(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` and the whole rows as ``_row``, so that no column clashes with what an operator adds."""
    return docs.select("text", F.struct("*").alias("_row"))


def drop_rejected(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality_rules.ledger(_texts(docs)).filter(~quality_rules.rejected(quality_rules.STANDARD)).select("_row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Near copies share 80% of their five-word shingles.  Different texts under one id are different documents,
    and those without an id come last in their group.  Texts without words stay, repeated rows once.
    """
    whole = F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce("text", F.lit("")))
    rows = docs.select("doc_id", "text", F.struct("*").alias("_row"), F.md5(whole).alias("_digest"))
    linked = jaccard_join.link_documents(rows.select("doc_id", "_digest", "text"), width=5, percent=80)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_digest")
    alone = F.when(F.col("component").isNull(), F.col("_digest"))
    kept = linked.groupBy("component", alone).agg(F.min(order)["_digest"].alias("_digest"))
    return rows.join(kept, "_digest", "left_semi").dropDuplicates(["_digest"]).select("_row.*")


def drop_leaked(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without a passage of a benchmark text."""
    found = decontamination.benchmark_passages(_texts(docs), read(spark, base, "benchmark"))
    return found.filter(~F.exists("found", lambda p: p["n_matched"] >= LEAST_WORDS)).select("_row.*")


def mask_private(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with the kind of personal data in place of the data."""
    text = private_data.masked(F.col("text"), F.col("spans"))
    found = private_data.find_private(_texts(docs)).select("_row", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[new.get(c, F.col("_row").getField(c)).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The pieces of all documents with their ids and places in sequences of 2048 tokens."""
    return packing.pack(docs.select("doc_id", "text"), default_tokenizer())


STAGES = [
    ("quality rules", drop_rejected),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_leaked),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents in folder ``base``."""
    path, docs = new_run_dir(spark, "corpus"), read(spark, base, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
