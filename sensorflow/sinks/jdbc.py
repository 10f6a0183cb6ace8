"""Upserts of per-sensor latest values into a database table.

``upserted_table`` is the table after the upsert as a DataFrame (also the
oracle of the database write).  ``upsert_jdbc`` performs it on a database:
the new values are written in parallel by Spark's JDBC writer into a
staging table, then one transaction applies them with an update of the
matching rows and an insert of the missing keys.  Statements run through a
caller-supplied executor, so the caller picks the driver, credentials and
dialect; no row passes through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def upserted_table(current: DataFrame, latest: DataFrame, key: str = "id", value: str = "temp") -> DataFrame:
    """Rows of ``current`` with ``value`` replaced where ``latest`` has the key
    (every matching row, duplicates included), plus ``latest`` rows whose key
    is missing.  Nothing is deleted.  One outer join reads each side once."""
    new = latest.select(F.col(key).alias("_k"), F.col(value).alias("_v"), F.lit(True).alias("_new"))
    return current.join(new, F.col(key) == F.col("_k"), "full").select(
        F.coalesce(key, "_k").alias(key), F.when(F.col("_new"), F.col("_v")).otherwise(F.col(value)).alias(value))


def upsert_statements(table: str, staging: str, key: str = "id", value: str = "temp", unless: str = "") -> list[str]:
    """Portable SQL that applies ``staging`` to ``table`` in one transaction, unless a condition holds."""
    skip = f" AND NOT {unless}" if unless else ""
    return [
        f"UPDATE {table} SET {value} = (SELECT s.{value} FROM {staging} s WHERE s.{key} = {table}.{key}) "
        f"WHERE EXISTS (SELECT 1 FROM {staging} s WHERE s.{key} = {table}.{key}){skip}",
        f"INSERT INTO {table} ({key}, {value}) SELECT s.{key}, s.{value} FROM {staging} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{key} = s.{key}){skip}",
    ]


def batch_statements(table: str, staging: str, ledger: str, job: str, batch: int) -> list[str]:
    """As ``upsert_statements``, for micro-batch number ``batch`` of stream ``job``, which is applied once.

    ``ledger`` (job, batch) holds the last batch of each stream.  It changes in the same transaction as the table, so a
    batch that comes again after a restart finds itself there and changes nothing.
    """
    applied = f"EXISTS (SELECT 1 FROM {ledger} WHERE job = '{job}' AND batch >= {batch})"
    return [
        *upsert_statements(table, staging, unless=applied),
        f"UPDATE {ledger} SET batch = {batch} WHERE job = '{job}' AND batch < {batch}",
        f"INSERT INTO {ledger} (job, batch) SELECT '{job}', {batch} WHERE NOT EXISTS (SELECT 1 FROM {ledger} WHERE job = '{job}')",
    ]


def stage_jdbc(url: str, properties: dict | None = None) -> Callable[[DataFrame, str], None]:
    """A function that writes a frame to a table of the database at ``url``, in parallel and from scratch."""
    return lambda df, table: df.write.jdbc(url, table, mode="overwrite", properties=properties or {})


def upsert_jdbc(latest: DataFrame, url: str, table: str, staging: str,
                execute_in_transaction: Callable[[list[str]], None], properties: dict | None = None,
                key: str = "id", value: str = "temp") -> None:
    """Write ``latest`` (one row per key) to ``staging`` over JDBC, then apply
    it to ``table`` atomically with ``execute_in_transaction(statements)``.

    Repeating the call with the same input leaves the same table.
    """
    stage_jdbc(url, properties)(latest.select(key, value), staging)
    execute_in_transaction(upsert_statements(table, staging, key, value))


def start_upserts(latest: DataFrame, stage: Callable[[DataFrame, str], None], execute_in_transaction: Callable[[list[str]], None],
                  checkpoint: str, job: str, table: str = "sensor_temp", staging: str = "sensor_temp_staging",
                  ledger: str = "applied_batches", available_now: bool = False) -> StreamingQuery:
    """Keep ``table`` (id, temp) up to date with ``latest``, a streaming aggregate of the same columns.

    Each micro-batch hands the ids that changed to ``staging`` and applies them in one transaction, once (see ``batch_statements``).
    The table ``ledger`` (job, batch) must exist; ``job`` names the stream and must stay the same across restarts.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        stage(batch.select("id", "temp"), staging)
        execute_in_transaction(batch_statements(table, staging, ledger, job, batch_id))

    writer = latest.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
