"""Writers to key-value hashes and search indexes.

Both run inside the executors (``foreachPartition``) with a client made by a
caller-supplied factory, so no row passes through the driver.  Writes are
idempotent: a hash field is set to the same value again, a document with the
same id is overwritten, so task retries and re-runs change nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame


def write_hash(entries: DataFrame, name: str, client_factory: Callable[[], object], batch_size: int = 500) -> None:
    """``HSET name field value`` for every (field, value) row.

    ``client_factory()`` returns an object with ``hset(name, mapping=dict)``
    (the interface of common Redis clients); it is called once per task.
    """

    def send(rows: Iterator) -> None:
        client = client_factory()
        try:
            batch: dict = {}
            for row in rows:
                batch[row["field"]] = row["value"]
                if len(batch) >= batch_size:
                    client.hset(name, mapping=batch)
                    batch = {}
            if batch:
                client.hset(name, mapping=batch)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    entries.select("field", "value").foreachPartition(send)


def write_documents(docs: DataFrame, index: str, doc_type: str, client_factory: Callable[[], object],
                    id_col: str = "doc_id", batch_size: int = 500) -> None:
    """Bulk-index one document per row into ``index`` with type ``doc_type``.

    ``client_factory()`` returns an object with ``bulk(actions)``, where each
    action is a dict with ``_index``, ``_type``, ``_id`` and ``_source``.  The
    document id makes a retried bulk request overwrite rather than add.
    """
    fields = [c for c in docs.columns if c != id_col]

    def send(rows: Iterator) -> None:
        client = client_factory()
        try:
            actions = []
            for row in rows:
                actions.append({"_index": index, "_type": doc_type, "_id": row[id_col],
                                "_source": {f: row[f] for f in fields}})
                if len(actions) >= batch_size:
                    client.bulk(actions)
                    actions = []
            if actions:
                client.bulk(actions)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    docs.foreachPartition(send)
