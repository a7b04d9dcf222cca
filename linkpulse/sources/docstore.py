"""Writing the two stores to a document database, from the executors.

The tables can also live in a document store (one document per raw position,
one per statistics cell keyed by ``(time, link)``). These sinks run inside
``foreachPartition``: every executor opens its own client and writes its rows
in bulk, so nothing passes through the Spark driver.

* ``insert_documents`` appends (raw positions): ``insert_many`` per batch of
  rows, duplicates kept.
* ``upsert_documents`` replaces by key (statistics): one bulk write per batch,
  each operation matching the key and setting the value fields, inserting
  when absent. Repeating it leaves the store unchanged.

``client_factory`` is a picklable zero-argument callable returning a client
whose ``client[database][collection]`` has ``insert_many`` and
``bulk_write``; with ``pymongo`` installed, ``MongoClientFactory(uri)`` is
one. ``update_op`` builds one upsert operation from ``(filter, update)``; it
defaults to ``pymongo.UpdateOne(filter, update, upsert=True)``.

To read such a store back into Spark at scale, use the database's own Spark
connector (``spark.read.format("mongodb")`` with ``mongo_read_options``); the
connector is not bundled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime, timedelta, timezone
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _timestamps_as_micros(df: DataFrame) -> tuple[DataFrame, frozenset[str]]:
    """Ship timestamps to the writers as epoch microseconds.

    Python workers would otherwise turn them into naive datetimes in the
    worker's local zone; the writers rebuild aware UTC datetimes instead.
    """
    names = frozenset(f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType))
    cols = [F.unix_micros(F.col(f"`{c}`")).alias(c) if c in names else F.col(f"`{c}`") for c in df.columns]
    return df.select(*cols), names


def _chunks(rows: Iterable[Row], size: int, timestamps: frozenset[str]) -> Iterator[list[dict[str, Any]]]:
    batch: list[dict[str, Any]] = []
    for row in rows:
        doc = row.asDict()
        for name in timestamps:
            if doc[name] is not None:
                doc[name] = _EPOCH + timedelta(microseconds=doc[name])
        batch.append(doc)
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def _clean(doc: dict[str, Any]) -> dict[str, Any]:
    """NaN is stored as null, like a missing measure."""
    return {k: (None if isinstance(v, float) and v != v else v) for k, v in doc.items()}


def insert_documents(
    df: DataFrame,
    client_factory: Callable[[], Any],
    database: str,
    collection: str,
    batch_size: int = 1000,
) -> None:
    """Append every row of ``df`` as one document."""
    shipped, timestamps = _timestamps_as_micros(df)

    def write_partition(rows: Iterable[Row]) -> None:
        client = client_factory()
        target = client[database][collection]
        for batch in _chunks(rows, batch_size, timestamps):
            target.insert_many([_clean(doc) for doc in batch], ordered=False)

    shipped.foreachPartition(write_partition)


def _pymongo_upsert(filter_doc: dict, update_doc: dict) -> Any:
    from pymongo import UpdateOne

    return UpdateOne(filter_doc, update_doc, upsert=True)


def upsert_documents(
    df: DataFrame,
    client_factory: Callable[[], Any],
    database: str,
    collection: str,
    key: Sequence[str] = ("time", "link"),
    fields: Sequence[str] = ("vcount", "vspeed"),
    batch_size: int = 1000,
    update_op: Callable[[dict, dict], Any] | None = None,
) -> None:
    """Upsert every row of ``df`` by ``key``, setting ``fields``.

    ``df`` should hold one row per key, as statistics cells do; a repeated key
    is reduced to one of its rows first, so a bulk write never carries two
    operations for the same document.
    """
    make_op = update_op or _pymongo_upsert
    unique, timestamps = _timestamps_as_micros(df.dropDuplicates(list(key)))

    def write_partition(rows: Iterable[Row]) -> None:
        client = client_factory()
        target = client[database][collection]
        for batch in _chunks(rows, batch_size, timestamps):
            ops = [
                make_op({k: doc[k] for k in key}, {"$set": _clean({f: doc[f] for f in fields})})
                for doc in batch
            ]
            target.bulk_write(ops, ordered=False)

    unique.foreachPartition(write_partition)


class MongoClientFactory:
    """A picklable factory for ``pymongo.MongoClient(uri)`` (needs ``pymongo``)."""

    def __init__(self, uri: str) -> None:
        self.uri = uri

    def __call__(self) -> Any:
        from pymongo import MongoClient

        return MongoClient(self.uri)


def mongo_read_options(uri: str, database: str, collection: str) -> dict[str, str]:
    """Options for the database's Spark connector (``spark.read.format("mongodb")``)."""
    return {"connection.uri": uri, "database": database, "collection": collection}


def period_filter(start: datetime, end: datetime, field: str = "time") -> dict[str, Any]:
    """A document filter for a closed period, for reads that push the period into the store."""
    return {field: {"$gte": start, "$lte": end}}
