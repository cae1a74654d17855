"""Moving hashes between texts and hash ranges, many to a row.

A posting is one value with the place it comes from.  Sending billions of them as
rows costs more than they weigh, so a task packs the postings of one bucket into
binary columns: differences to the posting before, stored byte plane by byte
plane, which Spark's shuffle compression then shrinks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankbooks.llm.storage import shuffle_partitions


ID_PRIME = 1_000_003  #: spreads ids that grow in steps


def bucket_count(spark: SparkSession) -> int:
    """Buckets that the values are dealt to; it follows the session's shuffle partitions."""
    return min(shuffle_partitions(spark), 65_000)


def bucket_of(values: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of 64-bit hashes, from their upper 32 bits."""
    return (((values >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.uint16)


def _planes(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _from_planes(data: bytes, dtype: np.dtype) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def schema(columns: dict[str, type]) -> str:
    return "bucket int, " + ", ".join(f"{name} binary" for name in columns)


def packed(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row for each bucket.  Signed columns are stored as differences, unsigned ones as they are."""
    if not len(bucket):
        return
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    rows = [bucket[np.concatenate([[0], cuts])].astype(np.int32)]
    for values in columns.values():
        signed = values.dtype.kind == "i"
        parts = np.split(values[order], cuts)
        rows.append([_planes(np.diff(part, prepend=part.dtype.type(0)) if signed else part) for part in parts])
    arrays = [pa.array(rows[0]), *(pa.array(row, pa.binary()) for row in rows[1:])]
    yield pa.RecordBatch.from_arrays(arrays, ["bucket", *columns])


def unpacked(table: pa.Table, columns: dict[str, type]) -> dict[str, np.ndarray]:
    """The postings of all rows together."""
    out = {}
    for name, dtype in columns.items():
        parts = [_from_planes(data, dtype) for data in table.column(name).to_pylist()]
        if np.dtype(dtype).kind == "i":
            parts = [np.cumsum(part, dtype=dtype) for part in parts]
        out[name] = np.concatenate(parts) if parts else np.empty(0, dtype)
    return out


def id_bucket(ids: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each document id; :func:`keyed` computes the same in Spark."""
    return (ids % ID_PRIME % buckets).astype(np.uint16)


def keyed(docs: DataFrame, buckets: int) -> DataFrame:
    """``document`` (the whole row) with its ``place_id`` and the ``bucket`` of that id.

    ``place_id`` is ``doc_id``, or the smallest long for null.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    return docs.select(
        F.pmod(F.pmod(place, F.lit(ID_PRIME)), F.lit(buckets)).cast("int").alias("bucket"),
        place.alias("place_id"), F.struct("*").alias("document"),
    )


def with_text(table: pa.Table) -> pa.Table:
    """Rows of :func:`keyed` with the text of their documents as a column of its own."""
    documents = table.column("document").combine_chunks()
    return table.append_column("text", pc.struct_field(documents, "text"))
