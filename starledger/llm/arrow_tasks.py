"""Helpers for functions that Spark runs over Arrow batches of documents."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

CHUNK_BYTES = 2 << 20


def keyed_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only the id (as long) and the text (null read as empty) of ``docs``.

    Further columns, whatever their names, never reach the Python workers.
    """
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )


def free_name(rows: DataFrame, stem: str) -> str:
    """A column name that ``rows`` doesn't have yet, whatever its case."""
    taken = {c.lower() for c in rows.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES, text: str = "text"
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into slices of about ``limit`` text bytes.

    Yields each slice with its texts as UTF-8.  A text longer than the limit
    forms a slice of its own, so memory follows the longest text, not the batch.
    """
    for batch in batches:
        kind = pa.large_binary()
        texts = batch.column(text).cast(pa.large_string()).cast(kind)
        start, size = 0, 0
        held: list[bytes] = []
        for i, value in enumerate(texts):
            data = value.as_buffer().to_pybytes() if value.is_valid else b""
            if held and size + len(data) > limit:
                yield batch.slice(start, i - start), held
                start, size, held = i, 0, []
            held.append(data)
            size += len(data)
        if held:
            yield batch.slice(start, len(held)), held


def batch_of(schema: pa.Schema, columns: Sequence) -> pa.RecordBatch:
    """A record batch with ``columns`` in the order of ``schema``."""
    arrays = [
        c if isinstance(c, pa.Array) else pa.array(c, type=f.type) for f, c in zip(schema, columns, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list of token ids, written as little-endian unsigned 32-bit integers."""
    flat = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4")
    ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy()).tolist()
    return pa.array([zlib.crc32(flat[a:b]) for a, b in zip([0, *ends], ends, strict=False)], pa.int64())
