"""Run a function over the texts of a document table, a bounded batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from canvass.llm.words import chunks, text_bytes

#: UTF-8 bytes of text given to the function at once. A longer text comes alone.
BATCH_BYTES = 8 << 20


def map_texts(
    docs: DataFrame,
    function: Callable[[pa.Array], Sequence[pa.Array]],
    columns: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """``doc_id`` and the ``columns`` (DDL) that ``function`` makes of ``text``.

    One row per document, in any order. Other columns of ``docs`` are neither
    read nor returned, so their names may clash with the results'. A null text
    reaches the function as an empty one.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}"
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            texts = texts.fill_null("")
            for first, last in chunks(text_bytes(texts)[1], batch_bytes):
                made = function(texts.slice(first, last - first))
                yield pa.RecordBatch.from_arrays([ids.slice(first, last - first), *made], names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def map_rows(docs: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """``docs`` with a bounded batch of rows at a time replaced by what ``function``
    makes of it. Rows are taken as they come, also those whose id is null or repeated."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in chunks(text_bytes(batch.column(at))[1], BATCH_BYTES):
                yield function(batch.slice(first, last - first))

    return docs.mapInArrow(run, docs.schema)


def rewrite_texts(docs: DataFrame, function: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``docs`` with every text replaced by what ``function`` makes of it and,
    where there is such a column, ``n_chars`` counted anew. Null texts stay null."""
    at = docs.columns.index("text")

    def rewrite(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = rows.column(at)
        new = pc.if_else(texts.is_valid(), function(texts.fill_null("")), None)
        return rows.set_column(at, rows.schema.field(at), new)

    made = map_rows(docs, rewrite)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        made = made.withColumn("n_chars", F.length("text").cast(kind))
    return made
