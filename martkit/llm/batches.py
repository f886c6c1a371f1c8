"""Run NumPy kernels inside Spark tasks, chunking the input to bound worker memory."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    row_number,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martkit.llm.arrays import RaggedArray, run_starts

CHUNK_BYTES = 1 << 20


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("binary"), lit(b""))


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)`` with the text as binary, dropping rows with a null id."""
    return docs.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    ).where(isnotnull("doc_id"))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``content_col`` for each id. A subsequent join on the id reuses the shuffle."""
    rank = row_number().over(Window.partitionBy(id_col).orderBy(desc(content_col)))
    rank_col = "_" * max(map(len, df.columns)) + "rank"
    return df.withColumn(rank_col, rank).where(col(rank_col) == 1).drop(rank_col)


def chunk_bounds(sizes: np.ndarray, chunk_size: int) -> list[tuple[int, int]]:
    """Split rows into ``(start, end)`` ranges that each total at most ``chunk_size``, excluding their last row."""
    starts = np.flatnonzero(
        run_starts((np.cumsum(sizes) - sizes) // chunk_size)
    ).tolist()
    return list(zip(starts, [*starts[1:], len(sizes)]))


def iter_text_chunks(
    batch: pa.RecordBatch, chunk_size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Yield ``(batch slice, text bytes)`` chunks of about ``chunk_size`` bytes, without splitting any text."""
    for start, end in chunk_bounds(
        RaggedArray.from_arrow(batch["text"]).sizes, chunk_size
    ):
        chunk = batch.slice(start, end - start)
        yield chunk, RaggedArray.from_arrow(chunk["text"])


def map_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Iterator[Sequence]], schema: str
) -> DataFrame:
    """Apply a kernel to each Arrow batch. The kernel yields zero or more lists of columns in ``schema`` order."""

    def process_batches(batches):
        for batch in batches:
            yield from kernel(batch)

    return map_partitions(df, process_batches, schema)


def map_partitions(
    df: DataFrame, kernel: Callable[[Iterator], Iterator[Sequence]], schema: str
) -> DataFrame:
    """Like ``map_batches``, but the kernel receives an iterator over all batches in a partition."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches):
        for columns in kernel(batches):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(run, spark_schema)


def map_values(
    values: Column,
    kernel: Callable[[RaggedArray], pa.Array],
    return_type: str,
    chunk_size: int = CHUNK_BYTES,
    by_size: bool = False,
) -> Column:
    """Apply a kernel to a binary or array column as an Arrow UDF. The kernel returns one result per row.

    With ``by_size``, rows of similar size are chunked together.
    """

    def process_chunks(column: pa.Array) -> Iterator[pa.Array]:
        for start, end in chunk_bounds(
            RaggedArray.from_arrow(column).sizes, chunk_size
        ):
            yield kernel(RaggedArray.from_arrow(column[start:end]))

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            if by_size and len(column):
                order = np.argsort(RaggedArray.from_arrow(column).sizes)
                yield pa.concat_arrays(list(process_chunks(column.take(order)))).take(
                    np.argsort(order)
                )
            else:
                yield from process_chunks(column)

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for each filter or field that uses it.
    return arrow_udf(run, return_type).asNondeterministic()(values)
