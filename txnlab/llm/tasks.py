"""Helpers for running NumPy code on batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, shiftrightunsigned, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from txnlab.llm.tables import make_unique_column_name, valid_text_or_empty
from txnlab.workers import distribute_library

# Process texts in slices of about this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 128 * 1024
# Fixed overhead added to each text's size, which also caps the number of texts per slice.
_TEXT_OVERHEAD_BYTES = 128


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[list[str]]:
    """Yield consecutive slices of about ``slice_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy() + _TEXT_OVERHEAD_BYTES
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end].to_pylist()


def with_text_results(
    docs: DataFrame,
    batch_func: Callable[[list[str]], Sequence],
    schema: str,
    text: Column | str = "text",
) -> DataFrame:
    """Add the ``schema`` columns to ``docs`` by applying ``batch_func`` to batches of texts.

    Only the text is serialized to Python; all other columns stay in the JVM.
    """
    distribute_library(docs.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @arrow_udf(result_type)
    def text_results(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.StructArray.from_arrays(
                [
                    pa.array(values, field.type)
                    for values, field in zip(batch_func(text_slice), fields)
                ],
                fields=fields,
            )
            for text_slice in iter_text_slices(texts)
        ]
        return pa.chunked_array(chunks, pa.struct(fields)).combine_chunks()

    result_col = make_unique_column_name(docs, "result")
    result_df = docs.withColumn(result_col, text_results(valid_text_or_empty(text)))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def collect_sample(
    docs: DataFrame,
    max_rows: int,
    batch_func: Callable[[list[str]], Sequence],
    schema: str,
) -> pa.Table:
    """Collect ``with_text_results`` for at most ``max_rows`` documents, without the text column.

    Documents are sampled by a hash of id and text, so the sample is deterministic and contains no
    duplicate rows.
    """
    sample_key = shiftrightunsigned(xxhash64("doc_id", "text"), 11) / float(1 << 53)
    sample = docs.withColumn("draw", sample_key).where(
        col("draw") * docs.count() < max_rows
    )
    results = (
        with_text_results(sample, batch_func, schema)
        .drop("text")
        .dropDuplicates(["draw"])
    )
    return results.orderBy("draw").limit(max_rows).toArrow()
