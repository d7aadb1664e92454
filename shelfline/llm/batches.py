"""Helpers for running numpy kernels over text columns in chunks of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.ragged import change_mask, lengths_to_offsets

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def split_into_chunks(
    lengths: np.ndarray, chunk_size: int = CHUNK_BYTES
) -> list[slice]:
    """Split rows of the given lengths into consecutive slices, each at most ``chunk_size`` plus its last row."""
    starts = np.flatnonzero(
        change_mask(lengths_to_offsets(lengths + 1)[:-1] // chunk_size)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(lengths)])]


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine a kernel's output columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def apply_text_kernel(
    kernel: Callable[..., pa.Array],
    return_type: str,
    texts: Column,
    *extra_columns: Column,
    piece_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to ``texts`` and ``extra_columns`` as an Arrow UDF that returns ``return_type``.

    The kernel receives chunks of about ``piece_bytes`` of text, so its working memory is bounded by the chunk
    size and the longest text. Each task also holds several off-heap copies of Spark's Arrow batch, so the
    session's batch size limit is set to ``BATCH_BYTES`` unless it is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for chunk in split_into_chunks(byte_lengths(columns[0]), piece_bytes):
                yield kernel(*(column[chunk] for column in columns))
        pa.default_memory_pool().release_unused()

    arguments = [
        column.alias(f"argument_{index}")
        for index, column in enumerate([texts, *extra_columns])
    ]
    return F.arrow_udf(process_batches, return_type)(F.struct(*arguments))
