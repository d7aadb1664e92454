"""Tests that text kernels receive batches of bounded size."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfline.llm.batches import BATCH_BYTES, byte_lengths, apply_text_kernel

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BYTES = 10_000


@pytest.mark.parametrize("own_limit", [None, 100_000])
def test_batch_size_respects_session_limit_or_default(spark, own_limit):
    def measure_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array(np.full(len(texts), byte_lengths(texts).sum()))

    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    if own_limit:
        spark.conf.set(MAX_BATCH_BYTES_KEY, own_limit)
    size_col = apply_text_kernel(
        measure_batch_bytes,
        "bigint",
        F.rpad(F.col("id").cast("string"), TEXT_BYTES, "x"),
        piece_bytes=1 << 30,
    )
    max_batch_bytes = (
        spark.range(0, 2000, 1, 1)
        .select(size_col.alias("size"))
        .agg(F.max("size"))
        .first()[0]
    )
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    assert max_batch_bytes == pytest.approx(own_limit or BATCH_BYTES, abs=TEXT_BYTES)
