"""Arrow UDF helpers for running NumPy code over a text column in size-limited batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Small enough for a batch's intermediate arrays to fit in the CPU cache.
BATCH_BYTES = 2**17


def make_text_udf(
    batch_fn: Callable[[list[str]], pa.Array | list], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``batch_fn``, which maps a list of texts to one value per text.

    Batches hold about ``BATCH_BYTES`` bytes, and texts are never split. Nulls are passed as "".
    Spark strings may contain invalid UTF-8, which is decoded to replacement characters.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(batch_fn(batch), arrow_type) for batch in _iter_text_batches(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply, spark_type)


def _iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    # Add a fixed overhead per text so that batches of empty strings are also bounded.
    sizes = pc.binary_length(texts).to_numpy() + 256
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_BYTES, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield [text.decode(errors="replace") for text in texts[start:end].to_pylist()]
