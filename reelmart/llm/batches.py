"""Helpers for running NumPy code over a text column in bounded-size chunks."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 2**18

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def with_text_columns(
    docs: DataFrame, compute: Callable[[list[bytes]], Sequence], schema_ddl: str
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` by applying ``compute`` to each full text.

    ``compute`` receives a chunk of UTF-8 texts, with nulls as empty bytes, and returns one sequence
    per column. Only the text column is sent to Python workers, and no shuffle is needed.
    """
    limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def derive_columns(texts: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(fields))]
        for chunk in iter_text_chunks(texts):
            arrays = [
                pa.array(values, f.type) for values, f in zip(compute(chunk), fields)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(results)

    derived = derive_columns(col("text").cast("string"))
    return docs.withColumns({name: derived[name] for name in schema.names})


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(_BATCH_BYTES))


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model or index once to each Python worker. The caller must bound its size."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def iter_text_chunks(
    texts: pa.Array, piece_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield whole texts in order, in chunks of about ``piece_bytes``. Nulls become empty bytes."""
    values = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    for start, stop in chunk_by_weight(
        [len(value) + 64 for value in values], piece_bytes
    ):
        yield values[start:stop]


def chunk_by_weight(weights: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Return (start, stop) ranges whose weight, excluding the last item, is at most ``limit``."""
    offsets = np.cumsum(weights) - weights
    return pairwise([*find_run_starts(offsets // limit).tolist(), len(weights)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def concat_aranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
