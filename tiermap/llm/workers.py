"""Apply a model to a text column in the executors' Python workers."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type


class _PickleByValue:
    """Serializes a broadcast object together with its code, so executors do not need this package installed."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


class PickledCallable:
    """Wraps a callable pickled by a task. Only the workers that receive it via `apply_in_workers` unpickle it."""

    def __init__(self, content: bytes):
        self._content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._content,)


def _slice_batch(values: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Split a batch at value boundaries, so that each slice exceeds `slice_bytes` by at most one value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    starts = np.unique((np.cumsum(sizes) - sizes) // slice_bytes, return_index=True)[1]
    for start, end in pairwise([*starts.tolist(), len(values)]):
        yield values.slice(start, end - start)


def apply_in_workers(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array | list] | PickledCallable,
    values: Column,
    result_type: pa.DataType,
    slice_bytes: int = 1 << 20,
) -> Column:
    """Apply `func` to a string or binary column as an Arrow UDF, in slices of bounded size.

    `func` is broadcast with everything it references, which must be bounded in size, and is cached between tasks.
    """
    broadcast_func = spark.sparkContext.broadcast(_PickleByValue(func))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _slice_batch(batch, slice_bytes):
                yield pa.array(broadcast_func.value(batch_slice), result_type)

    # Marked nondeterministic only to stop the optimizer from evaluating the UDF again for a filter on its result.
    return F.arrow_udf(run, from_arrow_type(result_type)).asNondeterministic()(values)
