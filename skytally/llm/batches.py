"""Arrow and NumPy helpers for code that runs on executors."""

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

# The golden ratio as a 64-bit fraction. It is odd and therefore invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


class _PickleByValue:
    """Wrapper that serializes an object and its class with cloudpickle, and unpickles as the wrapped object."""

    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model to the executors. Each worker reuses its copy, including caches, across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each string, treating nulls as empty."""
    return (text.as_buffer().to_pybytes() if text.is_valid else b"" for text in texts)


def numbers(batch: pa.RecordBatch, *columns: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[column].to_numpy(zero_copy_only=False) for column in columns]


def flatten(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of a list array and the length of each list."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and list lengths. Inverse of :func:`flatten`."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32)), pa.array(values)
    )


def changes(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any key differs from the previous row."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_run_start


def find_key_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows with equal keys."""
    starts = np.flatnonzero(changes(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index within its run, given the run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding at most about ``max_bytes`` of a string or binary column, or a single row."""
    for batch in batches:
        row_sizes = np.maximum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(),
            -(-max_bytes // max_rows),
        )
        for start, length in zip(
            *find_key_runs(np.cumsum(row_sizes, dtype=np.int64) // max_bytes)
        ):
            yield batch.slice(start, length)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that no key spans two batches. Group sizes must be bounded."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        keys = pending[key].to_numpy()
        if len(keys) and (last_group_start := int(np.searchsorted(keys, keys[-1]))):
            yield pending.slice(0, last_group_start)
            pending = pending.slice(last_group_start)
    if pending is not None and pending.num_rows:
        yield pending


def hash_items(items: Iterable[bytes]) -> np.ndarray:
    """Compute a 64-bit hash of each item."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64)


def hash_ranges(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive, position-independent polynomial hash of each range ``hashes[start:end]``."""
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    inverse_powers = np.cumprod(
        np.full(len(hashes) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
