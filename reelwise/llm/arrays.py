"""Executor-side helpers for ragged arrays, stored as flat values plus row offsets."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

# Rows are passed to NumPy in chunks of this size to limit the memory used by temporary arrays.
MAX_CHUNK_BYTES = 2**20


def batched_udf(
    func: Callable[..., pa.Array], schema: str, max_rows: int = 4_096
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that calls it on small chunks of the input columns."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in split_into_chunks(batch, max_rows):
                yield func(*chunk.flatten())

    # Mark as nondeterministic so Catalyst does not duplicate the call in filters on its result.
    udf = arrow_udf(apply, schema).asNondeterministic()
    return lambda *columns: udf(struct(*columns))


def split_into_chunks(
    rows, max_rows: int = 4_096, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator:
    """Halve an Arrow array or batch until each chunk is within the limits or is a single row."""
    if len(rows) > max_rows or (len(rows) > 1 and rows.nbytes > max_bytes):
        midpoint = len(rows) // 2
        yield from split_into_chunks(rows.slice(0, midpoint), max_rows, max_bytes)
        yield from split_into_chunks(rows.slice(midpoint), max_rows, max_bytes)
    elif len(rows):
        yield rows


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length NumPy or Arrow arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def as_lists(values, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and row offsets of a list array, treating null lists as empty."""
    return lists.flatten(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def field(structs: pa.StructArray, name: str) -> np.ndarray:
    """Extract a struct field as a NumPy array."""
    return structs.field(name).to_numpy(zero_copy_only=False)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always true."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open spans and merge those that overlap. Adjacent spans are not merged."""
    order = np.argsort(starts)
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= running_max_end[:-1]
    return starts[is_new_span], running_max_end[np.roll(is_new_span, -1)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which every bit affects all others."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
