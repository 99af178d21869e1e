"""Reading vectors in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is not null, not zero and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A batch's vectors, all of one length and without nulls, in double precision."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A batch's vectors as one matrix for each length, with their places in the batch."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for size in np.unique(lengths):
        places = np.flatnonzero(lengths == size)
        yield places, matrix(column if len(places) == len(column) else column.take(pa.array(places)), size)


def matrices(column: pa.Array, starts: list[int]) -> Iterator[np.ndarray]:
    """A batch's vectors as one matrix for each group; a group holds vectors of one length."""
    numbers = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(column).to_numpy(zero_copy_only=False), dtype=np.int64)])
    for start, end in zip(starts, [*starts[1:], len(column)]):
        yield numbers[ends[start]:ends[end]].reshape(end - start, -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled by their largest part first, so that no square overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each row of ``a`` with the same row of ``b``, equal for equal pairs."""
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
