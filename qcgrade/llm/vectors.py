"""Reading vector columns inside Arrow functions."""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F


def usable(vector: Column) -> Column:
    """True for vectors with at least one component and only finite ones."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))  # false for NaN, which sorts above infinity
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def matrices(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of each vector length, as row numbers and a matrix of their components."""
    sizes = vectors.value_lengths().to_numpy()
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, vectors.take(pa.array(at)).flatten().to_numpy().reshape(len(at), size)
