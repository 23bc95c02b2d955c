"""Running a function over Arrow record batches in bounded pieces."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

PIECE_BYTES = 8 << 20

# What frees the memory that modules keep between tasks; called when a worker turns to another module's function.
KEPT: list[Callable[[], None]] = []
_last_module: str | None = None


def map_arrow(df: DataFrame, function: Callable, schema: str, *args) -> DataFrame:
    """``df.mapInArrow`` for a module-level function taking (batches, *args).

    The function is sent by name, so what its module keeps (loaded tokenizers,
    caches) lasts until the worker turns to another module. Workers that do not have this
    package on their path look for it where the driver found it.
    """
    home, module, name, packed = str(Path(__file__).parents[2]), function.__module__, function.__name__, pickle.dumps(args)

    def run(batches):
        import importlib
        import pickle
        import sys

        if home not in sys.path:
            sys.path.append(home)
        importlib.import_module("tabula.llm.arrow").turn_to(module)
        return getattr(importlib.import_module(module), name)(batches, *pickle.loads(packed))

    return df.mapInArrow(run, schema)


def turn_to(module: str) -> None:
    """Free what earlier functions of other modules kept in this worker."""
    global _last_module
    if _last_module not in (None, module):
        for free in KEPT:
            free()
    _last_module = module


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the values of ``column`` in one piece take about ``limit`` bytes.

    A single longer value forms a piece of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column as Python strings, NULL as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def with_columns(batch: pa.RecordBatch, keep: list[str], **new: pa.Array) -> pa.RecordBatch:
    """The ``keep`` columns of ``batch`` followed by new ones."""
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *new.values()], names=[*keep, *new])
