"""NumPy helpers for tasks that process a bounded chunk of a symbol's time series."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def exponential_average(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute the exponential moving average with smoothing factor ``alpha``.

    The average is seeded with the first value. Each pass doubles the window covered by each
    position, so the recurrence takes a logarithmic number of vector operations.
    """
    ema = values * alpha
    ema[:1] = values[:1]
    decay, lag = 1.0 - alpha, 1
    while lag < len(ema) and decay > 0.0:
        ema[lag:] += decay * ema[:-lag]
        decay, lag = decay * decay, lag * 2
    return ema


def build_symbol_table(group: pa.Table, **columns: object) -> pa.Table:
    """Build a result table from ``columns``, with the group's symbol as the first column."""
    table = pa.table(columns)
    return table.add_column(0, "symbol", pa.repeat(group["symbol"][0], table.num_rows))


def build_returns_matrix(
    series: pa.Table | pa.RecordBatch,
    missing: float,
    calendar: np.ndarray | None = None,
) -> np.ndarray:
    """Pivot rows of ``days`` and ``returns`` lists into a matrix with one column per day.

    Columns follow the sorted ``calendar``, which defaults to the distinct days in the input.
    """
    days = pc.list_flatten(series["days"]).to_numpy()
    calendar = np.unique(days) if calendar is None else calendar
    row_idx = np.repeat(
        np.arange(series.num_rows), pc.list_value_length(series["days"]).to_numpy()
    )
    matrix = np.full((series.num_rows, len(calendar)), missing)
    matrix[row_idx, np.searchsorted(calendar, days)] = pc.list_flatten(
        series["returns"]
    ).to_numpy()
    return matrix


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
