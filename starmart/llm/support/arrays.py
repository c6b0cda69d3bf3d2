"""NumPy idioms for ragged arrays and hashing, used inside tasks."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, and last where they all end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive runs: the number of its run and its place in the run."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - lengths_to_offsets(lengths)[run]


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in some column. The first row does."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def spans_to_indices(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions within some spans, span by span."""
    span, place = expand_runs(ends - starts)
    return starts[span] + place


def mix64(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers evenly, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def assign_stripes(hashes: np.ndarray, n_stripes: int) -> np.ndarray:
    """Which of ``n_stripes`` equal ranges each hash lies in. Sorted hashes give sorted stripes."""
    return (((hashes >> np.uint64(32)) * np.uint64(n_stripes)) >> np.uint64(32)).astype(
        np.int32
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


class SpanHasher:
    """64-bit hashes of any spans of one sequence, in constant time each.

    A hash depends only on the values in the span, so it is the same in every task.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._powers = np.cumprod(np.full(len(values) + 1, GOLDEN_RATIO_64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[:-1], out=self._sums[1:])
        self._unshift = np.uint64(pow(int(GOLDEN_RATIO_64), -len(values), 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shifted = (self._sums[ends] - self._sums[starts]) * self._powers[-1 - starts]
        return mix64(shifted * self._unshift + (ends - starts).astype(np.uint64))


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed cell. Bytes of equal significance are laid side by side first."""
    parts = []
    for array in arrays:
        planes = (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        )
        compressed = pa.compress(planes.tobytes(), "zstd", asbytes=True)
        parts.append((array.dtype.str, len(array), compressed))
    return pickle.dumps(parts)


def deserialize_arrays(cell: pa.Scalar) -> list[np.ndarray]:
    """The arrays of a cell that ``freeze`` made in the same job."""
    arrays = []
    for dtype, length, compressed in pickle.loads(cell.as_buffer()):
        width = np.dtype(dtype).itemsize
        planes = np.frombuffer(
            pa.decompress(compressed, length * width, "zstd"), np.uint8
        )
        arrays.append(
            np.stack(planes.reshape(width, length), axis=1).view(dtype).ravel()
        )
    return arrays
