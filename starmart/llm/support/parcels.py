"""Shuffle rows that each carry many keys, and answers that carry none.

A corpus has far more n-grams than a shuffle can afford rows. A task therefore sends all its keys
for one receiver as a single row of lists, a parcel. The answer repeats only their order, so the
keys travel once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starmart.llm.support.arrays import mark_run_starts
from starmart.llm.support.batches import to_list_array, flattened, list_lengths


def build_message_schema(**element_types: str) -> str:
    lists = (f"{name} array<{kind}>" for name, kind in element_types.items())
    return ", ".join(["receiver bigint", "sender bigint", *lists])


def build_messages(
    sender: int, receivers: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Parcels for the elements of ``columns``, which are sorted by their ``receivers``."""
    firsts = np.flatnonzero(mark_run_starts(receivers))
    lengths = np.diff(firsts, append=len(receivers))
    addresses = {
        "receiver": receivers[firsts].astype(np.int64),
        "sender": np.full(len(firsts), sender, np.int64),
    }
    signed = {
        name: values.view(np.int64) if values.dtype == np.uint64 else values
        for name, values in columns.items()
    }
    return pa.table(
        addresses
        | {name: to_list_array(each, lengths) for name, each in signed.items()}
    )


class Inbox:
    """The parcels of one receiver in the order of their senders, however they arrived."""

    def __init__(self, parcels: pa.Table) -> None:
        self._parcels = parcels
        self._order = np.argsort(parcels["sender"].to_numpy())
        self.receiver: int | None = (
            parcels["receiver"][0].as_py() if parcels.num_rows else None
        )

    def __getitem__(self, column: str) -> np.ndarray:
        return flattened(self._parcels[column].take(self._order))

    def hashes(self, column: str) -> np.ndarray:
        return self[column].view(np.uint64)

    def senders(self) -> np.ndarray:
        """The sender of every element: the ``receivers`` of an answer."""
        lengths = list_lengths(self._parcels.column(2))
        return np.repeat(
            self._parcels["sender"].to_numpy()[self._order], lengths[self._order]
        )


def process_messages(
    parcels: DataFrame, handle: Callable[[Inbox], pa.Table], schema: StructType | str
) -> DataFrame:
    """Group the parcels by their receiver and hand each group to ``handle``."""

    def apply(group: pa.Table) -> pa.Table:
        return _release_unused_memory(handle(Inbox(group)))

    return parcels.groupBy("receiver").applyInArrow(apply, schema)


def deliver(
    parcels: DataFrame,
    rows: DataFrame,
    address: str,
    handle: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Hand ``handle`` each of ``rows`` with the parcels that were sent to its ``address``."""

    def apply(row: pa.Table, group: pa.Table) -> pa.Table:
        return _release_unused_memory(handle(row, group))

    return (
        rows.groupBy(address)
        .cogroup(parcels.groupBy("receiver"))
        .applyInArrow(apply, schema)
    )


def _release_unused_memory(result: pa.Table) -> pa.Table:
    """A worker lives on into later jobs, and Arrow's pool would keep what a large group took."""
    pa.default_memory_pool().release_unused()
    return result
