"""Report tables partitioned by period and by a hash bucket of the entity.

A correction affects one entity in one period, so only one bucket of that period has to be read
and rewritten. The number of buckets is fixed when a table is created.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmart.operators.frames import get_partition_values
from starmart.operators.history import Timeline
from starmart.sources.warehouse import Draft

BUCKETS_SETTING = "spark.starmart.buckets"
DEFAULT_BUCKETS = 16

_BUCKET_COLUMN = "entity_bucket"


@dataclass(frozen=True)
class BucketedTable:
    """The bucketed table ``name`` in a draft. An existing unbucketed table is rewritten first."""

    draft: Draft
    name: str
    timeline: Timeline

    def __post_init__(self) -> None:
        if (
            self.name in self.draft
            and self.draft.partition_by(self.name) != self._columns
        ):
            df = self._gathered(self.draft.table(self.name))
            self.draft.replace(self.name, df, self._columns)

    def touched_by(self, reports: DataFrame) -> list[tuple]:
        """Return the (period, bucket) of every partition affected by ``reports``."""
        partitions = self._with_bucket(reports).selectExpr(
            f"struct({', '.join(self._columns)}) AS at"
        )
        return list(map(tuple, get_partition_values(partitions, "at")))

    def read(self, buckets: list[tuple]) -> DataFrame:
        return drop_bucket_column(self.draft.partitions(self.name, buckets))

    def append(self, df: DataFrame) -> None:
        self.draft.append(self.name, self._gathered(df), self._columns)

    def replace(self, buckets: list[tuple], df: DataFrame) -> None:
        self.draft.replace_partitions(
            self.name, self._gathered(df), self._columns, buckets
        )

    @property
    def _columns(self) -> list[str]:
        return [self.timeline.period, _BUCKET_COLUMN]

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        n_configured = int(
            df.sparkSession.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        n_buckets = self.draft.notes.setdefault("buckets", {}).setdefault(
            self.name, n_configured
        )
        bucket_expr = f"INT(pmod(xxhash64({self.timeline.entity}), {n_buckets}))"
        return df.selectExpr("*", f"{bucket_expr} AS {_BUCKET_COLUMN}")

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Add the bucket column and rebalance, to avoid one small file per task and partition."""
        return self._with_bucket(df).hint("rebalance", *self._columns)


def drop_bucket_column(df: DataFrame) -> DataFrame:
    """Return the rows of a bucketed table without the internal bucket column."""
    return df.drop(_BUCKET_COLUMN)
