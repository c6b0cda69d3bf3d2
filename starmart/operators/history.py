"""Track entity history across periodic snapshots.

Every operator first deduplicates its input to one row per entity and period, using partial
aggregation before the shuffle. Each entity's window partition then has at most one row per period.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmart.functions.sql import all_not_null, column_list, literal_array
from starmart.operators.frames import aggregate, with_position_and_previous


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row by ``order_by`` for each ``key``, preserving its null values."""
    value_columns = [name for name in rows.columns if name not in (*key, *order_by)]
    latest_df = aggregate(
        rows.groupBy(*key),
        _row=f"max(struct({column_list([*order_by, *value_columns])}))",
    )
    return latest_df.select(*key, "_row.*").select(*rows.columns)


@dataclass(frozen=True)
class Timeline:
    """The entity key, period column and deduplication order of a snapshot table."""

    entity: str
    period: str
    order_by: tuple[str, ...]

    @property
    def grain(self) -> list[str]:
        return [self.entity, self.period]

    def placed(self, rows: DataFrame) -> DataFrame:
        """Filter to rows with a non-null entity and period."""
        return rows.filter(all_not_null(*self.grain))

    def current(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the grain and ``columns`` of the latest record per non-null entity and period."""
        output_columns = list(dict.fromkeys([*self.grain, *columns]))
        valid_df = self.placed(rows).select(
            *dict.fromkeys([*output_columns, *self.order_by])
        )
        return latest_per_key(valid_df, self.grain, self.order_by).select(
            *output_columns
        )

    def newest(self, rows: DataFrame, attributes: Sequence[str]) -> DataFrame:
        """Return one row per entity with the ``attributes`` of its latest record.

        ``first_period``, ``last_period`` and ``n_periods`` summarize the periods it appears in.
        """
        return aggregate(
            self.current(rows, attributes).groupBy(self.entity),
            _newest=f"max_by(struct({column_list(attributes)}), {self.period})",
            first_period=f"min({self.period})",
            last_period=f"max({self.period})",
            n_periods="count(*)",
        ).select(self.entity, "_newest.*", "first_period", "last_period", "n_periods")

    def versions(self, rows: DataFrame, attributes: Sequence[str]) -> DataFrame:
        """Build an SCD Type 2 dimension with one row per version of an entity's ``attributes``.

        ``valid_to`` is exclusive, and null for the current version. Change detection is null-safe.
        """
        attribute_struct = f"struct({column_list(attributes)})"
        changes_df = (
            self.current(rows, attributes)
            .selectExpr(
                "*",
                f"lag({attribute_struct}) {self._over} <=> {attribute_struct} AS _unchanged",
            )
            .filter("NOT _unchanged")
        )
        return changes_df.selectExpr(
            self.entity,
            f"row_number() {self._over} AS version_no",
            *attributes,
            f"{self.period} AS valid_from",
            f"lead({self.period}) {self._over} AS valid_to",
        ).selectExpr("*", "valid_to IS NULL AS is_current")

    def steps(self, rows: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Return ``old_value`` and ``new_value`` for each entity, period and ``field_name``.

        The old value is from exactly one period earlier; rows with no such record are omitted.
        """
        values_sql = f"array({column_list(fields)})"
        lagged_df = self.current(rows, fields).selectExpr(
            *self.grain,
            f"{values_sql} AS _new",
            f"lag({values_sql}) {self._over} AS _old",
            f"lag({self.period}) {self._over} AS _before",
        )
        return (
            lagged_df.filter(f"_before + 1L = {self.period}")
            .selectExpr(*self.grain, "_old", "posexplode(_new) AS (_field, new_value)")
            .selectExpr(
                *self.grain,
                f"{literal_array(fields)}[_field] AS field_name",
                "_old[_field] AS old_value",
                "new_value",
            )
        )

    def transitions(self, rows: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Count entities per period, field and old-to-new value transition from ``steps``."""
        steps_df = self.steps(rows, fields).drop(self.entity)
        return aggregate(steps_df.groupBy(*steps_df.columns), n_entities="count(*)")

    def turnover(self, rows: DataFrame) -> DataFrame:
        """Count the new, continuing, returning and churned entities in each period.

        The previous period is the most recent earlier one with at least one entity.
        """
        last_seen_counts = (
            self.placed(rows)
            .select(*self.grain)
            .distinct()
            .selectExpr(self.period, f"lag({self.period}) {self._over} AS last_seen")
            .groupBy(self.period, "last_seen")
            .count()
        )
        period_counts = aggregate(
            last_seen_counts.groupBy(self.period),
            n_entities="sum(count)",
            n_new="sum(IF(last_seen IS NULL, count, 0))",
            nearest="max(last_seen)",
            n_nearest="max_by(count, last_seen)",
        )
        continuing_sql = f"IF(nearest = previous.{self.period}, n_nearest, 0)"
        return with_position_and_previous(period_counts, [self.period]).selectExpr(
            self.period,
            "n_entities",
            "n_new",
            f"{continuing_sql} AS n_continuing",
            f"n_entities - n_new - {continuing_sql} AS n_returning",
            f"coalesce(previous.n_entities, 0) - {continuing_sql} AS n_gone",
        )

    @property
    def _over(self) -> str:
        return f"OVER (PARTITION BY {self.entity} ORDER BY {self.period})"
