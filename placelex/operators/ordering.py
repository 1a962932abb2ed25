"""Skew-tolerant window calculations over keys, or whole tables, that may be too large for one task.

A window shuffles all rows of a key to one task. Here the rows of skewed keys are first range
partitioned by sort order. Windows run within each partition, and a key that spans partitions gets
the aggregate of its preceding partitions as a carry-over. Only the first key of a partition can
continue from an earlier one, so there is at most one carry-over per partition. Other keys are not
split, and if no key is skewed this is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelex.operators.joins import join_lookup, get_shuffle_partitions
from placelex.workspace import materialize

ROWS_PER_TASK = 200_000
_PARTITION_ID_COLUMN = "_slice"


def _range_partition(df: DataFrame, *order: Column | str) -> DataFrame:
    # Range boundaries are sampled, so materialize to keep partition ids stable across reads.
    partitioned_df = df.repartitionByRange(get_shuffle_partitions(df), *order)
    return materialize(
        partitioned_df.withColumn(_PARTITION_ID_COLUMN, F.spark_partition_id())
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows with a total ``order`` within each group of ``keys``. Keys must not be null."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    is_cut: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        rows_per_task: int = ROWS_PER_TASK,
    ) -> "OrderedRows":
        if not keys:
            return cls(_range_partition(df, *order), keys, order, is_cut=True)
        df = materialize(df)
        skewed_keys_df = (
            df.groupBy(*keys)
            .count()
            .filter(F.col("count") > rows_per_task)
            .select(*keys)
        )
        if skewed_keys_df.isEmpty():
            return cls(df, keys, order, is_cut=False)
        skewed_keys_df = materialize(skewed_keys_df)
        skewed_df = _range_partition(
            join_lookup(df, skewed_keys_df, keys, "left_semi"), *keys, *order
        )
        unskewed_df = join_lookup(df, skewed_keys_df, keys, "left_anti").withColumn(
            _PARTITION_ID_COLUMN, F.lit(-1)
        )
        return cls(
            skewed_df.unionByName(unskewed_df).select(
                *df.columns, _PARTITION_ID_COLUMN
            ),
            keys,
            order,
            True,
        )

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_PARTITION_ID_COLUMN)

    def with_sum_before(self, **values: Column) -> "OrderedRows":
        """Add each value's running sum over the key's preceding rows (0 for the first row)."""
        return self._fold(
            values, F.sum, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
        )

    def with_max_before(self, **values: Column) -> "OrderedRows":
        """Add each value's running max over the key's preceding rows (null for the first row)."""
        return self._fold(values, F.max, F.max, F.greatest)

    def with_previous(self, *columns: str) -> "OrderedRows":
        """Add ``previous``, a struct of ``columns`` from the preceding row in ascending order."""
        sort_key = F.struct(*self.order)
        values = {"previous": F.struct(*columns)}
        return self._fold(
            values, F.last, lambda value: F.max_by(value, sort_key), F.coalesce
        )

    def _fold(
        self,
        values: dict[str, Column],
        window_agg: Callable[[Column], Column],
        partition_agg: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedRows":
        """Aggregate each value over its partition's preceding rows and merge in the carry-over."""
        group_cols = (
            [*self.keys, _PARTITION_ID_COLUMN] if self.is_cut else list(self.keys)
        )
        frame_bounds = (Window.unboundedPreceding, -1)
        preceding_rows = (
            Window.partitionBy(*group_cols)
            .orderBy(*self.order)
            .rowsBetween(*frame_bounds)
        )
        local_aggs = {
            name: window_agg(value).over(preceding_rows)
            for name, value in values.items()
        }
        if not self.is_cut:
            results = {name: combine(local_aggs[name], F.lit(None)) for name in values}
            return replace(self, frame=self.frame.withColumns(results))

        partition_aggs_df = (
            self.frame.filter(F.col(_PARTITION_ID_COLUMN) >= 0)
            .groupBy(*group_cols)
            .agg(*(partition_agg(value).alias(name) for name, value in values.items()))
        )
        preceding_partitions = (
            Window.partitionBy(*self.keys)
            .orderBy(_PARTITION_ID_COLUMN)
            .rowsBetween(*frame_bounds)
        )
        carryover = F.struct(
            *(
                window_agg(F.col(name)).over(preceding_partitions).alias(name)
                for name in values
            )
        )
        has_carryover = F.count(_PARTITION_ID_COLUMN).over(preceding_partitions) > 0
        carryover_df = partition_aggs_df.select(
            *group_cols, F.when(has_carryover, carryover).alias("_carry")
        ).dropna()

        joined_df = self.frame.join(F.broadcast(carryover_df), group_cols, "left")
        results = {
            name: combine(local_aggs[name], F.col(f"_carry.{name}")) for name in values
        }
        return replace(self, frame=joined_df.withColumns(results).drop("_carry"))
