"""Row numbers, ranks, ntiles and running totals without moving a whole group to one partition.

A standard window sorts each group on one core, which does not scale to all customers, one
large segment or the orders of the walk-in customer. Here the rows are range-partitioned into
roughly equal parts. Each partition is processed independently, and a small summary supplies the
carry-over from earlier partitions. The results match the built-in window functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    first,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tillstar.functions.money import coalesce_zero
from tillstar.operators.reshape import alias_columns
from tillstar.session import shuffle_partitions
from tillstar.sources.scratch import materialize

_RANGE_COLUMN = "_range"
_STEP_COLUMN = "_step"
_CARRY_COLUMN = "_carried"


class Ordering:
    """A globally sorted DataFrame to which order-dependent columns can be added.

    Each ``with_*`` method returns a new ordering; ``rows()`` ends the chain.
    """

    def __init__(
        self, ranges: DataFrame, extended: DataFrame, placed: bool = False
    ) -> None:
        self._ranges = ranges
        self._extended = extended
        self._placed = placed

    @classmethod
    def of(cls, df: DataFrame, *sort_cols: Column | str) -> Ordering:
        """Sort ``df`` by ``sort_cols``, which should leave no ties.

        Range boundaries are sampled, so the result is materialized to give later passes and
        retried tasks the same partitions.
        """
        ranges = materialize(
            df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumns(
                {
                    _RANGE_COLUMN: spark_partition_id(),
                    _STEP_COLUMN: monotonically_increasing_id(),
                }
            )
        )
        return cls(ranges, ranges)

    def rows(self) -> DataFrame:
        """Return the rows with all columns added so far."""
        return self._extended.drop(_RANGE_COLUMN, _STEP_COLUMN)

    def sorted_rows(self) -> DataFrame:
        """Return ``rows()`` in sorted order without a second global sort."""
        partitioned = (
            self._extended if self._placed else _repartition_by_range(self._extended)
        )
        return partitioned.sortWithinPartitions(_STEP_COLUMN).drop(
            _RANGE_COLUMN, _STEP_COLUMN
        )

    def overall(self, aggregate: Column) -> Column:
        """Return an aggregate over all rows as a scalar subquery."""
        return self._ranges.agg(aggregate).scalar()

    def with_tile(self, name: str, num_tiles: int) -> Ordering:
        """Add a global ``ntile(num_tiles)``; any remainder adds one row to each earlier tile."""
        sizes = self._ranges.groupBy(_RANGE_COLUMN).agg(
            count("*").alias("size"), F.min(_STEP_COLUMN).alias("first_step")
        )
        row_offset = F.sum("size").over(Window.orderBy(_RANGE_COLUMN)) - col("size")
        summary = sizes.select(
            _RANGE_COLUMN,
            (row_offset - col("first_step")).alias("_shift"),
            F.sum("size").over(Window.partitionBy()).alias("_count"),
        )
        tile = _tile(col(_STEP_COLUMN) + col("_shift"), col("_count"), num_tiles)
        # Safe to broadcast: one row per range, and no more ranges than shuffle partitions.
        tiled = self._extended.join(broadcast(summary), _RANGE_COLUMN).withColumn(
            name, tile
        )
        return Ordering(self._ranges, tiled.drop("_shift", "_count"), self._placed)

    def with_running(
        self,
        sums: Mapping[str, Column],
        previous: Mapping[str, Column] | None = None,
        within: Sequence[str] = (),
    ) -> Ordering:
        """Add running totals of ``sums`` and lagged values of ``previous`` per ``within`` group.

        Totals include the current row and treat null as 0. Summing 1 gives row numbers.
        """
        previous = previous or {}
        sums = {name: coalesce_zero(value) for name, value in sums.items()}
        summary = self._ranges.groupBy(_RANGE_COLUMN, *within).agg(
            *[F.sum(value).alias(name) for name, value in sums.items()],
            *[
                max_by(value, _STEP_COLUMN).alias(name)
                for name, value in previous.items()
            ],
        )
        summary_window = Window.partitionBy(*within).orderBy(_RANGE_COLUMN)
        local_window = _range_partition_window(within)
        running_window = local_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        is_first_row = row_number().over(local_window) == 1

        carry_cols, output_cols = {}, {}
        for name, value in sums.items():
            carry_cols[name] = F.sum(name).over(summary_window) - col(name)
            output_cols[name] = col(_CARRY_COLUMN)[name] + F.sum(value).over(
                running_window
            )
        for name, value in previous.items():
            carry_cols[name] = lag(name).over(summary_window)
            output_cols[name] = when(is_first_row, col(_CARRY_COLUMN)[name]).otherwise(
                lag(value).over(local_window)
            )
        return self._extend(summary, within, carry_cols, output_cols)

    def with_rank(
        self, name: str, value_col: str, within: Sequence[str] = ()
    ) -> Ordering:
        """Add ``rank()`` per group by ``value_col``, the leading sort column; ties share a rank."""
        ties = self._ranges.groupBy(
            _RANGE_COLUMN, *within, col(value_col).alias("_value")
        ).agg(count("*").alias("_tied"), F.min(_STEP_COLUMN).alias(_STEP_COLUMN))
        summary = ties.groupBy(_RANGE_COLUMN, *within).agg(
            F.sum("_tied").alias("_size"),
            max_by("_value", _STEP_COLUMN).alias("_last"),
            max_by("_tied", _STEP_COLUMN).alias("_tied"),
        )
        # A tied value can span several ranges, and is the last value in all but the final one.
        tie_window = Window.partitionBy(*within, "_last").orderBy(_RANGE_COLUMN)
        summary = summary.withColumn("_tied", F.sum("_tied").over(tie_window))
        summary_window = Window.partitionBy(*within).orderBy(_RANGE_COLUMN)
        carry_cols = {
            "ahead": F.sum("_size").over(summary_window) - col("_size"),
            "last": lag("_last").over(summary_window),
            "tied": lag("_tied", 1, 0).over(summary_window),
        }

        local_window = _range_partition_window(within)
        running_window = local_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        is_run_start = ~col(value_col).eqNullSafe(lag(value_col).over(local_window))
        local_rank = F.max(
            when(is_run_start, row_number().over(local_window)).otherwise(1)
        ).over(running_window)
        carry = col(_CARRY_COLUMN)
        preceding_ties = when(col(value_col).eqNullSafe(carry["last"]), carry["tied"])
        rank = carry["ahead"] + local_rank - coalesce_zero(preceding_ties)
        return self._extend(summary, within, carry_cols, {name: rank})

    def _extend(
        self,
        summary: DataFrame,
        within: Sequence[str],
        carry_cols: Mapping[str, Column],
        output_cols: Mapping[str, Column],
    ) -> Ordering:
        # Union the carry-over in as a row with a null step, which sorts first in its range and
        # group. Unlike a join, this keeps each range in its own partition.
        carry_rows = summary.select(
            _RANGE_COLUMN,
            *within,
            struct(*alias_columns(carry_cols)).alias(_CARRY_COLUMN),
        )
        df = (
            _repartition_by_range(
                self._extended.unionByName(carry_rows, allowMissingColumns=True)
            )
            .withColumn(
                _CARRY_COLUMN,
                first(_CARRY_COLUMN).over(_range_partition_window(within)),
            )
            .filter(col(_STEP_COLUMN).isNotNull())
        )
        return Ordering(
            self._ranges,
            df.withColumns(dict(output_cols)).drop(_CARRY_COLUMN),
            placed=True,
        )


def _repartition_by_range(df: DataFrame) -> DataFrame:
    return df.repartitionById(shuffle_partitions(df.sparkSession), _RANGE_COLUMN)


def _range_partition_window(within: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(_RANGE_COLUMN, *within).orderBy(_STEP_COLUMN)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, exact for all 64-bit values."""
    return call_function("div", dividend, divisor)


def _tile(row_index: Column, row_count: Column, num_tiles: int) -> Column:
    """Return the ntile for a zero-based ``row_index`` among ``row_count`` rows."""
    tile_size = integer_divide(row_count, lit(num_tiles))
    num_larger_tiles = row_count % num_tiles
    in_larger_tile = row_index < num_larger_tiles * (tile_size + 1)
    return 1 + when(in_larger_tile, integer_divide(row_index, tile_size + 1)).otherwise(
        integer_divide(row_index - num_larger_tiles, tile_size)
    )
