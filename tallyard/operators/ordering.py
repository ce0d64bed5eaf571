"""Order-dependent operations that avoid moving a table, or one large group, to a single task.

Rows are range-partitioned into consecutive blocks of similar size. Each block is processed
independently, and only one small summary per block is shared across block boundaries.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.columns import ColumnOrName
from tallyard.operators.joins import join_null_safe
from tallyard.session import shuffle_partitions
from tallyard.workspace import checkpoint_df

BLOCK_COLUMN = "_block"
_CARRIED_COLUMN = "_is_carried"
_DELAY_COLUMN = "_delay"

Measures = Mapping[str, Callable[[ColumnOrName], Column]]

# monotonically_increasing_id stores the row index within its partition in this many low bits.
_ROW_BITS = 33
_BLOCKS_PER_TASK = 2
_SAMPLES_PER_BLOCK = 40


def assign_range_blocks(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``BLOCK_COLUMN``, a block index that is non-decreasing when sorted by ``order``.

    Ties are broken by input partition, so even a large set of duplicates is split. Block
    boundaries are resampled for each action, so checkpoint the result before reusing it.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .withColumn(BLOCK_COLUMN, F.spark_partition_id())
        .drop("_origin")
    )


def repartition_by_block(blocks: DataFrame) -> DataFrame:
    """Repartition by block id for a window over ``BLOCK_COLUMN``, avoiding hash collisions."""
    return blocks.repartitionById(shuffle_partitions(blocks.sparkSession), BLOCK_COLUMN)


def with_global_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], out: str = "list_position"
) -> DataFrame:
    """Add a gapless, 1-based global row number by ``order``. Ties get consecutive numbers."""
    row_in_block = F.monotonically_increasing_id() % (1 << _ROW_BITS)
    blocks = checkpoint_df(
        assign_range_blocks(df, order)
        .sortWithinPartitions(*order)
        .withColumn(out, row_in_block)
    )
    sizes = dict(blocks.groupBy(BLOCK_COLUMN).count().collect())
    offsets = accumulate(
        (sizes.get(block, 0) for block in range(max(sizes, default=0))), initial=1
    )
    return blocks.withColumn(
        out, F.get(F.lit(list(offsets)), BLOCK_COLUMN) + F.col(out)
    ).drop(BLOCK_COLUMN)


def running_total(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value: str, out: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row.

    Rows tied on ``order`` are accumulated one at a time in arbitrary order. Nulls count as zero.
    """
    blocks = checkpoint_df(assign_range_blocks(df, [*by, *order]))
    group_window = Window.partitionBy(*by).orderBy(BLOCK_COLUMN)
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    # Only a block's first group can continue from an earlier block: at most one offset per block.
    offsets = (
        blocks.groupBy(*by, BLOCK_COLUMN)
        .agg(F.sum(value).alias("_total"))
        .select(
            *by, BLOCK_COLUMN, F.sum("_total").over(preceding_blocks).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    block_window = Window.partitionBy(*by, BLOCK_COLUMN).orderBy(*order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_totals = repartition_by_block(blocks).withColumn(
        out, F.sum(value).over(running_window)
    )
    return (
        join_null_safe(local_totals, F.broadcast(offsets), [*by, BLOCK_COLUMN], "left")
        .withColumn(out, F.zeroifnull(out) + F.zeroifnull("_carried"))
        .drop(BLOCK_COLUMN, "_carried")
    )


class GroupRangePartitioner:
    """Range-partition groups that are too large for one task into blocks by ``order``.

    Boundaries come from a small sample and affect only load balancing, never the results.
    A row's ``BLOCK_COLUMN`` is derived from its own values, so a window over group and block needs
    a single shuffle, and different tables can be partitioned with the same boundaries.
    """

    def __init__(self, df: DataFrame, by: Sequence[str], order: Sequence[str]):
        self._by, self._order = list(by), list(order)
        num_blocks = _BLOCKS_PER_TASK * shuffle_partitions(df.sparkSession)
        sample_fraction = (
            num_blocks * _SAMPLES_PER_BLOCK / (df.agg(F.count("*")).scalar() + 1)
        )
        sorted_keys = F.array_sort(F.collect_list("_place"))
        boundaries = F.filter(
            sorted_keys, lambda _, i: (i + 1) % _SAMPLES_PER_BLOCK == 0
        )
        # There are only about ``num_blocks`` boundaries across all groups, so collecting is safe.
        boundaries_df = (
            df.select(
                *by,
                self._place(split_ties=True).alias("_place"),
                F.rand(0).alias("_draw"),
            )
            .filter(F.col("_draw") < sample_fraction)
            .groupBy(*by)
            .agg(boundaries.alias("_cuts"))
            .filter(F.size("_cuts") > 0)
        )
        arrow_table = boundaries_df.toArrow()
        self._cuts = df.sparkSession.createDataFrame(arrow_table, boundaries_df.schema)
        self._most_cuts = max(map(len, arrow_table["_cuts"]), default=0)

    def apply(self, df: DataFrame, split_ties: bool = True) -> DataFrame:
        """Add ``BLOCK_COLUMN``, the number of boundaries at or before the row's sort key.

        If ``split_ties`` is set, ties are broken by input partition.
        """
        rows = join_null_safe(df, F.broadcast(self._cuts), self._by, "left")
        rows = rows.withColumns(
            {"_place": self._place(split_ties), BLOCK_COLUMN: F.lit(0)}
        )
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate = F.col(BLOCK_COLUMN) + (1 << bit)
            at_or_after = F.get("_cuts", candidate - 1) <= F.col("_place")
            rows = rows.withColumn(
                BLOCK_COLUMN,
                F.when(at_or_after, candidate).otherwise(F.col(BLOCK_COLUMN)),
            )
        return rows.drop("_cuts", "_place")

    def sweep(
        self,
        steps: DataFrame,
        measures: Measures,
        probes: DataFrame | None = None,
        delays: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Union ``steps`` and ``probes`` and compute a running aggregate of each measure.

        ``measures`` maps columns of ``steps`` to ``F.sum``, ``F.min`` or ``F.max``. Steps must not
        tie, and the order columns must be non-null. Each block's initial state depends only on
        the steps, so the probes are shuffled only once.

        ``delays`` maps labels to positive offsets and requires a single integer order column. Each
        measure then produces ``{measure}_{label}``, its aggregate over the steps that precede the
        row by at least that offset. In this mode, steps may tie.
        """
        steps = self.apply(steps, split_ties=False)
        block_keys = [*self._by, BLOCK_COLUMN]
        if delays:
            timeline = self._delayed_line(steps, measures, delays.values())
        else:
            initial_states = self._openings(self._cuts, steps, self._by, measures)
            timeline = steps.unionByName(initial_states, allowMissingColumns=True)
        if probes is not None:
            timeline = self.apply(probes).unionByName(
                timeline, allowMissingColumns=True
            )

        block_window = Window.partitionBy(*block_keys).orderBy(*self._order)
        if delays:
            # Repartition first, or the window would shuffle a copy of each measure for each delay.
            timeline = timeline.repartition(*block_keys).sortWithinPartitions(
                *block_keys, *self._order
            )
            running_aggs = {
                f"{name}_{label}": agg_fn(
                    F.when(
                        F.isnull(_DELAY_COLUMN) | (F.col(_DELAY_COLUMN) == delay),
                        F.col(name),
                    )
                ).over(block_window.rangeBetween(Window.unboundedPreceding, -delay))
                for label, delay in delays.items()
                for name, agg_fn in measures.items()
            }
        else:
            running_window = block_window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            running_aggs = {
                name: agg_fn(name).over(running_window)
                for name, agg_fn in measures.items()
            }
        return (
            timeline.withColumns(running_aggs)
            .filter(F.isnull(_CARRIED_COLUMN))
            .drop(_CARRIED_COLUMN, _DELAY_COLUMN, BLOCK_COLUMN)
        )

    def _delayed_line(
        self, steps: DataFrame, measures: Measures, delays: Iterable[int]
    ) -> DataFrame:
        """Union the steps with carry-over rows from earlier blocks, tagged by ``_DELAY_COLUMN``.

        A step is replicated only if its delayed position falls in a later block, and only to
        that block.
        """
        (order_col,) = self._order
        delay_keys = [*self._by, _DELAY_COLUMN]
        exploded_delay = F.explode(F.lit(sorted(set(delays))))
        steps = steps.withColumnRenamed(BLOCK_COLUMN, "_home")
        delayed_steps = (
            join_null_safe(steps, F.broadcast(self._cuts), self._by, "left_semi")
            .withColumn(_DELAY_COLUMN, exploded_delay)
            .withColumn(order_col, F.col(order_col) + F.col(_DELAY_COLUMN))
            .transform(self.apply, split_ties=False)
        )
        # Filter with explode: a predicate would be pushed down into the binary search for the
        # block, and the expression would triple in size at each level.
        crosses_boundary = F.explode(
            F.when(F.col(BLOCK_COLUMN) > F.col("_home"), F.array(F.lit(True)))
        )
        cross_block_steps = (
            delayed_steps.withColumn(_CARRIED_COLUMN, crosses_boundary)
            .withColumn(order_col, F.col(order_col) - F.col(_DELAY_COLUMN))
            .transform(
                _aggregate_measures,
                [*delay_keys, BLOCK_COLUMN, order_col, _CARRIED_COLUMN],
                measures,
            )
        )
        initial_states = self._openings(
            self._cuts.withColumn(_DELAY_COLUMN, exploded_delay),
            delayed_steps,
            delay_keys,
            measures,
        )
        # Ties are split across blocks. Those moved out of their original block already count as
        # cross-block steps, so give their own rows a non-matching delay to avoid double counting.
        return (
            self.apply(steps)
            .withColumn(_DELAY_COLUMN, F.when(F.col(BLOCK_COLUMN) > F.col("_home"), 0))
            .drop("_home")
            .unionByName(cross_block_steps, allowMissingColumns=True)
            .unionByName(initial_states, allowMissingColumns=True)
        )

    @staticmethod
    def _openings(
        boundaries: DataFrame, steps: DataFrame, by: Sequence[str], measures: Measures
    ) -> DataFrame:
        """Return one row per block of each split group, aggregating all preceding blocks."""
        block_keys = [*by, BLOCK_COLUMN]
        block_index = F.explode(F.sequence(F.lit(0), F.size("_cuts"))).alias(
            BLOCK_COLUMN
        )
        preceding_blocks = (
            Window.partitionBy(*by)
            .orderBy(BLOCK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            boundaries.select(*by, block_index, F.lit(True).alias(_CARRIED_COLUMN))
            .transform(
                join_null_safe,
                _aggregate_measures(steps, block_keys, measures),
                block_keys,
                "left",
            )
            .withColumns(
                {
                    name: agg_fn(name).over(preceding_blocks)
                    for name, agg_fn in measures.items()
                }
            )
        )

    def _place(self, split_ties: bool) -> Column:
        tiebreaker = F.spark_partition_id() if split_ties else F.lit(0)
        return F.struct(*self._order, tiebreaker.alias("_origin"))


def _aggregate_measures(
    steps: DataFrame, by: Sequence[str], measures: Measures
) -> DataFrame:
    return steps.groupBy(*by).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in measures.items())
    )
