"""Lag, lead and running sums over groups too large for one task.

A window function processes each group in one task. Here, large groups are range-partitioned into
slices at sampled boundaries, windows run per slice, and a table with one row per slice propagates
values across boundaries. Small groups are not split and cost the same as a plain window.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from estatelake.scaling.sizing import shuffle_partition_count

SLICE = "_slice"
SAMPLES_PER_SLICE = 32
MIN_SLICE_ROWS = 5_000
MAX_BOUNDARIES = 10_000
CROSS_SLICE_WINDOW = f"PARTITION BY _slice_id.keys ORDER BY _slice_id.{SLICE}"
CUMULATIVE_FRAME_PREFIX = "ROWS BETWEEN UNBOUNDED PRECEDING AND"


@dataclass(frozen=True)
class _Stitch:
    """SQL expressions for window columns that span slice boundaries.

    Each slice is aggregated to `summaries`, from which the `carried` values are derived in order.
    `combined` then merges each row's `within_slice` values with its slice's `_carried` values.
    """

    summaries: list[str]
    carried: dict[str, str]
    within_slice: dict[str, str]
    combined: dict[str, str]

    def __add__(self, other: "_Stitch") -> "_Stitch":
        return _Stitch(
            self.summaries + other.summaries,
            self.carried | other.carried,
            self.within_slice | other.within_slice,
            self.combined | other.combined,
        )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by `order`, which must have no ties.

    Column `_slice` holds the slice index for groups that were split and is null otherwise.
    There are at most `2 * MAX_BOUNDARIES` slices, which bounds the size of every broadcast below.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        min_slice_rows: int = MIN_SLICE_ROWS,
    ) -> "OrderedGroups":
        """Split `df` into slices, treating it as a single group if `keys` is empty.

        `order` must name numeric or string columns. `df` is scanned several times, so pass a
        stored or checkpointed table.
        """
        group_hash = f"xxhash64({', '.join(keys)})" if keys else "0L"
        sort_key = f"struct({group_hash} AS _group, {', '.join(order)})"
        sliced_df = df.withColumn(SLICE, _slice_index(df, sort_key, min_slice_rows))
        return cls(sliced_df, tuple(keys), tuple(order))

    def with_neighbours(self, *columns: str) -> "OrderedGroups":
        """Add the lag and lead of `columns` as structs `previous` and `next`, null at group ends."""
        return self._stitch(self._neighbours(columns))

    def with_runs(
        self, output_col: str, value_col: str, *columns: str
    ) -> "OrderedGroups":
        """Number each group's runs of consecutive equal `value_col` values from 1 in `output_col`.

        Also adds the lag and lead of `value_col` and `columns`, as in `with_neighbours`.
        """
        change_flag = f"int(lag(struct({value_col})) OVER ({self._inside}) != struct({value_col}))"
        flagged_groups = replace(
            self,
            rows=self.rows.withColumn(
                output_col, F.expr(f"coalesce({change_flag}, 0)")
            ),
        )
        run_numbering = _Stitch(
            summaries=[f"sum({output_col}) AS changes"],
            carried={
                "opens": f"int(before IS NULL OR before.{value_col} IS DISTINCT FROM head.{value_col})",
                "first_run": f"sum(opens + changes) OVER ({CROSS_SLICE_WINDOW} {CUMULATIVE_FRAME_PREFIX} CURRENT ROW) - changes",
            },
            within_slice={
                output_col: f"sum({output_col}) OVER ({self._inside} {CUMULATIVE_FRAME_PREFIX} CURRENT ROW)"
            },
            combined={output_col: f"{output_col} + coalesce(_carried.first_run, 1)"},
        )
        return flagged_groups._stitch(
            self._neighbours([value_col, *columns]) + run_numbering
        )

    def with_running_sum(self, output_col: str, value_expr: str) -> "OrderedGroups":
        """Add `output_col`, the per-group running sum of the SQL expression `value_expr`."""
        running_sum = _Stitch(
            summaries=[f"sum({value_expr}) AS total"],
            carried={
                "earlier": f"sum(total) OVER ({CROSS_SLICE_WINDOW} {CUMULATIVE_FRAME_PREFIX} 1 PRECEDING)"
            },
            within_slice={
                output_col: f"sum({value_expr}) OVER ({self._inside} {CUMULATIVE_FRAME_PREFIX} CURRENT ROW)"
            },
            combined={output_col: f"{output_col} + coalesce(_carried.earlier, 0)"},
        )
        return self._stitch(running_sum)

    def to_frame(self) -> DataFrame:
        """Return the DataFrame with the added columns, dropping the slice index."""
        return self.rows.drop(SLICE)

    @property
    def _inside(self) -> str:
        return f"PARTITION BY {', '.join([*self.keys, SLICE])} ORDER BY {', '.join(self.order)}"

    def _neighbours(self, columns: Sequence[str]) -> _Stitch:
        row_struct = f"struct({', '.join(columns)})"
        sort_key = f"struct({', '.join(self.order)})"
        return _Stitch(
            summaries=[
                f"min_by({row_struct}, {sort_key}) AS head",
                f"max_by({row_struct}, {sort_key}) AS tail",
            ],
            carried={
                "before": f"lag(tail) OVER ({CROSS_SLICE_WINDOW})",
                "after": f"lead(head) OVER ({CROSS_SLICE_WINDOW})",
            },
            within_slice={
                "previous": f"lag({row_struct}) OVER ({self._inside})",
                "next": f"lead({row_struct}) OVER ({self._inside})",
            },
            combined={
                "previous": "coalesce(previous, _carried.before)",
                "next": "coalesce(next, _carried.after)",
            },
        )

    def _stitch(self, spec: _Stitch) -> "OrderedGroups":
        """Combine per-slice window results with values carried from the group's other slices."""
        group_key = f"struct({', '.join(self.keys) or 0})"
        # Use a struct as a null-safe join key: structs with null fields still match.
        slice_id = f"struct({group_key} AS keys, {SLICE}) AS _slice_id"
        summary_df = (
            self.rows.filter(f"{SLICE} IS NOT NULL")
            .groupBy(F.expr(slice_id))
            .agg(*map(F.expr, spec.summaries))
        )
        for name, sql in spec.carried.items():
            summary_df = summary_df.selectExpr("*", f"{sql} AS {name}")
        carried_struct = f"struct({', '.join(spec.carried)}) AS _carried"
        combined_df = (
            self.rows.withColumns(
                {name: F.expr(sql) for name, sql in spec.within_slice.items()}
            )
            .selectExpr("*", slice_id)
            .join(
                F.broadcast(summary_df.selectExpr("_slice_id", carried_struct)),
                "_slice_id",
                "left",
            )
            .withColumns({name: F.expr(sql) for name, sql in spec.combined.items()})
        )
        return replace(self, rows=combined_df.drop("_slice_id", "_carried"))


def number_rows(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 1-based row number to a stored or checkpointed table, ascending by `order`."""
    single_group = OrderedGroups.of(df, [], order, min_slice_rows=1)
    return single_group.with_running_sum(output_col, "1").to_frame()


def _sample_range_boundaries(sort_keys_df: DataFrame, min_slice_rows: int) -> list[Row]:
    """Return at most `MAX_BOUNDARIES` ascending range boundaries, serialised in `json`.

    Within each group, every `SAMPLES_PER_SLICE`-th sampled sort key becomes a boundary.
    """
    row_count = sort_keys_df.count()
    num_slices = min(
        4 * shuffle_partition_count(sort_keys_df.sparkSession),
        MAX_BOUNDARIES // 2,
        row_count // min_slice_rows,
    )
    sample_size = num_slices * SAMPLES_PER_SLICE
    row_number_expr = (
        "row_number() OVER (PARTITION BY position._group ORDER BY position)"
    )
    return (
        sort_keys_df.sample(min(1.0, sample_size / max(row_count, 1)), seed=0)
        .orderBy("position")
        .limit(2 * sample_size)
        .selectExpr(
            "position", f"{row_number_expr} % {SAMPLES_PER_SLICE} = 0 AS is_cut"
        )
        .filter("is_cut")
        .orderBy("position")
        .selectExpr("position._group AS group", "to_json(position) AS json")
        .collect()
    )


def _slice_index(df: DataFrame, sort_key: str, min_slice_rows: int) -> Column:
    """Return the number of boundaries at or before each row, or null if its group has none."""
    sort_keys_df = df.selectExpr(f"{sort_key} AS position")
    boundaries = _sample_range_boundaries(sort_keys_df, min_slice_rows)
    if not boundaries:
        return F.lit(None).cast("int")

    boundaries_json = f"[{','.join(boundary.json for boundary in boundaries)}]"
    boundary_array = F.from_json(
        F.lit(boundaries_json), ArrayType(sort_keys_df.schema[0].dataType)
    )
    step_sizes = F.lit(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            next_index = index + step
            return F.when(
                F.try_element_at(boundary_array, next_index) <= target, next_index
            ).otherwise(index)

        return F.aggregate(step_sizes, F.lit(0), advance)

    is_split_group = F.expr(f"{sort_key}._group").isin(
        {boundary.group for boundary in boundaries}
    )
    return F.when(
        is_split_group, F.transform(F.expr(f"array({sort_key})"), binary_search)[0]
    )
