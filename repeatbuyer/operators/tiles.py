"""Exact NTILE over a whole table, without sorting or shuffling the table.

``ntile() OVER (ORDER BY ...)`` moves every row to a single partition. However, a row's tile depends
only on how its sort key compares with the few tile boundary keys. These are found with a selection
algorithm based on Floyd and Rivest (1975): each pass scans the table, counts exactly how many keys
lie below and inside a key range, and narrows the range using a fixed-size sample of its keys. Once
the whole range fits in the sample, the boundary key is looked up directly. Sampling affects only
the number of passes (one up to 50,000 rows, five for a hundred billion), never the result.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    from_json,
    get,
    inline,
    lit,
)

SAMPLE_SIZE = 50_000

# A key range extends this many standard deviations either side of the key's expected position.
_MARGIN_DEVIATIONS = 5
_SAMPLING_BUCKETS = 2**52

TileStarts = Callable[[int], Sequence[int]]


def equal_tiles(num_tiles: int) -> TileStarts:
    """Split like ``NTILE``: tile sizes differ by at most one, and larger tiles come first."""

    def get_start_offsets(row_count: int) -> list[int]:
        tile_size, remainder = divmod(row_count, num_tiles)
        return [tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles)]

    return get_start_offsets


def nulls_last(expr: str) -> str:
    """Cast a numeric SQL expression to double, replacing null with infinity so it sorts last."""
    return f"coalesce(double({expr}), double('Infinity'))"


def with_tiles(
    df: DataFrame,
    orderings: Mapping[str, str],
    starts: TileStarts,
    tie_break: str,
    group: str | None = None,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Add a 1-based tile number column for each ordering.

    Args:
        df: A stored or materialised DataFrame; it is scanned once per pass.
        orderings: Maps each new column to a numeric SQL sort expression (ascending, nulls last).
        starts: Maps a row count to the 0-based start offset of each tile after the first.
        tie_break: A string or integer column that breaks ties; must be unique within a group.
        group: A low-cardinality, non-null column; each group is tiled independently.
        sample_size: The number of keys per key range that one task is expected to hold.
    """
    group_sizes, group_index = _index_groups(df, group)
    positions = [
        [start for start in starts(size) if start < size] for size in group_sizes
    ]
    sort_exprs = [nulls_last(expr) for expr in orderings.values()]
    indexed_df = df.withColumn("_slot", group_index)
    keys_df = indexed_df.selectExpr(
        "_slot AS slot",
        f"array({', '.join(sort_exprs)}) AS values",
        f"{tie_break} AS tie",
    )
    boundary_keys = _select_keys(
        keys_df, group_sizes, len(sort_exprs), positions, sample_size
    )

    def build_tile_expr(order_index: int, sort_expr: str) -> Column:
        key = f"struct({sort_expr} AS value, {tie_break} AS tie)"
        boundary_indices = range(max(map(len, positions), default=0))
        indicators = (
            f"if({key} >= get(_first_keys[_slot][{order_index}], {i}), 1, 0)"
            for i in boundary_indices
        )
        return F.expr(" + ".join(["1L", *indicators]))

    boundaries_literal = _typed_literal(
        boundary_keys, f"array<array<array<{_key_type(keys_df)}>>>"
    )
    return (
        indexed_df.withColumn("_first_keys", boundaries_literal)
        .withColumns(
            {
                name: build_tile_expr(i, sort_exprs[i])
                for i, name in enumerate(orderings)
            }
        )
        .drop("_slot", "_first_keys")
    )


class _KeyRange(NamedTuple):
    """An inclusive range of sort keys for one group and ordering."""

    slot: int
    order: int
    expected_rows: float
    low: Row | None = None
    high: Row | None = None


def _index_groups(df: DataFrame, group: str | None) -> tuple[list[int], Column]:
    """Return the group sizes and an expression for each row's 0-based group index (``slot``)."""
    if group is None:
        return [df.count()], lit(0)
    group_sizes = dict(df.groupBy(group).count().collect())
    group_values = _typed_literal(
        list(group_sizes), f"array<{df.schema[group].dataType.simpleString()}>"
    )
    return list(group_sizes.values()), (
        array_position(group_values, col(group)) - 1
    ).cast("int")


def _select_keys(
    keys_df: DataFrame,
    group_sizes: Sequence[int],
    num_orderings: int,
    positions: Sequence[Sequence[int]],
    sample_size: int,
) -> list[list[list[dict]]]:
    """For each group and ordering, find the sort keys at the group's 0-based ``positions``."""
    found_keys = {}
    pending = {
        _KeyRange(slot, order, size): positions[slot]
        for slot, size in enumerate(group_sizes)
        for order in range(num_orderings)
        if positions[slot]
    }
    seeds = count()
    while pending:
        key_ranges = list(pending)
        next_pending = defaultdict(list)
        for result in _narrow_key_ranges(
            keys_df, pending, sample_size, next(seeds)
        ).collect():
            old_range = key_ranges[result.bracket]
            if result.key is not None:
                found_keys[old_range.slot, old_range.order, result.position] = (
                    result.key.asDict()
                )
            elif result.missed:
                next_pending[
                    _KeyRange(
                        old_range.slot, old_range.order, group_sizes[old_range.slot]
                    )
                ].append(result.position)
            else:
                low = result.low or old_range.low
                high = result.high or old_range.high
                new_range = _KeyRange(
                    old_range.slot, old_range.order, result.expected_rows, low, high
                )
                next_pending[new_range].append(result.position)
        pending = next_pending
    return [
        [
            [found_keys[slot, order, position] for position in group_positions]
            for order in range(num_orderings)
        ]
        for slot, group_positions in enumerate(positions)
    ]


def _narrow_key_ranges(
    keys_df: DataFrame,
    positions_by_range: Mapping[_KeyRange, Sequence[int]],
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Run one pass, returning a row per position with its key, a narrower range or a miss flag."""
    positions = get(
        _typed_literal(list(positions_by_range.values()), "array<array<bigint>>"),
        "bracket",
    )
    return (
        _count_and_sample_ranges(keys_df, list(positions_by_range), sample_size, seed)
        .withColumn("position", explode(positions))
        .selectExpr(
            "*",
            "position - below AS rank",
            "size(sample) AS drawn",
            "try_divide(rank, inside) * drawn AS centre",
            f"{_MARGIN_DEVIATIONS} * sqrt(drawn) / 2 AS margin",
        )
        .selectExpr(
            "bracket",
            "position",
            "rank < 0 OR rank >= inside OR drawn = 0 AS missed",
            "if(drawn = inside, get(sample, try_cast(rank AS int)), NULL) AS key",
            "get(sample, try_cast(floor(centre - margin) AS int)) AS low",
            "get(sample, try_cast(ceil(centre + margin) AS int)) AS high",
            "inside * least(1, try_divide(2 * margin + 2, drawn)) AS expected_rows",
        )
    )


def _count_and_sample_ranges(
    keys_df: DataFrame, key_ranges: Sequence[_KeyRange], sample_size: int, seed: int
) -> DataFrame:
    """Count the keys ``below`` and ``inside`` each range, with a sorted ``sample`` of the latter."""
    ranges_by_group = [
        [] for _ in range(max(key_range.slot for key_range in key_ranges) + 1)
    ]
    for range_index, key_range in enumerate(key_ranges):
        ranges_by_group[key_range.slot].append(
            {
                "bracket": range_index,
                "order": key_range.order,
                "rate": _sampling_rate(key_range.expected_rows, sample_size),
                "low": key_range.low and key_range.low.asDict(),
                "high": key_range.high and key_range.high.asDict(),
            }
        )
    key_type = _key_type(keys_df)
    range_type = (
        f"struct<bracket:int, order:int, rate:double, low:{key_type}, high:{key_type}>"
    )
    group_ranges = get(
        _typed_literal(ranges_by_group, f"array<array<{range_type}>>"), "slot"
    )
    return (
        keys_df.select("values", "tie", inline(group_ranges))
        .selectExpr("*", "values[order] AS value")
        .filter(
            "high IS NULL OR value < high.value OR value = high.value AND tie <= high.tie"
        )
        .selectExpr(
            "bracket",
            "(value < low.value OR value = low.value AND tie < low.tie) IS TRUE AS is_below",
            f"NOT is_below AND pmod(xxhash64('tiles', {seed}, tie), {_SAMPLING_BUCKETS}) < rate * {_SAMPLING_BUCKETS} "
            "AS is_drawn",
            "if(is_drawn, value, NULL) AS value",
            "if(is_drawn, tie, NULL) AS tie",
        )
        # Unsampled keys are null and aggregate together here, so only the sample is collected.
        .groupBy("bracket", "is_below", "value", "tie")
        .count()
        .groupBy("bracket")
        .agg(
            F.expr("sum(if(is_below, count, 0)) AS below"),
            F.expr("sum(if(is_below, 0, count)) AS inside"),
            F.expr(
                "sort_array(collect_list(if(value IS NULL, NULL, (value, tie)))) AS sample"
            ),
        )
    )


def _sampling_rate(row_count: float, sample_size: int) -> float:
    """Return 1 if all keys fit in the sample; otherwise sample at most the next range's size."""
    if row_count <= sample_size:
        return 1.0
    return min(sample_size, (_MARGIN_DEVIATIONS * row_count) ** (2 / 3)) / row_count


def _key_type(keys_df: DataFrame) -> str:
    return f"struct<value:double, tie:{keys_df.schema['tie'].dataType.simpleString()}>"


def _typed_literal(value: Any, schema: str) -> Column:
    """Convert nested lists and dicts to a single literal with the given schema."""
    return from_json(lit(json.dumps(value, default=str)), schema)
