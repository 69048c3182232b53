"""Exact order statistics (k-th smallest values), without sorting or shuffling the input rows.

Spark's exact `percentile` holds every distinct value of a group in one buffer. Here each pass is a
hash aggregate that builds a histogram with a bounded number of cells (bins). The next pass splits
only the cell containing a requested rank, until it holds one distinct value. Regardless of table
size, counts and codes take one scan, continuous values two, and values in a narrow range three:
once few enough rows remain, they are cached for any further passes.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from tidyacre.functions.columns import double_sql
from tidyacre.session import create_local_df
from tidyacre.sources.workspace import cached

# Maximum number of histogram cells collected to the driver per pass, regardless of table size.
MAX_CELLS = 1_000_000
# A bracket is split into equal-width cells, or into its distinct values once it is small enough.
CELLS_PER_BRACKET = 512
MAX_LISTED_VALUES = 16_384
# Rows within the brackets are cached only once they are at most this fraction of all rows.
MAX_CACHED_FRACTION = 0.04


class TooManyGroups(ValueError):
    """Raised when the combined histograms of all groups exceed `MAX_CELLS`."""


@dataclass
class RankedValues:
    """A group's row count and its values at the requested zero-based ranks."""

    count: int
    at: dict[int, float] = field(default_factory=dict)


class _Cell(NamedTuple):
    low: float
    high: float
    size: int


class _Bracket(NamedTuple):
    """A histogram cell containing requested ranks, with the number of group values below it."""

    group: tuple
    cell: _Cell
    below: int
    ranks: list[int]


def order_statistics(
    values: DataFrame,
    keys: Sequence[str],
    get_ranks: Callable[[int], Iterable[int]],
    initial_guesses: Sequence[float] = (0.0,),
) -> dict[tuple, RankedValues]:
    """Return each group's values at the ranks given by `get_ranks(count)`.

    `values` must have the keys and a DOUBLE or BIGINT column `value`, all without null or NaN. It
    is scanned once per pass and must be deterministic. Without keys, the only group is `()`.

    First-pass cells are narrowest around `initial_guesses`, a short sequence of finite numbers.
    Guesses close to the requested values save passes, but the result is always exact.
    """
    results: dict[tuple, RankedValues] = {}
    brackets: list[_Bracket] = []
    cell_exprs = [
        _leading_bits_sql(f"(double(value) - {double_sql(x)})") for x in initial_guesses
    ]
    for group, cells in _count_cells(values, keys, cell_exprs, bounded=not keys):
        count = sum(cell.size for cell in cells)
        results[group] = RankedValues(count)
        brackets += _locate_ranks(group, cells, 0, get_ranks(count))

    max_cached_rows = MAX_CACHED_FRACTION * sum(
        result.count for result in results.values()
    )
    batch_size = max(MAX_CELLS // (CELLS_PER_BRACKET + 1), 1)
    with ExitStack() as stack:
        cached_df = None
        while unresolved := _resolve_brackets(brackets, results):
            sizes = [bracket.cell.size for bracket in unresolved]
            if (
                cached_df is None
                and max(sizes) > MAX_LISTED_VALUES
                and sum(sizes) <= max_cached_rows
            ):
                filtered_df = _filter_to_brackets(values, keys, unresolved).select(
                    *keys, "value"
                )
                values = cached_df = stack.enter_context(cached(filtered_df))
            brackets = [
                sub_bracket
                for start in range(0, len(unresolved), batch_size)
                for sub_bracket in _narrow(
                    values, keys, unresolved[start : start + batch_size]
                )
            ]
    return results


def _leading_bits_sql(expr: str) -> str:
    """Build SQL that rounds a double to eight significant bits using Veltkamp splitting.

    This preserves order and gives 128 cells per power of two. Casting to single precision first
    limits the exponent range; infinities get their own cells.
    """
    clamped = f"double(float(least(greatest({expr}, -1e38D), 1e38D)))"
    scaled = f"{clamped} * {2**45 + 1}D"
    return f"if(abs({expr}) = double('inf'), {expr}, {scaled} - ({scaled} - {clamped}))"


def _resolve_brackets(
    brackets: list[_Bracket], results: dict[tuple, RankedValues]
) -> list[_Bracket]:
    """Record values determined by bracket bounds in `results`; return the unresolved brackets."""
    unresolved = []
    for bracket in brackets:
        cell = bracket.cell
        resolved = results[bracket.group].at
        for rank in bracket.ranks:
            if cell.low == cell.high or rank == bracket.below:
                resolved[rank] = cell.low
            elif rank == bracket.below + cell.size - 1:
                resolved[rank] = cell.high
        if not resolved.keys() >= set(bracket.ranks):
            unresolved.append(bracket)
    return unresolved


def _narrow(
    values: DataFrame, keys: Sequence[str], brackets: list[_Bracket]
) -> list[_Bracket]:
    """Split each bracket into cells and return those containing its ranks as new brackets."""
    max_listed = min(MAX_LISTED_VALUES, MAX_CELLS // len(brackets))
    equal_width_expr = f"floor((value - _low) / (_high - _low) * {CELLS_PER_BRACKET})"
    cell_expr = f"if(_size <= {max_listed}, value, {equal_width_expr})"
    filtered_df = _filter_to_brackets(values, keys, brackets)
    histograms = dict(
        _count_cells(filtered_df, ["_bracket"], [cell_expr], bounded=True)
    )
    sub_brackets = []
    for index, bracket in enumerate(brackets):
        cells = histograms.get((index,), [])
        if sum(cell.size for cell in cells) != bracket.cell.size:
            raise RuntimeError(
                "the input changed between two passes; materialise it first"
            )
        sub_brackets += _locate_ranks(
            bracket.group, cells, bracket.below, bracket.ranks
        )
    return sub_brackets


def _filter_to_brackets(
    values: DataFrame, keys: Sequence[str], brackets: list[_Bracket]
) -> DataFrame:
    """Filter to values within a bracket, adding that bracket's index, bounds and size."""
    dtype = values.schema["value"].dataType
    schema = StructType([values.schema[name] for name in keys])
    schema.add("_low", dtype).add("_high", dtype).add("_size", "long").add(
        "_bracket", "integer"
    )
    rows = (
        (*bracket.group, *bracket.cell, index) for index, bracket in enumerate(brackets)
    )
    if keys:
        bounds = broadcast(create_local_df(values.sparkSession, rows, schema))
        candidates = values.join(bounds, list(keys))
    else:
        structs = ", ".join(
            "struct(" + ", ".join(f"'{v!r}'" for v in row) + ")" for row in rows
        )
        candidates = values.selectExpr(
            "value", f"inline(CAST(array({structs}) AS ARRAY<{schema.simpleString()}>))"
        )
    return candidates.filter("value >= _low AND value <= _high")


def _count_cells(
    values: DataFrame, keys: Sequence[str], cell_exprs: Sequence[str], bounded: bool
) -> Iterator[tuple[tuple, list[_Cell]]]:
    """Return each group's non-empty cells in ascending order; check `MAX_CELLS` unless `bounded`.

    Cells are formed by grouping on `cell_exprs`, SQL expressions non-decreasing in `value`.
    """
    histogram = (
        values.groupBy(*keys, *map(F.expr, cell_exprs))
        .agg(
            F.expr("min(value) AS _min"),
            F.expr("max(value) AS _max"),
            F.expr("count(*) AS _n"),
        )
        .select(*keys, "_min", "_max", "_n")
    )
    table: pa.Table = (
        histogram if bounded else histogram.limit(MAX_CELLS + 1)
    ).toArrow()
    if not bounded and table.num_rows > MAX_CELLS:
        raise TooManyGroups(f"the groups occupy more than {MAX_CELLS} cells")
    cells_by_group = defaultdict(list)
    for row in zip(*(column.to_pylist() for column in table.columns)):
        cells_by_group[row[:-3]].append(_Cell(*row[-3:]))
    return ((group, sorted(cells)) for group, cells in cells_by_group.items())


def _locate_ranks(
    group: tuple, cells: list[_Cell], offset: int, ranks: Iterable[int]
) -> list[_Bracket]:
    starts = list(accumulate((cell.size for cell in cells), initial=offset))
    ranks_by_cell = defaultdict(list)
    for rank in set(ranks):
        ranks_by_cell[bisect_right(starts, rank) - 1].append(rank)
    return [
        _Bracket(group, cells[i], starts[i], cell_ranks)
        for i, cell_ranks in ranks_by_cell.items()
    ]
