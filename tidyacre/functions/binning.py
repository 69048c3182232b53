"""Right-closed binning. MLlib's `Bucketizer` is unsuitable because its bins are left-closed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit

from tidyacre.functions.columns import double_sql, quote


@dataclass(frozen=True)
class Bins:
    """Labelled bins `(edges[i], edges[i + 1]]`. Missing and out-of-range values map to null.

    With `include_lowest`, the first bin also includes its lower edge.
    """

    edges: Sequence[float]
    labels: Sequence[Any]
    include_lowest: bool = False

    def __post_init__(self) -> None:
        if not self.labels or len(self.edges) != len(self.labels) + 1:
            raise ValueError(
                f"{len(self.edges)} edges cannot bound {len(self.labels)} bins"
            )
        if any(low > high for low, high in pairwise(self.edges)):
            raise ValueError(f"bin edges must not decrease: {list(self.edges)}")

    @classmethod
    def intervals(cls, edges: Sequence[float]) -> Bins:
        """Create bins labelled in interval notation, such as `(0.2, 4.0]`."""
        return cls(
            edges, [f"({float(low)}, {float(high)}]" for low, high in pairwise(edges)]
        )

    def number(self, column: str) -> Column:
        """Return the zero-based bin index for each value in the column."""
        quoted = quote(column)
        below_range = f"{quoted} {'<' if self.include_lowest else '<='} {double_sql(self.edges[0])}"
        when_clauses = " ".join(
            f"WHEN {quoted} <= {double_sql(edge)} THEN {index}"
            for index, edge in enumerate(self.edges[1:])
        )
        return expr(f"CASE WHEN {below_range} THEN NULL {when_clauses} END")

    def label(self, column: str) -> Column:
        """Return the bin label for each value in the column."""
        return get(lit(list(self.labels)), self.number(column))
