"""Nest multiple result sets as sorted array columns on their parent rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from shelflens.functions.columns import named_columns
from shelflens.functions.text import to_report_json


@dataclass(frozen=True)
class ArraySpec:
    """An array column's source ``rows``, element ``fields`` and sort ``order`` (ascending, nulls last).

    Specs that reference the same ``rows`` object share one scan of it, each applying its own ``where`` filter.
    """

    rows: DataFrame
    fields: Sequence[str]
    order: Sequence[str] = ()
    where: str = "true"

    def sortable(self) -> str:
        """Return a SQL expression for a struct of the sort keys followed by the element."""
        sort_keys = [
            f"({key}) IS NULL AS missing_{i}, {key} AS key_{i}"
            for i, key in enumerate(self.order)
        ]
        element = f"struct({', '.join(self.fields)}) AS element"
        return f"IF({self.where}, struct({', '.join([*sort_keys, element])}), NULL)"


def with_nested_arrays(
    parents: DataFrame, key: str, array_specs: Mapping[str, ArraySpec]
) -> DataFrame:
    """Add one array column per entry of ``array_specs``. An array with no rows is null, never empty.

    All arrays share a single shuffle; joining them separately would take one shuffle each.
    """
    child_dfs = [
        df.selectExpr(
            key,
            *(
                f"{spec.sortable()} AS {name}"
                for name, spec in array_specs.items()
                if spec.rows is df
            ),
        )
        for df in dict.fromkeys(spec.rows for spec in array_specs.values())
    ]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), child_dfs
    )
    # Partial aggregation does not shrink collect_list data, so repartition before grouping.
    aggregated = (
        unioned.repartition(key)
        .groupBy(key)
        .agg(*named_columns(**{name: f"collect_list({name})" for name in array_specs}))
    )
    sorted_arrays = [
        f"IF(size({name}) > 0, sort_array({name}).element, NULL) AS {name}"
        for name in array_specs
    ]
    return parents.join(aggregated.selectExpr(key, *sorted_arrays), key, "left")


def to_json_columns(df: DataFrame, key: str) -> DataFrame:
    """Serialize every column except ``key`` to a JSON string."""
    return df.select(
        key,
        *named_columns(
            **{name: to_report_json(name) for name in df.columns if name != key}
        ),
    )
