"""Declarative column mappings, so that adding a source requires only configuration.

A field is a dictionary with a `name` and exactly one of:

* `from`: a column to copy,
* `expr`: a Spark SQL expression,
* `literal`: a constant.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Field = Mapping[str, Any]

_EXPRESSION_BUILDERS = {"from": F.col, "expr": F.expr, "literal": F.lit}
_PATH_SEPARATOR = "__"


def validate_fields(fields: Sequence[Field]) -> None:
    """Raise ValueError unless every field has a unique name and exactly one source."""
    if not fields:
        raise ValueError("a mapping needs at least one field")
    seen_names = set()
    for field in fields:
        name = field.get("name")
        sources = set(field) - {"name"}
        if not name or name in seen_names:
            raise ValueError(
                f"field {dict(field)} needs a name that no other field has"
            )
        if len(sources) != 1 or not sources <= set(_EXPRESSION_BUILDERS):
            raise ValueError(
                f"field {name!r} needs exactly one of {[*_EXPRESSION_BUILDERS]}, but has {sorted(sources)}"
            )
        seen_names.add(name)


def apply_mapping(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select one output column per field, in list order. Unmapped columns are dropped."""
    validate_fields(fields)
    return df.select(
        *(
            build_expr(field[source]).alias(field["name"])
            for field in fields
            for source, build_expr in _EXPRESSION_BUILDERS.items()
            if source in field
        )
    )


def nest_columns(df: DataFrame) -> DataFrame:
    """Nest flat columns into structs, e.g. `traffic__bytes_in` becomes `traffic.bytes_in`."""
    tree: dict[str, Any] = {}
    for column in df.columns:
        *parents, leaf = column.split(_PATH_SEPARATOR)
        subtree = tree
        for parent in parents:
            subtree = subtree.setdefault(parent, {})
        subtree[leaf] = column

    def build_field_exprs(subtree: dict[str, Any]) -> list[str]:
        return [f"{node_to_sql(node)} AS `{name}`" for name, node in subtree.items()]

    def node_to_sql(node: dict[str, Any] | str) -> str:
        return (
            f"`{node}`"
            if isinstance(node, str)
            else f"struct({', '.join(build_field_exprs(node))})"
        )

    return df.selectExpr(*build_field_exprs(tree))
