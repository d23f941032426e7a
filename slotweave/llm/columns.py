"""Columns of tables that may have any further ones, whatever their names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """The column of exactly this name, which may hold dots."""
    return F.col("`%s`" % name.replace("`", "``"))


def others(df: DataFrame, replaced: Iterable[str] = ()) -> list[Column]:
    """All columns but those that a result replaces.  Spark doesn't tell names apart by case."""
    gone = {c.lower() for c in replaced}
    return [named(c) for c in df.columns if c.lower() not in gone]


def unused(df: DataFrame, name: str) -> str:
    """A column name like ``name`` that the table doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
