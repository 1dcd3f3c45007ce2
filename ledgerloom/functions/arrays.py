"""Working on arrays of a packed row so that each is evaluated once.

Spark puts the expression of a column in place of its name where the name
is used once, even inside an array function, which then evaluates it for
every element; and it looks for empty arrays ahead of a plain explode, which
evaluates them twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, also where ``use`` has it inside array functions."""
    return F.get(F.transform(F.array(value), use), 0)


def unpack(df: DataFrame, columns: list[str], elements: Column) -> DataFrame:
    """One row per element of ``elements``, an array of structs: ``columns`` and the element's fields."""
    placed = df.select(*columns, F.posexplode_outer(elements).alias("_place", "_element"))
    return placed.where("_place is not null").select(*columns, "_element.*")
