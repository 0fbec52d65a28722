"""Replacing each match of a pattern by a value computed from it, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def found_in(text: Column, pattern: str, near: int = 40) -> Column:
    """Array of (value, before, after): each match with up to ``near`` characters on either side.

    The sides end at neighbouring matches.  Null for a null text or one without a match.
    """

    def with_sides(values: Column) -> Column:
        def side(between: Column) -> Column:
            return F.transform(
                values,
                lambda value, i: F.struct(
                    value.alias("value"),
                    F.right(between[i], F.lit(near)).alias("before"),
                    F.left(between[i + 1], F.lit(near)).alias("after"),
                ),
            )

        return F.when(F.size(values) > 0, bound(F.split(text, pattern, -1), side))

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), with_sides)


def replaced(text: Column, pattern: str, new: Column) -> Column:
    """``text`` with its matches replaced, in order, by the elements of the array ``new``."""
    between = F.split(text, pattern, -1)
    parts = F.zip_with(between, new, lambda kept, made: F.concat(kept, F.coalesce(made, F.lit(""))))
    return F.when(F.size(new) > 0, F.array_join(parts, "")).otherwise(text)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)
