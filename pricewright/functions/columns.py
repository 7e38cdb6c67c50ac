"""Helpers for combining multiple columns into a single expression."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum((condition.cast("int") for condition in conditions), F.lit(0))


def weighted_sum(
    col_names: Iterable[str], weights: Iterable[float], constant: float = 0.0
) -> Column:
    """Return the weighted sum of the named columns plus a constant."""
    terms = (
        f"`{name}` * {float(weight)!r}D"
        for name, weight in zip(col_names, weights, strict=True)
    )
    return F.expr(" + ".join([f"{float(constant)!r}D", *terms]))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def to_struct_array(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Build an array with one struct per column mapping, which ``inline`` can explode into rows."""
    return F.array(*[F.struct(*alias_columns(columns)) for columns in rows])


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array of numbers or records from one JSON literal, avoiding the plan growth of per-element literals."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def count_at_most(
    sorted_values: Sequence[float], element_type: str, value: Column
) -> Column:
    """Count the ``sorted_values`` less than or equal to ``value`` using binary search. Return 0 for null.

    The value is passed in the accumulator because Spark can mistake a column referenced only inside a lambda for
    a lambda variable, and then push a predicate on it to the side of a join that lacks the column.
    """
    constants = constant_array(sorted_values, element_type)

    def make_state(target: Column, count: Column) -> Column:
        return F.struct(target.alias("sought"), count.alias("found"))

    def update_state(acc: Column, step: Column) -> Column:
        target, count = acc["sought"], acc["found"]
        return make_state(
            target,
            F.when(
                F.get(constants, count + step - 1) <= target, count + step
            ).otherwise(count),
        )

    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    return F.aggregate(
        constant_array(steps, "int"),
        make_state(value, F.lit(0)),
        update_state,
        lambda acc: acc["found"],
    )
