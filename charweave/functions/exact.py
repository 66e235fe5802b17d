"""Exact sums of decimal numbers of any size.

A number is written with a fixed number of digits before and after the point and cut into
groups of nine digits, each a long.  Groups are summed apart, which cannot overflow before
nine billion numbers, and carried over once at the end.  Carried sums compare like numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

GROUP_DIGITS = 9
GROUP = 10**GROUP_DIGITS


def _parts(number: Column) -> tuple[Column, Column, Column]:
    """Digits before the point, digits after it, and the exponent of a number's text."""
    exponent = F.regexp_extract(number, r"[eE]([+-]?[0-9]+)\z", 1)
    return (
        F.regexp_extract(number, r"^[+-]?([0-9]*)", 1),
        F.regexp_extract(number, r"\.([0-9]*)", 1),
        F.coalesce(exponent.try_cast("int"), F.lit(0)),
    )


@dataclass(frozen=True)
class Digits:
    """How many digits before and after the point hold every number of a column."""

    before: int
    after: int

    @classmethod
    def of(cls, numbers: DataFrame, text: str) -> Digits:
        """The digits that the numbers in the column ``text`` need."""
        whole, fraction, exponent = _parts(F.col(text))
        found = numbers.agg(F.max(F.length(whole) + exponent).alias("before"), F.max(F.length(fraction) - exponent).alias("after")).first()
        return cls(max(found["before"] or 0, 1), max(found["after"] or 0, 0))

    @property
    def groups(self) -> int:
        return -(-(self.before + self.after) // GROUP_DIGITS)

    def cut(self, number: Column) -> Column:
        """A number's text as a struct of groups of digits, the highest first; null for null."""
        whole, fraction, exponent = _parts(number)
        zeros = F.repeat(F.lit("0"), F.lit(self.after) - F.length(fraction) + exponent)
        digits = F.lpad(F.concat(whole, fraction, zeros), self.groups * GROUP_DIGITS, "0")
        sign = F.when(number.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
        cut = [(F.substring(digits, 1 + GROUP_DIGITS * i, GROUP_DIGITS).cast("long") * sign).alias(f"g{i}") for i in range(self.groups)]
        return F.when(number.isNotNull(), F.struct(*cut))

    def to_decimal(self, carried: Column, decimal: str) -> Column:
        """A carried sum as a ``decimal`` type, or null where that is too short."""
        negative = F.get(carried, F.lit(0)) < 0
        size = F.when(negative, carry(opposite(carried))).otherwise(carried)
        digits = F.array_join(F.transform(size, lambda g: F.lpad(g.cast("string"), GROUP_DIGITS, "0")), "")
        point = self.groups * GROUP_DIGITS - self.after
        text = F.concat(F.when(negative, "-").otherwise(""), F.substring(digits, 1, point), F.lit("."), F.substring(digits, point + 1, self.after))
        return text.try_cast(decimal)


def sum_groups(rows: DataFrame, column: str) -> Column:
    """Aggregate: the sum of a column made by :meth:`Digits.cut`, as such a struct."""
    return F.struct(*(F.sum(f"{column}.{g}").alias(g) for g in rows.schema[column].dataType.names))


def comparable_sum(rows: DataFrame, column: str) -> Column:
    """Aggregate: the exact sum of a column of integers, decimals or cut numbers, which compares like the number."""
    kind = rows.schema[column].dataType
    if isinstance(kind, StructType):
        return carry(F.array(*(F.sum(f"{column}.{g}") for g in kind.names)))
    return F.sum(column)


def descending(rows: DataFrame, column: str) -> Column:
    """A value that is the smaller, the larger the result of :func:`comparable_sum` in ``column`` is."""
    return opposite(F.col(column)) if isinstance(rows.schema[column].dataType, ArrayType) else -F.col(column)


def carry(groups: Column) -> Column:
    """Summed groups with all but the highest from 0 to ``GROUP`` - 1, so that arrays of them compare like the numbers."""
    start = F.struct(F.lit(0).cast("long").alias("over"), F.array().cast("array<long>").alias("done"))

    def add(state: Column, group: Column) -> Column:
        value = group + state["over"]
        rest = F.pmod(value, F.lit(GROUP))
        return F.struct(F.call_function("div", value - rest, F.lit(GROUP)).alias("over"), F.concat(F.array(rest), state["done"]).alias("done"))

    def highest(state: Column) -> Column:
        return F.concat(F.array(F.get(state["done"], F.lit(0)) + state["over"] * GROUP), F.slice(state["done"], 2, F.size(state["done"])))

    return F.aggregate(F.reverse(groups), start, add, highest)


def opposite(groups: Column) -> Column:
    """The number times -1, not carried over.  Opposites of carried sums compare in reverse."""
    return F.transform(groups, lambda g: -g)
