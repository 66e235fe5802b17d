"""Expressions for the line formats: list items, numbers, validity checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally signed, optionally with an exponent: 0.25, .5, 6.25E-4
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A non-negative integer count.
COUNT = r"^[0-9]+\z"
# 'name,value' split at the last comma.
NAME_VALUE = r"^(.*),([^,]*)\z"


def non_empty_items(text: Column, separator: str) -> Column:
    """Split ``text`` on the ``separator`` regex and drop empty items."""
    return F.filter(F.split(text, separator, -1), lambda x: x != "")


def item_name(item: Column) -> Column:
    return F.regexp_extract(item, NAME_VALUE, 1)


def item_value(item: Column) -> Column:
    return F.regexp_extract(item, NAME_VALUE, 2)


def has_comma(item: Column) -> Column:
    return F.instr(item, ",") > 0


def is_number(text: Column) -> Column:
    return text.rlike(NUMBER)


def to_double(text: Column) -> Column:
    return F.when(is_number(text), text).cast("double")


def to_count(text: Column) -> Column:
    """A non-negative integer that fits a bigint, else null."""
    return F.when(text.rlike(COUNT), text).try_cast("long")


def rtrim_space(text: Column) -> Column:
    return F.regexp_replace(text, r"\s+\z", "")


def trim_space(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def fail_if(cond: Column, message: str, value: Column) -> Column:
    """``value``, or a job failure when ``cond`` holds for the row."""
    return F.when(cond, F.raise_error(F.lit(message))).otherwise(value)

