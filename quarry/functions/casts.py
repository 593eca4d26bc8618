"""Exact casts from raw text to the typed schemas.

Integers are reached through decimal(38,0), so '84.0' gives 84 and '84.5' gives 85: halves round
away from zero, as text-to-decimal casts do. Decimals are cast straight from the text, which rounds
half away from zero to the target scale ('30.005' -> 30.01). Text that is not a plain number, or a
number that overflows its type, fails the job with an error that names the column and the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, LongType, StringType

# Plain numeric text: optional sign, digits with an optional fraction (at least one digit in all),
# optional exponent. Anything else, including surrounding spaces, is not a number.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Zero stays zero under any exponent, however large.
ZERO_TEXT = r"^[+-]?(0+(\.0*)?|\.0+)([eE][+-]?[0-9]+)?\z"

INTEGER = LongType()
TEXT = StringType()


def decimal(precision: int, scale: int) -> DecimalType:
    return DecimalType(precision, scale)


def _try_number(text: Column, target: DataType) -> Column:
    """The number `text` stands for in `target`, or NULL when it is not numeric or overflows."""
    plain = F.when(text.rlike(ZERO_TEXT), F.lit("0")).otherwise(text)
    if isinstance(target, LongType):
        return plain.try_cast("decimal(38,0)").try_cast("bigint")
    return plain.try_cast(target)


def is_bad_number(text: Column, target: DataType) -> Column:
    """True when non-NULL text would fail the cast to `target` (not numeric, or out of range)."""
    return text.isNotNull() & (~text.rlike(NUMERIC_TEXT) | _try_number(text, target).isNull())


def number_or_null(text: Column, target: DataType) -> Column:
    """Text as an integer or decimal type; NULL where ``is_bad_number`` holds."""
    return F.when(text.rlike(NUMERIC_TEXT), _try_number(text, target))


def cast_number(text: Column, target: DataType, name: str) -> Column:
    """Cast text to an integer or decimal type; NULL stays NULL, bad text raises."""
    value = _try_number(text, target)
    error = F.raise_error(F.concat(F.lit(f"cannot cast {name} value '"), text, F.lit(f"' to {target.simpleString()}")))
    return F.when(text.isNull(), F.lit(None).cast(target)).when(text.rlike(NUMERIC_TEXT) & value.isNotNull(), value).otherwise(error.cast(target))


def cast_column(text: Column, target: DataType, name: str) -> Column:
    """Cast one raw text column to its typed column (text stays text, exactly)."""
    if isinstance(target, StringType):
        return text.cast(TEXT).alias(name)
    return cast_number(text, target, name).alias(name)


def typed_projection(columns: list[tuple[str, DataType]], source: dict[str, Column]) -> list[Column]:
    """One select list casting each raw text column, by name, to its declared type."""
    return [cast_column(source[name], target, name) for name, target in columns]
