"""Strict parsing of strings into typed values, with no rounding, inference or correction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import trim, when
from pyspark.sql.types import DataType, DecimalType, IntegralType, TimestampNTZType

INTEGER_PATTERN = r"-?[0-9]+"
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} "
    r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
)


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def is_malformed(text: Column, data_type: DataType) -> Column:
    """Check whether ``text`` is non-blank and, after trimming, invalid for ``data_type``.

    A cast alone is too permissive (``+2``, ``1e2``, ``4.999``, a date without a time), so a regex
    validates the format and the cast then rejects out-of-range values and invalid dates.
    """
    trimmed = trim(text)
    matches_format = trimmed.rlike(rf"\A{_get_type_pattern(data_type)}\z")
    return ~is_blank(text) & (~matches_format | trimmed.try_cast(data_type).isNull())


def cast_text(text: Column, data_type: DataType) -> Column:
    """Cast well-formed ``text`` to ``data_type``, returning null if it is blank."""
    return when(~is_blank(text), trim(text).try_cast(data_type))


def _get_type_pattern(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return INTEGER_PATTERN
    if isinstance(data_type, TimestampNTZType):
        return TIMESTAMP_PATTERN
    if isinstance(data_type, DecimalType):
        integer_digits = data_type.precision - data_type.scale
        return rf"-?[0-9]{{1,{integer_digits}}}(?:\.[0-9]{{1,{data_type.scale}}})?"
    raise TypeError(f"no text form is defined for {data_type.simpleString()}")
