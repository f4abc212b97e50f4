"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark's built-in functions,
so it stays inside whole-stage code generation; nothing calls back into
Python per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A pipe-delimited tag list is split at every literal '|'.
TAG_SEPARATOR = r"\|"

# Whole numbers are optional sign and digits after trimming outer blanks.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: ColumnOrName, data_type: str = "int") -> Column:
    """Text with outer blanks trimmed, read as a whole number, else null.

    ``' 2'`` gives 2; ``''``, ``'?'``, ``'one'`` and ``'1.5'`` give null, as
    does a value that overflows ``data_type``.
    """
    trimmed = F.trim(_col(c).cast("string"))
    return F.when(trimmed.rlike(WHOLE_NUMBER_PATTERN), trimmed.try_cast(data_type))


def post_type_id(c: ColumnOrName = "PostTypeId") -> Column:
    """Integer post type from the export's text column."""
    return whole_number(c, "int")


def parent_id(c: ColumnOrName = "ParentId") -> Column:
    """An answer's parent question id: its UTF-8 digits read as a bigint."""
    return whole_number(c, "bigint")


def utf8_text(c: ColumnOrName) -> Column:
    """Binary UTF-8 bytes as a string holding the same bytes."""
    return _col(c).cast("string")


def nanos_to_timestamp(c: ColumnOrName) -> Column:
    """Epoch nanoseconds to a timestamp, truncated to the microsecond.

    Integer floor division keeps every digit, so ``1600000000999999999``
    becomes ``2020-09-13 12:26:40.999999``; dividing through a double would
    round it into the next second.
    """
    ns = _col(c)
    micros = (ns - F.pmod(ns, F.lit(1000))).cast("decimal(20,0)") / F.lit(1000)
    return F.timestamp_micros(micros.cast("bigint"))


def split_tags(c: ColumnOrName = "Tags") -> Column:
    """Every token of a pipe-delimited tag list, empty tokens included.

    ``'|a|b|'`` gives ``['', 'a', 'b', '']``, ``''`` gives ``['']`` and null
    gives null (so an explode emits nothing).
    """
    return F.split(_col(c), TAG_SEPARATOR, -1)


def distinct_tags(c: ColumnOrName = "Tags") -> Column:
    """The distinct non-empty tokens of a tag list, compared exactly.

    Null gives an empty array.
    """
    tokens = F.filter(split_tags(c), lambda t: t != F.lit(""))
    return F.coalesce(F.array_distinct(tokens), F.array().cast("array<string>"))


def double_half_up(c: ColumnOrName, places: int = 2) -> Column:
    """Round a ratio half up to ``places`` and return it as a double."""
    return F.round(_col(c).cast("decimal(38,10)"), places).cast("double")


def pct(numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2) -> Column:
    """``100 * n / d`` as an exact decimal, rounded half up."""
    return F.round(F.lit(Decimal("100.0")) * _col(numerator) / _col(denominator), places)


def utc_day(c: ColumnOrName) -> Column:
    """Calendar date of a timestamp in the session zone (UTC in every job)."""
    return F.to_date(_col(c))


def month_start(c: ColumnOrName) -> Column:
    """A timestamp truncated to the first instant of its month."""
    return F.date_trunc("month", _col(c))
