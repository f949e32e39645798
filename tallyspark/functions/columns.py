"""Scalar and aggregate column helpers.

All of them are compositions of ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.schemas import MONEY_SUM

# Accepted creation-time text: date, ' ' or 'T', time with seconds and an
# optional fraction of a second.  Anything else (no seconds, an offset, empty
# text, another layout) does not parse.
CREATED_AT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"

# Flag texts that mean "active" once trimmed and lower-cased.
ACTIVE_FLAG_VALUES = ("true", "1")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def active_flag(c: str | Column) -> Column:
    """Boolean reading of the exported ``is_active`` text; unknown text is false."""
    return F.coalesce(F.lower(F.trim(_col(c))).isin(*ACTIVE_FLAG_VALUES), F.lit(False))


def parse_created_at(c: str | Column) -> Column:
    """Zone-less creation time, or null when the text is not a valid time.

    Impossible dates or times (31 February, hour 25) also give null, because
    the cast is a ``try_cast``.
    """
    text = _col(c)
    return F.when(
        text.rlike(CREATED_AT_PATTERN),
        F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"),
    )


def money(c: str | Column) -> Column:
    """Cast to the money-sum type, DECIMAL(38,2)."""
    return _col(c).cast(MONEY_SUM)


def line_total(qty: str | Column = "qty", unit_price: str | Column = "unit_price") -> Column:
    """Quantity times unit price, exact, null when either side is null."""
    return money(_col(qty).cast("decimal(20,0)") * _col(unit_price))


def sum0(c: str | Column) -> Column:
    """Sum that is 0, not null, when every input is null or there is none."""
    col = _col(c)
    return F.coalesce(F.sum(col), F.lit(0).cast("bigint"))


def money_sum0(c: str | Column) -> Column:
    """Money sum as DECIMAL(38,2), 0.00 when there is nothing to add."""
    return money(F.coalesce(F.sum(_col(c)), F.lit(0)))


def week_start(d: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.to_date(F.date_trunc("week", _col(d)))


def month_start(d: str | Column) -> Column:
    """The first day of the date's month."""
    return F.trunc(_col(d), "month")
