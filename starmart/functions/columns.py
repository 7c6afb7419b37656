"""Scalar column expressions: keys, names, money and rounded ratios.

Money stays decimal end to end. Ratios are divided as decimals and rounded
once, half away from zero (Spark's ``round`` on decimals), and only then
turned into doubles for display columns.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F



def _one() -> Column:
    return F.lit(Decimal("1"))


def _hundred() -> Column:
    return F.lit(Decimal("100"))


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(ts: Column | str) -> Column:
    """``yyyyMMdd`` integer key of a date or timestamp; NULL stays NULL."""
    d = F.to_date(_c(ts))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(key: Column | str) -> Column:
    """The calendar date a ``yyyyMMdd`` key encodes."""
    k = _c(key)
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"),
                       (k % 100).cast("int"))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL when either part is NULL."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def text_id(c: Column | str) -> Column:
    """Plain decimal text of an integer id, without padding."""
    return _c(c).cast("string")


def first_listed_id(ids: Column | str) -> Column:
    """The first id of a ``;``- or ``,``-separated list, as raw text.

    The text is not trimmed or parsed, so ``' 12'`` or ``'012'`` will not match
    the supplier whose id is 12.
    """
    return F.substring_index(F.replace(_c(ids), F.lit(";"), F.lit(",")), ",", 1)


def discount4(d: Column | str) -> Column:
    """A discount fraction rounded half away from zero to 4 places."""
    return F.round(_c(d).cast("decimal(20,10)"), 4).cast("decimal(5,4)")


def line_gross(price: Column | str, qty: Column | str) -> Column:
    """price × quantity, exact in cents."""
    return _c(price) * _c(qty).cast("decimal(10,0)")


def line_net(price: Column | str, qty: Column | str, discount: Column | str) -> Column:
    """price × quantity × (1 − discount), rounded half away from zero to cents.

    ``discount`` must already be a decimal (see :func:`discount4`).
    """
    return F.round(line_gross(price, qty) * (_one() - _c(discount)), 2)


def round_to_double(c: Column, places: int = 2) -> Column:
    return F.round(c, places).cast("double")


def pct(numer: Column, denom: Column, places: int = 2) -> Column:
    """numer / denom × 100 rounded half away from zero, as a double.

    NULL when the denominator is NULL or 0. The numerator is scaled before the
    decimal division so the quotient keeps enough digits for one clean rounding.
    """
    q = F.try_divide(numer.cast("decimal(20,2)") * _hundred(), denom.cast("decimal(20,2)"))
    return F.when(denom != 0, F.round(q, places)).cast("double")


def mean_rounded(total: Column, count: Column, places: int) -> Column:
    """total / count rounded half away from zero, still a decimal."""
    q = F.try_divide(total.cast("decimal(22,2)"), count.cast("decimal(20,0)"))
    return F.when(count != 0, F.round(q, places))
