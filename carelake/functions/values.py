"""Value rules: phones, emails, times of day, money rounding.

Each rule is a boolean Column that is NULL when its input is NULL, matching a
SQL CHECK, where a NULL result lets the row pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.text import col

# A phone number is exactly eleven ASCII digits.
PHONE_PATTERN = "^[0-9]{11}$"
# An email has an @, then later a dot, with characters between and after.
EMAIL_LIKE = "%@_%._%"
# A time of day written as zero-padded HH:mm:ss.
TIME_PATTERN = "^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def phone_ok(c: str | Column) -> Column:
    # The length test guards against `$` accepting a trailing newline.
    return col(c).rlike(PHONE_PATTERN) & (F.length(col(c)) == 11)


def email_ok(c: str | Column) -> Column:
    return col(c).like(EMAIL_LIKE)


def time_ok(c: str | Column) -> Column:
    return col(c).rlike(TIME_PATTERN) & (F.length(col(c)) == 8)


def time_key(c: str | Column) -> Column:
    """Canonical HH:mm:ss of a stored time such as '9:30' or '09:30:00'.

    Slots compare times of day, not their spelling; text that is not a time
    is kept as written.
    """
    parts = F.split(F.trim(col(c)), ":")
    n = F.size(parts)
    h, m = parts.getItem(0), parts.getItem(1)
    s = F.when(n == 3, parts.getItem(2)).otherwise(F.lit("00"))
    ok = (n >= 2) & (n <= 3) & h.rlike("^[0-9]{1,2}$") & m.rlike("^[0-9]{2}$") & s.rlike("^[0-9]{2}$")
    padded = F.concat_ws(":", F.lpad(h, 2, "0"), m, s)
    return F.when(ok, padded).otherwise(col(c))


def money(x: Column, scale: int = 2) -> Column:
    """Round half-up to ``scale`` decimals and store as decimal(10, scale)."""
    return F.round(x, scale).cast(f"decimal(10,{scale})")


def price(rate: str | Column, hours: str | Column) -> Column:
    """Rate times hours, rounded half-up to cents."""
    return money(col(rate) * col(hours), 2)


def has_at_most_decimals(c: str | Column, places: int) -> Column:
    return col(c) == F.round(col(c), places)


def hours_ok(c: str | Column) -> Column:
    """0 < hours <= 24."""
    return (col(c) > 0) & (col(c) <= 24)
