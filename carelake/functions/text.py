"""Column expressions for comparing free text the way the source database did.

The source compared text under a case-insensitive collation; Spark compares
bytes. These helpers give the case-insensitive semantics while keeping every
expression a built-in (whole-stage codegen, no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Trimmed, lower-cased form used to compare enum values and keys."""
    return F.lower(F.trim(col(c)))


def rtrim_lower(c: str | Column) -> Column:
    """Lower-cased with trailing spaces removed (the collation's PAD SPACE rule)."""
    return F.lower(F.rtrim(col(c)))


def blank_to_null(value: str | None) -> str | None:
    """An empty or missing request parameter means 'not supplied'."""
    if value is None or value == "":
        return None
    return value


def like_escape(text: str) -> str:
    """Escape LIKE wildcards so the text matches literally."""
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def contains_ci(c: str | Column, text: str) -> Column:
    """Case-insensitive literal substring test; NULL never matches."""
    return col(c).ilike(f"%{like_escape(text)}%")


def full_name(given: str | Column, surname: str | Column) -> Column:
    """Given name, a space, surname (NULL if either part is NULL)."""
    return F.concat(col(given), F.lit(" "), col(surname))


def enum_eq(c: str | Column, value: str) -> Column:
    """Enum match ignoring case and surrounding spaces; NULL never matches."""
    return norm(c) == F.lit(value.strip().lower())


def canonical_enum(c: str | Column, domain: tuple[str, ...]) -> Column:
    """Map a value to its canonical spelling in ``domain``; NULL if outside."""
    n = norm(c)
    expr = F.lit(None).cast("string")
    for v in reversed(domain):
        expr = F.when(n == F.lit(v.lower()), F.lit(v)).otherwise(expr)
    return expr


def in_domain_ci(c: str | Column, domain: tuple[str, ...]) -> Column:
    """True when the trimmed, lower-cased value is one of ``domain``."""
    return norm(c).isin([v.lower() for v in domain])


def in_domain_any_case(c: str | Column, domain: tuple[str, ...]) -> Column:
    """True when the value, spaces and all, is one of ``domain`` apart from case."""
    return F.lower(col(c)).isin([v.lower() for v in domain])


def in_domain_exact(c: str | Column, domain: tuple[str, ...]) -> Column:
    return col(c).isin(list(domain))
