"""Masking of personal fields, as native column expressions.

Every mask first drops trailing blanks and measures length in characters;
a null value stays null. ``reveal`` picks raw or masked columns once, when
the plan is built, so a masked report never carries the raw value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FULL_ACCESS = "Full"


def _stars(n: Column) -> Column:
    return F.repeat(F.lit("*"), F.greatest(n, F.lit(0)))


def keep_ends(value: Column, head: int, tail: int, min_len: int | None = None) -> Column:
    """Keep ``head`` leading and ``tail`` trailing characters, star the rest.

    Values of at most ``min_len`` characters (default head + tail) are starred whole.
    """
    v = F.rtrim(value)
    n = F.char_length(v)
    limit = head + tail if min_len is None else min_len
    masked = F.concat(F.substring(v, 1, head), _stars(n - head - tail), F.right(v, F.lit(tail)))
    return F.when(v.isNull(), F.lit(None).cast("string")).when(n <= limit, _stars(n)).otherwise(masked)


def mask_name(value: Column) -> Column:
    v = F.rtrim(value)
    n = F.char_length(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(n == 0, F.lit(""))
        .when(n == 1, F.lit("*"))
        .when(n == 2, F.concat(F.substring(v, 1, 1), F.lit("*")))
        .otherwise(F.concat(F.substring(v, 1, 1), _stars(n - 2), F.right(v, F.lit(1))))
    )


def mask_phone(value: Column) -> Column:
    return keep_ends(value, 2, 2)


def mask_policy(value: Column) -> Column:
    return keep_ends(value, 2, 2)


def mask_license(value: Column) -> Column:
    return keep_ends(value, 3, 2)


def mask_email(value: Column) -> Column:
    """First character, '***', then everything from the first '@'."""
    v = F.rtrim(value)
    at = F.instr(v, "@")
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(at == 0, _stars(F.char_length(v)))
        .otherwise(F.concat(F.substring(v, 1, 1), F.lit("***"), F.substr(v, at)))
    )


def mask_dob(value: Column) -> Column:
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.year(value).cast("string"), F.lit("-**-**"))
    )


def mask_street(value: Column) -> Column:
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(F.lit("******"))


def is_full(access_level: str | None) -> bool:
    """Only the exact level 'Full' reveals raw values; anything else masks."""
    return access_level == FULL_ACCESS


def reveal(raw: Column, masked: Column, access_level: str | None) -> Column:
    return raw if is_full(access_level) else masked
