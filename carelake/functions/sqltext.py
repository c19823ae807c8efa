"""SQL text fragments for the DuckDB statements that restate some reports.

DuckDB divides decimals in binary floating point, which can round a true
x.xx5 down. These fragments round quotients half up in exact integer
arithmetic instead, so the restated reports follow the same rule as the
Spark plans.
"""

from __future__ import annotations


def pct_sql(part: str, whole: str, scale: int = 0) -> str:
    """100 * part / whole rounded half up to 2 places; NULL when whole is 0.

    ``scale`` is the number of decimal places of both operands (2 for money).
    """
    f = 10**scale
    a = f"CAST(round(({part}) * {f}) AS HUGEINT)"
    b = f"CAST(round(({whole}) * {f}) AS HUGEINT)"
    return (
        f"(CASE WHEN {b} = 0 THEN NULL ELSE "
        f"CAST(sign({a}) * sign({b}) * ((20000 * abs({a}) + abs({b})) // (2 * abs({b}))) AS DOUBLE) / 100 END)"
    )


def div_sql(num: str, den: str, scale: int = 2) -> str:
    """num / den rounded half up to 2 places as double; num has ``scale`` places."""
    f = 10**scale
    a = f"CAST(round(({num}) * {f}) AS HUGEINT)"
    b = f"CAST(({den}) AS HUGEINT) * {f}"
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"CAST(sign({a}) * sign({den}) * ((200 * abs({a}) + abs({b})) // (2 * abs({b}))) AS DOUBLE) / 100 END)"
    )


def money_div_sql(num: str, den: str) -> str:
    """Money num * 1 / money den rounded half up to 2 places (both 2 places)."""
    return pct_sql(num, den, 2).replace("20000 *", "200 *")
