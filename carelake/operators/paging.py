"""Pages of an ordered report.

Page numbers below 1 become 1 and sizes below 1 become the default; a page is
never smaller than the size asked for. The order is completed with the report's key so that a
row can never move between pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

DEFAULT_PAGE_SIZE = 50


def clamp_page(page: int | None, size: int | None, default: int = DEFAULT_PAGE_SIZE) -> tuple[int, int]:
    page = 1 if page is None or page < 1 else int(page)
    size = default if size is None or size < 1 else int(size)
    return page, size


def paginate(
    df: DataFrame,
    order: Sequence[Column | str],
    key: Sequence[str],
    page: int | None = 1,
    size: int | None = None,
    default: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Rows of one page of ``df`` in ``order`` (then ``key``).

    Each task keeps only its first ``page * size`` rows before the final
    merge (a bounded top-k), so a page costs one pass over the data.
    """
    page, size = clamp_page(page, size, default)
    return df.orderBy(*order, *key).limit(page * size).offset((page - 1) * size)
