"""One-based paging in a stable key order.

``orderBy(key).offset(o).limit(n)`` plans as a per-partition top-k followed by a
single merge (``TakeOrderedAndProject``), so a page never sorts the whole input.
Each task keeps ``offset + page_size`` rows, so bulk readers should not page deep;
``page_size=None`` returns everything unpaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_page(page: int, page_size: int | None) -> None:
    if page is None or int(page) < 1:
        raise ValueError(f"page must be 1 or more, got {page!r}")
    if page_size is not None and int(page_size) < 1:
        raise ValueError(f"page_size must be 1 or more, got {page_size!r}")


def take_page(df: DataFrame, order_by: str, page: int = 1, page_size: int | None = 20) -> DataFrame:
    """Rows (page-1)*page_size+1 .. page*page_size of ``df`` ordered by ``order_by``."""
    check_page(page, page_size)
    if page_size is None:
        # one page holds everything, so every later page is empty
        return df if page == 1 else df.where(F.lit(False))
    ordered = df.orderBy(order_by)
    offset = (int(page) - 1) * int(page_size)
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(int(page_size))
