"""Counting rows per key in tumbling or sliding event-time windows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import duration_text, duration_us

Duration = str | int | float | timedelta

#: Windows over one row from which counting panes first saves work.
PANED = 4


def windowed_count(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str] = (),
    size: Duration = "10 seconds",
    slide: Duration | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Rows per ``(window, *keys)``, as ``window, *keys, count``.

    Windows are ``[start, start + size)`` aligned to the Unix epoch, starting
    every ``slide`` (tumbling when no slide is given), so a row counts in every
    window that covers it. NULL keys form their own group. ``ordered`` sorts the
    result by window, which a stream allows only in complete mode.

    The count is computed partially on each input partition before the
    shuffle, so a hot key costs one row per partition, not one per input row.
    A batch table with long windows and short slides is first counted per pane, the
    longest stretch of time that no window cuts. Only the panes are then copied into
    the windows that cover them.
    """
    size_us = duration_us(size)
    if size_us <= 0:
        raise ValueError("window size must be positive")
    if slide is not None:
        slide_us = duration_us(slide)
        if slide_us <= 0:
            raise ValueError("window slide must be positive")
        if slide_us > size_us:
            raise ValueError("window slide must not be larger than the window size")
        if not df.isStreaming and size_us >= PANED * slide_us:
            pane = F.window(time_col, f"{math.gcd(size_us, slide_us)} microseconds").start
            df = df.groupBy(pane.alias("__pane"), *keys).agg(F.count(F.lit(1)).alias("__rows"))
            window = F.window("__pane", duration_text(size), duration_text(slide))
            out = df.groupBy(window.alias("window"), *keys).agg(F.sum("__rows").alias("count"))
            return out.orderBy("window") if ordered else out
        window = F.window(time_col, duration_text(size), duration_text(slide))
    else:
        window = F.window(time_col, duration_text(size))
    out = df.groupBy(window.alias("window"), *keys).count()
    return out.orderBy("window") if ordered else out
