"""Interval join: equal keys and a bounded time lag between the two sides.

The condition is ``left.key = right.key AND left_time <= right_time <=
left_time + within``, both bounds inclusive. It is not an as-of join: every
matching pair is a row, and NULL keys never match.

Scale: a plain equi-join on the key sends every row of a hot key (one ad can
carry a large share of all impressions) to one task. Both sides are therefore
also keyed by a time bucket: the left row by the bucket of its own time, the
right row by every bucket that ``[right_time - within, right_time]`` touches
(two at most when the bucket is at least ``within`` long). A pair meets in
exactly one bucket, so no pair is produced twice and a left row never loses a
partner, while a hot key is spread over as many tasks as it has buckets.
Buckets default to six times ``within`` (at least a minute), so only about
one right row in six is copied into a second bucket, while a month of data
still gives a hot key tens of thousands of buckets. The
time range stays a plain comparison of the event-time columns, which is what a
streaming join needs to bound and evict its state under watermarks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import duration_us, interval

JOIN_TYPES = {
    "inner": "inner",
    "left_outer": "left_outer",
    "leftouter": "left_outer",
    "left": "left_outer",
}

_LB = "__tidemark_bucket"
_RB = "__tidemark_bucket_r"
_LK, _RK = "__left_id", "__right_id"


def _bucket(ts: Column, bucket_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_us)).cast("bigint")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    within: str | int | float | timedelta = "10 seconds",
    how: str = "inner",
    bucket: str | int | float | timedelta | None = None,
) -> DataFrame:
    """Join rows of ``right`` that fall within ``within`` after rows of ``left``.

    ``how`` is ``"inner"`` or ``"left_outer"``; the left outer form keeps each
    left row without a partner once, with NULL right columns. ``bucket`` is the
    length of the time buckets used to spread hot keys (defaults to six times
    ``within``, at least one minute); ``bucket=0`` joins on the key alone.
    Output columns are the left columns followed by the right columns.
    """
    join_type = JOIN_TYPES.get(how.lower().replace(" ", "")) if isinstance(how, str) else None
    if join_type is None:
        raise ValueError(f"unknown join type {how!r}; use 'inner' or 'left_outer'")
    within_us = duration_us(within)
    if within_us < 0:
        raise ValueError("within must not be negative")
    bucket_us = max(6 * within_us, 60_000_000) if bucket is None else duration_us(bucket)

    span = interval(timedelta(microseconds=within_us))
    lt, rt = F.col(left_time), F.col(right_time)
    if bucket_us <= 0:
        cond = (
            (left[left_key] == right[right_key])
            & (right[right_time] >= left[left_time])
            & (right[right_time] <= left[left_time] + span)
        )
        out_cols = [left[c] for c in left.columns] + [right[c] for c in right.columns]
        return left.join(right, cond, join_type).select(*out_cols)

    # Keys computed after the watermarks: Spark would otherwise drop rows with a
    # NULL key before the watermark sees how late they are.
    left_id = F.when(lt.isNotNull(), F.col(left_key))
    right_id = F.when(rt.isNotNull(), F.col(right_key))
    lb = left.withColumns({_LB: _bucket(lt, bucket_us), _LK: left_id})
    rb = right.withColumn(_RK, right_id).withColumn(
        _RB,
        F.explode(
            F.sequence(
                _bucket(rt - span, bucket_us),
                _bucket(rt, bucket_us),
            )
        ),
    )
    cond = (
        (lb[_LK] == rb[_RK])
        & (lb[_LB] == rb[_RB])
        & (rb[right_time] >= lb[left_time])
        & (rb[right_time] <= lb[left_time] + span)
    )
    return lb.join(rb, cond, join_type).select(
        *[lb[c] for c in left.columns], *[rb[c] for c in right.columns]
    )
