"""Session-level helpers: durations, and where jobs keep their state.

Jobs never pick a machine-local folder for outputs or checkpoints. Everything a
job writes on its own behalf goes under the shared folder the cluster names in
``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``), so that a lost
executor or a restarted driver finds the same files.
"""

from __future__ import annotations

import re
import uuid
from datetime import timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_UNITS_US = {
    "microsecond": 1,
    "us": 1,
    "millisecond": 1_000,
    "ms": 1_000,
    "second": 1_000_000,
    "sec": 1_000_000,
    "s": 1_000_000,
    "minute": 60_000_000,
    "min": 60_000_000,
    "m": 60_000_000,
    "hour": 3_600_000_000,
    "h": 3_600_000_000,
    "day": 86_400_000_000,
    "d": 86_400_000_000,
    "week": 604_800_000_000,
}

_DURATION = re.compile(r"\s*(\d+(?:\.\d+)?)\s*([a-z]+)\s*$", re.IGNORECASE)


def duration_us(value: str | int | float | timedelta) -> int:
    """Length of a duration in microseconds.

    Accepts Spark-style text (``"10 seconds"``, ``"1 hour"``, ``"500 ms"``),
    a ``timedelta``, or a number of seconds.
    """
    if isinstance(value, timedelta):
        return int(round(value.total_seconds() * 1_000_000))
    if isinstance(value, (int, float)):
        return int(round(value * 1_000_000))
    parts = re.findall(r"\d+(?:\.\d+)?\s*[a-zA-Z]+", value)
    if not parts or "".join(parts).replace(" ", "") != value.replace(" ", ""):
        raise ValueError(f"not a duration: {value!r}")
    total = 0
    for part in parts:
        m = _DURATION.match(part)
        unit = m.group(2).lower() if m else ""
        if unit not in _UNITS_US and unit.endswith("s"):
            unit = unit[:-1]
        if not m or unit not in _UNITS_US:
            raise ValueError(f"not a duration: {value!r}")
        total += int(round(float(m.group(1)) * _UNITS_US[unit]))
    return total


def duration_text(value: str | int | float | timedelta) -> str:
    """Spark duration string (``"<n> microseconds"``) for any accepted duration."""
    return f"{duration_us(value)} microseconds"


def interval(value: str | int | float | timedelta) -> Column:
    """Day-time interval literal of the given length, exact to the microsecond."""
    us = duration_us(value)
    days, rest = divmod(us, 86_400_000_000)
    hours, rest = divmod(rest, 3_600_000_000)
    minutes, rest = divmod(rest, 60_000_000)
    seconds, micros = divmod(rest, 1_000_000)
    return F.expr(
        f"INTERVAL '{days} {hours:02d}:{minutes:02d}:{seconds:02d}.{micros:06d}' DAY TO SECOND"
    )


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint directory setting, or
    else one under the session's warehouse, which executors reach as well."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{scratch_root(spark)}/tidemark/{job}/{uuid.uuid4().hex}"
