"""Wall-clock time arithmetic.

Bar times are exchange wall-clock times.  Cut-offs are computed in whole epoch
seconds of that wall clock, independent of the session time zone, by going
through ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_seconds(c: str | Column) -> Column:
    """Epoch seconds of a timestamp's wall-clock reading, as a bigint."""
    ntz = _col(c).cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", F.expr(_EPOCH), ntz)


def from_wall_seconds(c: str | Column) -> Column:
    """Timestamp whose wall-clock reading is the given number of epoch seconds."""
    ntz = F.timestamp_add("SECOND", _col(c).cast("bigint"), F.expr(_EPOCH))
    return ntz.cast("timestamp")


def to_session_timestamp(c: str | Column) -> Column:
    """Same wall-clock reading as a session (``TIMESTAMP``) value."""
    return _col(c).cast("timestamp")
