"""Creation-time parsing and time-zone independent time arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 with a required offset: date, 'T', HH:mm, optional :ss with an
# optional 1-9 digit fraction, then Z or +HH:MM / -HH:MM, then an optional
# bracketed region name, which is ignored.
CREATED_AT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?\z"
)
_NORMALIZED_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def parse_created_at(text: Column | str) -> Column:
    """Instant of a creation-time text, or null when its shape is not accepted.

    The text is first checked against :data:`CREATED_AT_PATTERN` and rewritten
    to one fixed layout (seconds default to 00, the fraction is cut to
    microseconds, ``Z`` becomes ``+00:00``), so date-only, offset-free,
    space-separated or weekday forms give null instead of a guessed instant.
    Impossible dates such as month 13 also give null; nothing throws.
    """
    col = F.col(text) if isinstance(text, str) else text
    shaped = col.rlike(CREATED_AT_PATTERN)

    def group(i: int) -> Column:
        return F.regexp_extract(col, CREATED_AT_PATTERN, i)

    seconds = F.when(group(3) == "", F.lit("00")).otherwise(group(3))
    fraction = F.rpad(F.substring(group(4), 1, 6), 6, "0")
    offset = F.when(group(5) == "Z", F.lit("+00:00")).otherwise(group(5))
    normalized = F.concat(group(1), F.lit("T"), group(2), F.lit(":"), seconds, F.lit("."), fraction, offset)
    return F.when(shaped, F.try_to_timestamp(normalized, F.lit(_NORMALIZED_FORMAT)))


def floor_ts(ts: Column | str, unit_us: int) -> Column:
    """Floor a timestamp to a multiple of ``unit_us`` microseconds since the epoch.

    Unlike ``date_trunc`` this does not depend on the session time zone.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_us)))


def on_boundary(ts: Column | str, unit_us: int) -> Column:
    """True when the timestamp is an exact multiple of ``unit_us``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.unix_micros(col), F.lit(unit_us)) == 0


def plus_us(ts: Column | str, micros: int) -> Column:
    """Shift a timestamp by a whole number of microseconds."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.unix_micros(col) + F.lit(micros))
