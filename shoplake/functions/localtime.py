"""Local dates and times at a fixed UTC offset, by integer arithmetic.

Event times are epoch milliseconds. Local days, hours and date-time text are
derived with arithmetic on the epoch value, so the result never depends on
the session time zone and stays inside generated code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "+08:00"
DAY_MS = 86_400_000
HOUR_MS = 3_600_000
LOCAL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_OFFSET = re.compile(r"^(?:UTC|GMT)?([+-])(\d{1,2})(?::?(\d{2}))?$")


def offset_ms(tz: str) -> int:
    """Milliseconds east of UTC for an offset such as ``+08:00`` or ``UTC``."""
    if tz in ("UTC", "GMT", "Z", "+00:00"):
        return 0
    m = _OFFSET.match(tz.strip())
    if not m:
        raise ValueError(f"time zone must be a fixed offset like +08:00, got {tz!r}")
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3) or 0) * 60) * 1000


def offset_text(tz: str) -> str:
    off = offset_ms(tz) // 60000
    sign = "+" if off >= 0 else "-"
    return f"{sign}{abs(off) // 60:02d}:{abs(off) % 60:02d}"


def _floor_div(col: Column, divisor: int) -> Column:
    return F.floor(col / F.lit(divisor))


def local_day(ms: Column, tz: str = DEFAULT_TZ) -> Column:
    """DATE of an epoch-millisecond instant at the offset."""
    return F.date_from_unix_date(_floor_div(ms + F.lit(offset_ms(tz)), DAY_MS).cast("int"))


def local_text(ms: Column, tz: str = DEFAULT_TZ, unit: str = "second") -> Column:
    """'yyyy-MM-dd HH:mm:ss' of an instant at the offset; ``unit='hour'`` gives
    'yyyy-MM-dd HH:00:00'."""
    local = ms + F.lit(offset_ms(tz))
    day = F.date_from_unix_date(_floor_div(local, DAY_MS).cast("int")).cast("string")
    sec_of_day = F.pmod(_floor_div(local, 1000), F.lit(86400))
    hh = F.lpad((sec_of_day / 3600).cast("int").cast("string"), 2, "0")
    if unit == "hour":
        return F.concat(day, F.lit(" "), hh, F.lit(":00:00"))
    mm = F.lpad(((sec_of_day % 3600) / 60).cast("int").cast("string"), 2, "0")
    ss = F.lpad((sec_of_day % 60).cast("string"), 2, "0")
    return F.concat(day, F.lit(" "), hh, F.lit(":"), mm, F.lit(":"), ss)


def local_hour_text(ms: Column, tz: str = DEFAULT_TZ) -> Column:
    return local_text(ms, tz, unit="hour")


def parse_local_ms(text: Column, tz: str = DEFAULT_TZ) -> Column:
    """Epoch milliseconds of a 'yyyy-MM-dd HH:mm:ss' local time; null when unparseable."""
    stamped = F.concat(text, F.lit(offset_text(tz)))
    return F.unix_millis(F.try_to_timestamp(stamped, F.lit(LOCAL_TIME_FORMAT + "XXX")))
