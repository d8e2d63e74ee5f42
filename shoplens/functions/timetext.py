"""Time expressions on zone-less timestamps.

The shop's timestamps are TIMESTAMP_NTZ. These helpers format and truncate
them arithmetically, so results never depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_local_text(ts) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss`` plus ``.ffffff`` only when the fraction is non-zero."""
    t = _col(ts)
    whole = F.regexp_replace(F.substring(t.cast("string"), 1, 19), " ", "T")
    micros = (F.extract(F.lit("SECOND"), t) * F.lit(1000000)).cast("bigint") % F.lit(1000000)
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(whole, F.coalesce(fraction, F.lit("")))


def month_key(ts) -> Column:
    """Calendar month of a timestamp or date as ``yyyy-MM``."""
    d = F.to_date(_col(ts))
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def month_label(ts) -> Column:
    """Calendar month of a timestamp or date as ``MM/yy``."""
    d = F.to_date(_col(ts))
    return F.format_string("%02d/%02d", F.month(d), F.year(d) % 100)


def hour_start(ts) -> Column:
    """A zone-less timestamp truncated to the start of its hour."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` as double, exact to microseconds."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(1000000.0)


def session_file_number(source_file) -> Column:
    """The number ``n`` of an export file named ``sessions_<n>.json`` (any folder)."""
    n = F.regexp_extract(_col(source_file), r"sessions_(\d+)\.json$", 1)
    return F.when(n != "", n.cast("bigint"))


_EPOCH = "1970-01-01 00:00:00"


def as_instant(ts) -> Column:
    """A zone-less timestamp as an instant, reading the wall clock as UTC.

    Event-time features of Structured Streaming need instants; converting
    arithmetically keeps the mapping one-to-one in every session time zone.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(ts))
    return F.timestamp_micros(micros)


def as_local(instant) -> Column:
    """Inverse of :func:`as_instant`: an instant back to its UTC wall clock."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.lit(_EPOCH).cast("timestamp_ntz"))
