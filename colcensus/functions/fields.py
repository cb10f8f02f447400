"""Splitting delimited lines into fields and testing the missing-value marker."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_MARKER = "-1"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line, sep: str = ",") -> Column:
    """Split on every occurrence of ``sep``, keeping empty and trailing fields.

    No quote or escape handling: ``a,"b,c"`` gives three fields. A blank line gives
    one empty field. ``split`` takes a regular expression, so the separator is
    quoted literally.
    """
    return F.split(_col(line), "\\Q" + sep + "\\E", -1)


def field(fields, pos: int) -> Column:
    """Field ``pos`` (0-based) of an array, NULL when the array is shorter."""
    return F.get(_col(fields), F.lit(pos))


def strip_trailing_cr(line) -> Column:
    """Remove one carriage return at the end of a line, if present."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def strip_bom(line, where=True) -> Column:
    """Remove one leading byte-order mark (U+FEFF) where ``where`` holds."""
    c = _col(line)
    cond = c.startswith("\ufeff")
    if where is not True:
        cond = cond & _col(where)
    return F.when(cond, c.substr(F.lit(2), F.length(c))).otherwise(c)


def is_missing(value, sentinel: str = MISSING_MARKER, match: str = "contains") -> Column:
    """True when ``value`` is NULL or carries the missing-value marker.

    ``match="contains"`` treats any value holding the marker as missing (so
    ``h-10`` is missing, as the device report has always counted it);
    ``match="equals"`` only the marker itself.
    """
    c = _col(value)
    if match == "contains":
        test = c.contains(sentinel)
    elif match == "equals":
        test = c == F.lit(sentinel)
    else:
        raise ValueError(f"match must be 'contains' or 'equals', not {match!r}")
    return F.coalesce(test, F.lit(True))


def is_real_handle(value, sentinel: str = MISSING_MARKER) -> Column:
    """A handle that is present: not NULL and without the marker substring."""
    return ~is_missing(value, sentinel, "contains")


def hour_of(name: str) -> Column:
    """The full hour of a zone-free timestamp column, whatever the session's time zone.

    ``date_trunc`` would read the value in that zone, where two hours can be one.
    """
    into_hour = F.expr(f"make_dt_interval(0, 0, minute(`{name}`), extract(SECOND FROM `{name}`))")
    return (F.col(name).cast("timestamp_ntz") - into_hour).alias("hour")


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds as a double, NULL when either side is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)


def ascii_lower(value) -> Column:
    """Lower-case ASCII letters only, leaving every other character unchanged."""
    return F.translate(_col(value), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
