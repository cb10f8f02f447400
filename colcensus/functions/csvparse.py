"""Quote-aware parsing of one CSV line with JVM regular expressions.

Rules: fields separate at commas. A field that starts with a double quote is
quoted: it runs to the next quote not followed by another quote, may hold commas,
and a doubled quote inside it stands for one quote. Any other field is taken as
is, up to the next comma. A line with an unclosed quote, or with text between a
closing quote and the next comma, is rejected whole (``parse_csv_line`` gives
NULL). Possessive quantifiers keep matching linear on very long lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
_PLAIN = '[^",][^,]*+'
_FIELD = f"(?:{_QUOTED}|{_PLAIN}|)"
# A whole line: fields separated by commas and nothing else.
VALID_LINE = f"^{_FIELD}(?:,{_FIELD})*+\\z"
# One field, anchored at the line start or just after a comma and ending at a
# comma or the line end.
FIELD_MATCH = f"(?<=^|,){_FIELD}(?=,|\\z)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_line_is_valid(line) -> Column:
    return _col(line).rlike(VALID_LINE)


def parse_csv_line(line) -> Column:
    """``array<string>`` of the line's fields, or NULL when the line is rejected."""
    c = _col(line)
    raw = F.regexp_extract_all(c, F.lit(FIELD_MATCH), 0)

    def unquote(x):
        inner = x.substr(F.lit(2), F.length(x) - 2)
        return F.when(x.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)

    return F.when(csv_line_is_valid(c), F.transform(raw, unquote))
