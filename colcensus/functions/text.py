"""Tokens of text lines and Unicode helpers.

Tokenising follows the word-count job: split on every single ASCII space, keep
case, punctuation, tabs and Unicode as stored. Repeated, leading or trailing
spaces and blank lines give the empty token ``''``, which is counted.
"""

from __future__ import annotations

import unicodedata
import uuid

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from colcensus.functions.udf_support import ship_by_value

ship_by_value(__name__)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(line) -> Column:
    """``array<string>`` of space-separated tokens; k spaces give k+1 tokens."""
    return F.split(_col(line), " ", -1)


def has_non_ascii(value) -> Column:
    """True when the string holds a code point above U+007F."""
    return _col(value).rlike("[^\\x00-\\x7F]")


@F.pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC normal form (vectorised over an Arrow batch)."""
    return values.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


@F.pandas_udf(StringType())
def casefold_key(values: pd.Series) -> pd.Series:
    """NFC, then full Unicode case folding (``ß`` -> ``ss``), then NFC again."""
    def key(s):
        if s is None:
            return None
        return unicodedata.normalize("NFC", unicodedata.normalize("NFC", s).casefold())
    return values.map(key)


def name_uuid(namespace: uuid.UUID, name: Column) -> Column:
    """The version-5 UUID of a name, as Python's ``uuid.uuid5`` gives it."""
    h = F.sha1(F.concat(F.unhex(F.lit(namespace.hex)), F.encode(name, "utf-8")))
    variant = F.translate(F.substring(h, 17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("5"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))
