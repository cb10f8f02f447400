"""Request paths, routes, query strings and object-store locations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from colcensus.functions.fields import ascii_lower

UUID_SEGMENT = ("(?<=^|/)[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}"
                "-[0-9a-fA-F]{12}(?=/|\\z)")
POLL_PATH = "^/(statistics|wordcount)/([^/]+)/status\\z"
SUBMIT_ROUTES = ("/statistics", "/spark_task")
SIGN_ROUTE = "/upload/sign_s3"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_before_query(path) -> Column:
    return F.substring_index(_col(path), "?", 1)


def query_string(path) -> Column:
    """Text after the first ``?``, NULL when there is none."""
    p = _col(path)
    return F.when(F.instr(p, "?") > 0, F.regexp_extract(p, "(?s)^[^?]*\\?(.*)\\z", 1))


def drop_one_trailing_slash(p) -> Column:
    p = _col(p)
    return F.when((p != "/") & p.endswith("/"), p.substr(F.lit(1), F.length(p) - 1)).otherwise(p)


def route_of(path) -> Column:
    """Path before ``?``, one trailing ``/`` dropped, UUID segments replaced by ``<id>``."""
    return F.regexp_replace(drop_one_trailing_slash(path_before_query(path)), UUID_SEGMENT, "<id>")


def poll_kind(path) -> Column:
    """``statistics`` or ``wordcount`` for status-poll paths, else NULL."""
    p = drop_one_trailing_slash(path_before_query(path))
    return F.when(p.rlike(POLL_PATH), F.regexp_extract(p, POLL_PATH, 1))


def poll_job_id(path) -> Column:
    """Lower-cased job id of a status-poll path, else NULL."""
    p = drop_one_trailing_slash(path_before_query(path))
    return F.when(p.rlike(POLL_PATH), F.lower(F.regexp_extract(p, POLL_PATH, 2)))


def location_job_id(location) -> Column:
    """Lower-cased id after ``/statistics/`` or ``/wordcount/`` in a status URL."""
    loc = _col(location)
    pat = "/(?:statistics|wordcount)/([^/?#]+)"
    return F.when(loc.rlike(pat), F.lower(F.regexp_extract(loc, pat, 1)))


def percent_decode(value) -> Column:
    """Percent-decode as UTF-8 with ``+`` read as a space.

    A malformed escape leaves the text as it was rather than failing the job.
    """
    v = _col(value)
    return F.coalesce(F.try_url_decode(v), v)


def query_param(path, name: str) -> Column:
    """Decoded value of the first ``name=value`` pair of the query string, NULL if absent."""
    pairs = F.split(query_string(path), "&", -1)
    hits = F.filter(pairs, lambda x: F.substring_index(x, "=", 1) == F.lit(name))
    first = F.get(hits, 0)
    value = F.when(F.instr(first, "=") > 0,
                   F.regexp_extract(first, "(?s)^[^=]*=(.*)\\z", 1)).otherwise(F.lit(""))
    return F.when(first.isNotNull(), percent_decode(value))


def extension(file_name) -> Column:
    """Text after the last ``.``, ASCII lower-cased; ``''`` when it ends in ``.``, NULL without ``.``."""
    fn = _col(file_name)
    return F.when(F.instr(fn, ".") > 0, ascii_lower(F.substring_index(fn, ".", -1)))


URL_PARTS = "(?s)^([^:/]+)://([^/]*)/(.*)\\z"


def url_scheme(url) -> Column:
    return F.lower(F.regexp_extract(_col(url), URL_PARTS, 1))


def url_bucket(url) -> Column:
    scheme = url_scheme(url)
    host = F.regexp_extract(_col(url), URL_PARTS, 2)
    return (F.when(scheme.isin("s3n", "s3a", "s3"), host)
            .when(scheme == "https", F.substring_index(host, ".", 1)))


def url_key(url) -> Column:
    return F.regexp_extract(_col(url), URL_PARTS, 3)


def s3a_path(url) -> Column:
    """Readable ``s3a://bucket/key`` for an upload location (``s3n`` is retired)."""
    bucket = url_bucket(url)
    return F.when(bucket.isNotNull(), F.concat(F.lit("s3a://"), bucket, F.lit("/"), url_key(url)))


def same_object_url(url) -> Column:
    """Comparable form of a location: the ``s3n`` scheme read as ``s3a``."""
    return F.regexp_replace(_col(url), "^s3n://", "s3a://")
