"""Column expressions over object keys and file URIs.

A key is an object's name relative to the landing root, e.g.
``landing/hydro/gauge_readings/ST-001/2026-07-14/19-00-00000.json``. Its
canonical URI is ``<root>/<key>``, unencoded, so the mapping is one-to-one and
reversible. Tables written by older loads hold URIs in which space and ``%`` are
percent-encoded; ``key_from_uri`` reads those.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listing rules shared by every prefix load: a JSON suffix in any case, and no
# path segment that starts with "_" or "." (Spark's file readers skip such names).
HIDDEN_SEGMENT = r"(^|/)[_.]"
HIDDEN_LAST_SEGMENT = r"(^|/)[_.][^/]*$"


def strip_leading_slashes(key: Column) -> Column:
    """Remove every leading '/' of a key; case and other white space are kept."""
    return F.regexp_replace(key, r"^/+", "")


def normalise_prefix(prefix: str) -> str:
    return prefix.lstrip("/")


def has_json_suffix(key: Column) -> Column:
    return F.lower(key).endswith(".json")


def has_hidden_segment(key: Column) -> Column:
    return key.rlike(HIDDEN_SEGMENT)


def has_hidden_name(key: Column) -> Column:
    """True when the key's last segment (the file name) starts with '_' or '.'."""
    return key.rlike(HIDDEN_LAST_SEGMENT)


def is_listable(key: Column) -> Column:
    """A JSON object that a prefix listing returns: JSON suffix, no hidden segment."""
    return has_json_suffix(key) & ~has_hidden_segment(key)


def under_prefix(key: Column, prefix: str) -> Column:
    """Plain, case-sensitive string-prefix match; pushed down to Parquet scans."""
    return key.startswith(normalise_prefix(prefix))


def source_uri(key: Column, root: str) -> Column:
    """The canonical URI of a key: root + '/' + key without leading '/'."""
    return F.concat(F.lit(root.rstrip("/") + "/"), strip_leading_slashes(key))


def key_of_source(uri: Column, root: str) -> Column:
    """The key of a canonical URI, the reverse of ``source_uri``."""
    return F.substring(uri, len(root.rstrip("/")) + 2, 1 << 30)


def key_from_uri(uri: Column, root: str) -> Column:
    """Key of a recorded source-file URI: strip the root, then percent-decode.

    '+' is kept as is (it is a literal plus in a path, not an encoded space);
    text that is not valid percent-encoding is returned undecoded.
    """
    base = root.rstrip("/") + "/"
    rel = F.when(uri.startswith(base), F.substring(uri, len(base) + 1, 1 << 30)).otherwise(uri)
    decoded = F.try_url_decode(F.replace(rel, F.lit("+"), F.lit("%2B")))
    return F.coalesce(decoded, rel)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


# The key-to-URI map stated in DuckDB SQL, for cross-checking.
SOURCE_URI_SQL = r"""
SELECT key, 's3a://raw-intake/' || regexp_replace(key, '^/+', '') AS uri FROM landing_objects
"""
