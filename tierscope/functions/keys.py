"""Column expressions that treat object keys as paths.

A key is split into segments on slashes, keeping empty segments. Its prefixes consist of its
first 1, 2, ... segments, excluding the file name. A key without a slash is its own prefix.
Prefixes have no trailing delimiter, so a prefix at level L contains L - 1 slashes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LEVEL = 5
FOLDER_LEVEL = 2


def segment_count(path: Column | str) -> Column:
    """Return the number of segments in a path. For a prefix, this is its level."""
    return F.octet_length(path) - F.octet_length(F.replace(path, F.lit("/"))) + 1


def prefix_at(path: Column | str, level: Column) -> Column:
    """Return the first `level` segments of a key or prefix."""
    return F.call_function("substring_index", path, F.lit("/"), level.cast("int"))


def deepest_level(key: Column | str, max_level: int | None = MAX_LEVEL) -> Column:
    """Return the level of the key's longest prefix, capped at `max_level` unless it is `None`."""
    level = F.greatest(segment_count(key) - 1, F.lit(1))
    return level if max_level is None else F.least(level, F.lit(max_level))


def deepest_prefix(key: Column | str, max_level: int | None = MAX_LEVEL) -> Column:
    """Return the key's longest prefix up to `max_level`. All shorter prefixes can be derived from it."""
    return prefix_at(key, deepest_level(key, max_level))


def folder(key: Column | str = "key") -> Column:
    """Return the prefix, at most two levels deep, that identifies a dataset or project."""
    return deepest_prefix(key, FOLDER_LEVEL).alias("folder")


def top_prefix(key: Column | str = "key") -> Column:
    """Return the first segment of a key."""
    return F.substring_index(key, "/", 1).alias("top_prefix")


def parent_prefix(prefix: Column | str) -> Column:
    """Return the parent prefix, or null for a top-level prefix."""
    level = segment_count(prefix)
    return F.when(level > 1, prefix_at(prefix, level - 1))


def file_name(key: Column | str = "key") -> Column:
    """Return the text after the last slash, or the whole key if it has no slash."""
    return F.substring_index(key, "/", -1)


def directory(key: Column | str = "key") -> Column:
    """Return the key up to and including its last slash, or an empty string if it has no slash."""
    return F.left(key, F.length(key) - F.length(file_name(key)))
