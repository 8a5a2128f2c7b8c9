"""Array and key/value column expressions.

Key/value lists arrive as ``array<struct<key, value>>``.  They are read as maps in which a
repeated key keeps its last entry; keys compare exactly.  The de-duplication is done with
higher-order functions on the row itself, so it never raises on duplicate keys and needs
no session setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_entry_per_key(entries: Column) -> Column:
    """Entries with a non-null key, keeping only the last entry of each key, in last-seen order."""
    keyed = F.filter(entries, lambda e: e["key"].isNotNull())
    rev = F.reverse(keyed)
    firsts = F.filter(
        rev,
        lambda e, i: ~F.exists(F.slice(rev, 1, i), lambda other: other["key"] == e["key"]),
    )
    return F.reverse(firsts)


def entry_value(entries: Column, key: str) -> Column:
    """Value of the last entry whose key equals ``key``; null when absent."""
    hits = F.filter(entries, lambda e: e["key"] == F.lit(key))
    return F.when(F.size(hits) > 0, F.element_at(hits, -1)["value"])


def distinct_keys(entries: Column) -> Column:
    """Distinct non-null keys, sorted by code point."""
    keys = F.transform(entries, lambda e: e["key"])
    return F.array_sort(F.array_distinct(F.filter(keys, lambda k: k.isNotNull())))


def join_longs(values: Column, sep: str = ",") -> Column:
    """Whole numbers as decimal text joined by ``sep``."""
    return F.array_join(F.transform(values, lambda v: v.cast("string")), sep)


def repeat_position(values: Column) -> Column:
    """1-based position of the first element equal to the first one, searching from position 2; 0 when none.

    Null for a null list.
    """
    rest = F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0)))
    pos = F.array_position(rest, F.get(values, 0))
    found = F.when(pos > 0, pos + 1).otherwise(F.lit(0))
    return F.when(values.isNull(), F.lit(None)).when(F.size(values) == 0, F.lit(0)).otherwise(found).cast("int")


def first_seen_distinct(values: Column) -> Column:
    """Non-null elements without repeats, each kept at its first position."""
    return F.array_distinct(F.filter(values, lambda v: v.isNotNull()))


def rotate_left(values: Column, steps: int = 1) -> Column:
    """The list with its first ``steps`` elements popped from the front and appended at the end."""
    n = F.size(values)
    k = F.when(n > 0, F.lit(steps) % n).otherwise(F.lit(0))
    return F.concat(F.slice(values, k + 1, F.greatest(n - k, F.lit(0))), F.slice(values, 1, k))


def set_at(values: Column, index: int, value: Column) -> Column:
    """The list with its element at 0-based ``index`` replaced by ``value`` (unchanged when out of range)."""
    return F.transform(values, lambda x, i: F.when(i == index, value).otherwise(x))


def pop_at(values: Column, index: int = -1) -> Column:
    """The list without its element at 0-based ``index`` (negative counts from the end)."""
    n = F.size(values)
    k = F.lit(index) if index >= 0 else n + index
    return F.when((k < 0) | (k >= n), values).otherwise(
        F.concat(F.slice(values, 1, k), F.slice(values, k + 2, F.greatest(n - k - 1, F.lit(0))))
    )


def insert_at(values: Column, index: int, value: Column) -> Column:
    """The list with ``value`` inserted before 0-based ``index`` (appended when ``index`` is past the end)."""
    n = F.size(values)
    k = F.least(F.lit(index), n)
    return F.concat(F.slice(values, 1, k), F.array(value), F.slice(values, k + 1, F.greatest(n - k, F.lit(0))))


def attribute_map(entries: Column) -> Column:
    """Key/value entries as a map; a repeated key keeps its last value and entries with a null key are left out."""
    return F.map_from_entries(last_entry_per_key(entries))


def upsert_entries(entries: Column, updates: dict[str, Column]) -> Column:
    """Entries (last one per key) with ``updates`` applied: existing keys replaced, new keys added at the end."""
    kept = F.filter(last_entry_per_key(entries), lambda e: ~e["key"].isin(*updates.keys()))
    added = F.array(*[F.struct(F.lit(k).alias("key"), v.cast("string").alias("value")) for k, v in updates.items()])
    return F.concat(kept, added)
