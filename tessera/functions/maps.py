"""Editing maps inside expressions.

An edit is itself a map: it sets its keys, and a null value marks a key as deleted. The marks stay
until ``without_deleted`` takes them out, so edits may be merged in any grouping before they are applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def merge_maps(old: Column, edit: Column) -> Column:
    """``old`` with the keys of ``edit`` set to its values."""
    return F.map_concat(F.map_filter(old, lambda key, _: ~F.map_contains_key(edit, key)), edit)


def set_key(old: Column, key: Column, value: Column) -> Column:
    """``old`` with one key set; a null value marks it as deleted."""
    return F.map_concat(F.map_filter(old, lambda known, _: known != key), F.create_map(key, value))


def without_deleted(edited: Column) -> Column:
    """The map without the keys that are marked as deleted."""
    return F.map_filter(edited, lambda _, value: value.isNotNull())
