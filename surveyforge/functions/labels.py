"""Functions over nested review JSON: label lists, the first store entry, brace literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_labels(items: Column) -> Column:
    """Labels of a list of objects: every ``name`` if all elements have that key, else every ``description``.

    ``items`` is ``array<map<string,string>>`` so an absent key can be told from
    a null value. An empty list gives an empty array, a missing list null; order
    is kept.
    """
    all_named = F.forall(items, lambda e: F.coalesce(F.map_contains_key(e, F.lit("name")), F.lit(False)))
    return F.when(items.isNull(), F.lit(None)).when(
        all_named, F.transform(items, lambda e: F.element_at(e, F.lit("name")))
    ).otherwise(F.transform(items, lambda e: F.try_element_at(e, F.lit("description"))))


def first_entry(m: Column) -> Column:
    """Value under the first key of a map in document order (null for a null or empty map)."""
    return F.try_element_at(F.map_values(m), F.lit(1))


# Labels that a brace literal must quote: empty, or holding a comma, quote,
# backslash, brace or white space.
_NEEDS_QUOTES = r'(^$)|[,"\\{}\s]'


def array_literal(arr: Column) -> Column:
    """Render a text array as a brace literal ``{a,b}`` that reads back element by element.

    Labels with separators, quotes, braces, white space, nothing, or equal to
    NULL (any case) are double-quoted with ``"`` and ``\\`` escaped by a
    backslash; a null label is ``NULL`` unquoted; a null list stays null.
    """
    def render(label):
        escaped = F.regexp_replace(F.regexp_replace(label, r"\\", r"\\\\"), '"', r'\\"')
        quoted = F.concat(F.lit('"'), escaped, F.lit('"'))
        needs = label.rlike(_NEEDS_QUOTES) | (F.upper(label) == F.lit("NULL"))
        return F.when(label.isNull(), F.lit("NULL")).when(needs, quoted).otherwise(label)

    return F.when(arr.isNull(), F.lit(None)).otherwise(
        F.concat(F.lit("{"), F.array_join(F.transform(arr, render), ","), F.lit("}"))
    )
