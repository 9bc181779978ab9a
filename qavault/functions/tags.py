"""Parse a post's tag list, which is stored as a single string: ``<a><b>``.

Both functions expect the cleaned string. It is at most 250 characters long, so a post has fewer
than 100 tags even with adversarial input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    lit,
    regexp_extract_all,
    split,
    transform,
)

from qavault.functions.columns import ColumnOrName

# A tag name cannot start or end with a bracket, but may contain any run of brackets without "><".
_TAG_NAME_PATTERN = r"[^<>]++(?:<*+>*+[^<>]++)*+"


def tag_mentions(tags: ColumnOrName) -> Column:
    """Return all tag entries in order, as counted by the dashboard.

    Duplicates are preserved, and ``<>`` yields an empty tag name.
    """
    entries = array_remove(split(tags, "><"), "")
    return transform(entries, lambda entry: btrim(entry, lit("<>")))


def tag_names(tags: ColumnOrName) -> Column:
    """Return the distinct, non-empty names among :func:`tag_mentions`.

    Uses a single regex because a higher-order function would disable whole-stage codegen.
    """
    return array_distinct(regexp_extract_all(tags, lit(_TAG_NAME_PATTERN), 0))
