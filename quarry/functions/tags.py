"""Tag lists: posts store tags as pipe-wrapped text such as ``|sql|index|``."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SEP = "|"


def tag_list(tags: Column | str) -> Column:
    """Strip every leading and trailing pipe, then split on the pipe.

    Empty text gives an empty array and NULL gives NULL, so ``explode``
    yields no row for either.  Empty elements between two pipes are kept
    as ``''``.
    """
    c = F.col(tags) if isinstance(tags, str) else tags
    trimmed = F.btrim(c, F.lit(SEP))
    return (F.when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, r"\|", -1)))


def has_whole_tag(tags: Column | str, tag: str) -> Column:
    """Case-sensitive whole-tag test: the text contains ``|tag|``."""
    c = F.col(tags) if isinstance(tags, str) else tags
    return c.contains(SEP + tag + SEP)


def has_tag_substring(tags: Column | str, tag: str) -> Column:
    """Case-sensitive plain substring test (no wildcard meaning for ``_`` or ``%``)."""
    c = F.col(tags) if isinstance(tags, str) else tags
    return c.contains(tag)


def ordered_pairs(tag_array: Column) -> Column:
    """All ``(tag1, tag2)`` from two positions of the list with ``tag1 < tag2``.

    Binary string order.  A tag listed twice repeats its pairs, matching a
    lateral unnest of the list against itself.
    """
    return F.filter(
        F.flatten(F.transform(tag_array, lambda x: F.transform(
            tag_array, lambda y: F.named_struct(F.lit("tag1"), x, F.lit("tag2"), y)))),
        lambda p: p["tag1"] < p["tag2"],
    )


def distinct_pairs(tag_array: Column) -> Column:
    """Unordered pairs of distinct elements, each once, as ``tag1 < tag2``."""
    return ordered_pairs(F.array_distinct(tag_array))
