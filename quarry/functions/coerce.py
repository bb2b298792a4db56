"""Typing rules for archive values, as Spark column expressions.

Every rule maps raw attribute text (NULL when the attribute is absent) to a
typed value, turning text that does not parse into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from quarry import schema as S

INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
# Years start at 0001.
DATE_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
_H = "[0-9a-fA-F]"
_PLAIN_UUID = f"(?:{_H}{{32}}|{_H}{{8}}-{_H}{{4}}-{_H}{{4}}-{_H}{{4}}-{_H}{{12}})"
UUID_TEXT = f"^(?:{_PLAIN_UUID}|\\{{{_PLAIN_UUID}\\}})\\z"


def looks_integer(raw: Column) -> Column:
    return raw.rlike(INTEGER_TEXT)


def to_int(raw: Column, kind: str = S.INT) -> Column:
    """Optional spaces, one sign, ASCII digits; anything else or out of range is NULL."""
    target = "short" if kind == S.SMALLINT else "int"
    return F.when(looks_integer(raw), F.trim(raw).try_cast(target))


def int_out_of_range(raw: Column, kind: str) -> Column:
    """True for integer-shaped text outside the column type's range, the only such text that has no typed value."""
    return looks_integer(raw) & to_int(raw, kind).isNull()


def to_timestamp(raw: Column) -> Column:
    """Remove every ``Z``, then accept ``YYYY-MM-DD`` or ``YYYY-MM-DDTHH:MM:SS[.ffffff]``."""
    s = F.replace(raw, F.lit("Z"), F.lit(""))
    shaped = s.rlike(DATE_TEXT) | s.rlike(DATETIME_TEXT)
    return F.when(shaped, s.try_cast("timestamp_ntz"))


def to_bool(raw: Column) -> Column:
    """``true`` in any letter case, or ``1``, is true; any other present value is false."""
    return F.when(raw.isNotNull(), F.lower(raw).isin("true", "1"))


def is_uuid(raw: Column) -> Column:
    return raw.rlike(UUID_TEXT)


def canonical_uuid(raw: Column) -> Column:
    """32 hex digits, bare or 8-4-4-4-12, optionally in braces -> lower-case 8-4-4-4-12."""
    h = F.lower(F.regexp_replace(raw, r"[{}-]", ""))
    canon = F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                        F.substring(h, 17, 4), F.substring(h, 21, 12))
    return F.when(is_uuid(raw), canon)


def coerce(raw: Column, kind: str) -> Column:
    """Type one raw value by its declared kind."""
    if kind in (S.INT, S.SMALLINT):
        return to_int(raw, kind)
    if kind == S.TIMESTAMP:
        return to_timestamp(raw)
    if kind == S.BOOL:
        return to_bool(raw)
    if kind == S.UUID:
        return canonical_uuid(raw)
    return raw
