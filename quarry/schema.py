"""Declared tables of an archive and the references between them.

Each archive file ``<Name>.xml`` holds one ``row`` element per record,
with every value in an attribute.  The declarations below give, per
table, the attribute names (case-sensitive, in column order) and the
type each value is coerced to.  The same list drives XML loading,
domain checks and writing typed tables.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

# Value kinds used by the loader; "uuid" is text in canonical form.
INT = "int"
SMALLINT = "smallint"
TIMESTAMP = "timestamp"
TEXT = "text"
BOOL = "bool"
UUID = "uuid"

SPARK_TYPES = {
    INT: T.IntegerType(),
    SMALLINT: T.ShortType(),
    TIMESTAMP: T.TimestampNTZType(),
    TEXT: T.StringType(),
    BOOL: T.BooleanType(),
    UUID: T.StringType(),
}


def snake(name: str) -> str:
    """``PostTypeId`` -> ``post_type_id``, ``RevisionGUID`` -> ``revision_guid``."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    return s.lower()


@dataclass(frozen=True)
class Column:
    attribute: str
    kind: str

    @property
    def name(self) -> str:
        return snake(self.attribute)

    @property
    def spark_type(self) -> T.DataType:
        return SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class TableSpec:
    name: str  # lower-case table name, e.g. "post_history"
    file: str  # archive file name, e.g. "PostHistory.xml"
    columns: tuple[Column, ...]

    @property
    def label(self) -> str:
        """File name without ``.xml``, as used in load reports."""
        return self.file[: -len(".xml")]

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    def stored(self) -> T.StructType:
        """Column types of a stored table, whose ids may have outgrown 32 bits."""
        wide = lambda c: c.kind == INT and c.name.endswith("id")
        return T.StructType([T.StructField(c.name, T.LongType() if wide(c) else c.spark_type, True)
                             for c in self.columns])


def _cols(*pairs: tuple[str, str]) -> tuple[Column, ...]:
    return tuple(Column(a, k) for a, k in pairs)


# The eight declared archive files with their attributes and value kinds.
TABLES: dict[str, TableSpec] = {
    "users": TableSpec("users", "Users.xml", _cols(
        ("Id", INT), ("AccountId", INT), ("Reputation", INT), ("CreationDate", TIMESTAMP),
        ("DisplayName", TEXT), ("LastAccessDate", TIMESTAMP), ("WebsiteUrl", TEXT),
        ("Location", TEXT), ("AboutMe", TEXT), ("Views", INT), ("UpVotes", INT),
        ("DownVotes", INT))),
    "posts": TableSpec("posts", "Posts.xml", _cols(
        ("Id", INT), ("PostTypeId", SMALLINT), ("ParentId", INT), ("AcceptedAnswerId", INT),
        ("CreationDate", TIMESTAMP), ("Score", INT), ("ViewCount", INT), ("Body", TEXT),
        ("OwnerUserId", INT), ("LastEditorUserId", INT), ("LastEditDate", TIMESTAMP),
        ("LastActivityDate", TIMESTAMP), ("Title", TEXT), ("Tags", TEXT),
        ("AnswerCount", INT), ("CommentCount", INT), ("FavoriteCount", INT),
        ("ClosedDate", TIMESTAMP), ("CommunityOwnedDate", TIMESTAMP),
        ("ContentLicense", TEXT))),
    "tags": TableSpec("tags", "Tags.xml", _cols(
        ("Id", INT), ("TagName", TEXT), ("Count", INT), ("ExcerptPostId", INT),
        ("WikiPostId", INT), ("IsModeratorOnly", BOOL), ("IsRequired", BOOL))),
    "votes": TableSpec("votes", "Votes.xml", _cols(
        ("Id", INT), ("PostId", INT), ("VoteTypeId", SMALLINT), ("CreationDate", TIMESTAMP))),
    "badges": TableSpec("badges", "Badges.xml", _cols(
        ("Id", INT), ("UserId", INT), ("Name", TEXT), ("Date", TIMESTAMP),
        ("Class", SMALLINT), ("TagBased", BOOL))),
    "post_history": TableSpec("post_history", "PostHistory.xml", _cols(
        ("Id", INT), ("PostHistoryTypeId", SMALLINT), ("PostId", INT), ("RevisionGUID", UUID),
        ("CreationDate", TIMESTAMP), ("UserId", INT), ("Comment", TEXT), ("Text", TEXT),
        ("ContentLicense", TEXT))),
    "post_links": TableSpec("post_links", "PostLinks.xml", _cols(
        ("Id", INT), ("CreationDate", TIMESTAMP), ("PostId", INT), ("RelatedPostId", INT),
        ("LinkTypeId", SMALLINT))),
    "comments": TableSpec("comments", "Comments.xml", _cols(
        ("Id", INT), ("PostId", INT), ("Score", INT), ("Text", TEXT),
        ("CreationDate", TIMESTAMP), ("UserId", INT))),
}

TABLE_ORDER = ["users", "posts", "tags", "votes", "badges", "post_history", "post_links", "comments"]
PARENT_TABLES = ("users", "posts")


def spec_for_file(file_name: str) -> TableSpec | None:
    for spec in TABLES.values():
        if spec.file == file_name:
            return spec
    return None


@dataclass(frozen=True)
class Reference:
    """A nullable single-column reference from a child table to a parent id."""

    table: str
    column: str
    parent: str
    action: str  # "set null" keeps the row, "delete" drops it

    SET_NULL = "set null"
    DELETE = "delete"


# The fourteen references of an archive.  They drive both repair and the
# foreign-key check: six are repaired by setting NULL, eight by deleting.
REFERENCES: tuple[Reference, ...] = (
    Reference("posts", "owner_user_id", "users", Reference.SET_NULL),
    Reference("posts", "last_editor_user_id", "users", Reference.SET_NULL),
    Reference("posts", "parent_id", "posts", Reference.SET_NULL),
    Reference("posts", "accepted_answer_id", "posts", Reference.SET_NULL),
    Reference("tags", "excerpt_post_id", "posts", Reference.SET_NULL),
    Reference("tags", "wiki_post_id", "posts", Reference.SET_NULL),
    Reference("votes", "post_id", "posts", Reference.DELETE),
    Reference("badges", "user_id", "users", Reference.DELETE),
    Reference("post_history", "post_id", "posts", Reference.DELETE),
    Reference("post_history", "user_id", "users", Reference.DELETE),
    Reference("post_links", "post_id", "posts", Reference.DELETE),
    Reference("post_links", "related_post_id", "posts", Reference.DELETE),
    Reference("comments", "post_id", "posts", Reference.DELETE),
    Reference("comments", "user_id", "users", Reference.DELETE),
)
