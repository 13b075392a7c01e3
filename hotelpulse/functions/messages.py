"""Decoding review messages from the topic.

A message value is UTF-8 JSON holding one review. Decoding matches the 17
review keys case-sensitively and ignores other keys. Strings stay as they are,
numbers become their JSON text (7.5 gives '7.5'), a bare NaN becomes the text
'"NaN"' with its quote marks, and null or a missing key gives NULL. A value
that does not start with one complete JSON object gives NULL in every field;
bytes after a complete object are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotelpulse.tables import REVIEW_COLUMNS, REVIEW_SCHEMA


def value_text(value: Column | str = "value") -> Column:
    """The payload read as UTF-8, each invalid byte sequence becoming U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def as_map(text: Column) -> Column:
    """Top-level keys and values of a JSON object as text; NULL unless it starts with one."""
    return F.from_json(text, "map<string,string>")


def is_json_object(text: Column) -> Column:
    """True when the text starts with one complete JSON object."""
    return as_map(text).isNotNull()


def review_struct(text: Column, fields: tuple[str, ...] | list[str] = REVIEW_COLUMNS) -> Column:
    """The review record of a JSON text, as a struct of strings.

    Asking only for the ``fields`` a job reads keeps the parser from building
    the long review texts when they are not needed.
    """
    wanted = set(fields)
    schema = REVIEW_SCHEMA if wanted == set(REVIEW_COLUMNS) else T.StructType([f for f in REVIEW_SCHEMA.fields if f.name in wanted])
    return F.from_json(text, schema)


def encode_review(columns: tuple[str, ...] = REVIEW_COLUMNS) -> Column:
    """One review row as a compact JSON object, keys in table order, NULL as null.

    Non-ASCII text is written as is; only quotes, backslashes and control
    characters are escaped: newline and tab as \\n and \\t, every other
    control character as \\u00XX. The JSON writer's short forms for carriage
    return, backspace and form feed are rewritten; an escaped backslash
    followed by one of those letters is left alone.
    """
    text = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    rewritten = text
    for short, code in (("r", "000D"), ("b", "0008"), ("f", "000C")):
        rewritten = F.regexp_replace(rewritten, r"(?<!\\)((?:\\\\)*)\\" + short, "$1\\\\u" + code)
    # the regex only runs on the rare rows that hold a backslash before r, b or f
    suspect = text.contains("\\r") | text.contains("\\b") | text.contains("\\f")
    return F.when(suspect, rewritten).otherwise(text)
