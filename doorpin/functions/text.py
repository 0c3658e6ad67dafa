"""Helpers for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    lit,
    regexp_replace,
    split,
)

# Space, tab, line feed, carriage return, vertical tab and form feed. Non-breaking spaces do not count as whitespace.
ASCII_SPACE = " \t\n\r\x0b\x0c"
ASCII_SPACE_CLASS = r" \t\n\r\x0B\f"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip_line(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace. Null becomes an empty string."""
    return btrim(or_empty(text), lit(ASCII_SPACE))


def words(text: Column | str) -> Column:
    """Split text into space-delimited words. An empty string yields an empty array."""
    return array_remove(split(text, " "), "")


def shape(text: Column | str) -> Column:
    """The form of a text's words: ``12B MAIN ST 01852`` gives ``nX w XX 99999``.

    Letters become ``X`` and digits ``9``. Four or more letters in a row become one ``w``, and one to three
    digits one ``n``, since their exact number says little.
    """
    char_classes = regexp_replace(regexp_replace(text, r"\p{L}", "X"), "[0-8]", "9")
    return regexp_replace(
        regexp_replace(char_classes, "X{4,}+", "w"), "(?<!9)9{1,3}+(?!9)", "n"
    )
