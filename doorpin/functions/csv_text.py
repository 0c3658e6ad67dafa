"""Lossless parsing and serialization of CSV field values.

Spark's CSV reader cannot distinguish missing fields from empty ones, drops lines containing only spaces,
and handles text after a closing quote differently from the upstream and downstream systems. Lines are
therefore read and written as plain text, and these expressions handle the quoting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from doorpin.functions.text import or_empty

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = f',((?:"{_INSIDE_QUOTES}"?)?+[^,]*+)'
_QUOTED_FIELD = f'(?s)^"({_INSIDE_QUOTES})"?(.*)'
_UNCLOSED_QUOTE = rf'^(?:(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+,)*+"{_INSIDE_QUOTES}\z'
_FIELD_BEFORE_CR = rf'(?:"{_INSIDE_QUOTES}")?+[^,\r]*+'


def _unquote(field: Column) -> Column:
    content = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(content, regexp_extract(field, _QUOTED_FIELD, 2))
    ).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of fields.

    A field that starts with a double quote is quoted up to the next unescaped quote (quotes are escaped
    by doubling), or to the end of the record if there is none. Text after the closing quote is appended
    to the field. Other quotes and backslashes are treated as literals, and nothing is trimmed.
    """
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_AFTER_COMMA), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def split_on_unquoted_cr(text: Column) -> Column:
    """Split text into an array of lines on carriage returns outside quoted fields."""
    line_pattern = lit(rf"({_FIELD_BEFORE_CR}(?:,{_FIELD_BEFORE_CR})*+)\r")
    lines = regexp_extract_all(concat(text, lit("\r")), line_pattern, 1)
    return when(text.contains("\r"), lines).otherwise(array(text))


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field, given whether it starts inside one."""
    text = concat(lit('"'), line) if starts_in_quotes else line
    return when(line.contains('"'), text.rlike(_UNCLOSED_QUOTE)).otherwise(
        starts_in_quotes
    )


def quote_field(value: Column | str) -> Column:
    """Format a value as a CSV field, quoting it only if it contains a comma, double quote or line break."""
    text = or_empty(value)
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)


def join_fields(*values: Column | str) -> Column:
    """Serialize values as one CSV record, without a line terminator."""
    return concat_ws(",", *map(quote_field, values))
