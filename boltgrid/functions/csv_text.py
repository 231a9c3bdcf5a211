"""Column expressions for parsing and quoting CSV text.

Spark's CSV reader applies one schema to all files in a scan. Column order varies between incoming files, so
lines are split here and their fields are mapped to column names by a join.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_FIELD_AND_COMMA = rf"({_QUOTED_FIELD}|[^,]*+),"
_ENDS_IN_QUOTES = rf'\A(?:(?:{_QUOTED_FIELD}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
_CONTINUES_QUOTE = r'\A(?:[^"]++|"")*+(?:\z|"(?:,|\r?\z))'


def leaves_quote_open(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_ENDS_IN_QUOTES)


def can_continue_quote(line: Column) -> Column:
    """Return whether a line can continue an open quoted field or close it at a field boundary."""
    return line.rlike(_CONTINUES_QUOTE)


def split_fields(line: Column) -> Column:
    """Split on commas outside double quotes. Quotes are preserved, and backslashes are not escape characters."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1)


def split_values(line: Column) -> Column:
    """Split a line into unquoted field values. Most lines contain no quotes and take a fast path."""
    return F.when(
        line.contains('"'), F.transform(split_fields(line), _unquote)
    ).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape any doubled quotes inside them."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def quote(value: Column) -> Column:
    """Format a value as a CSV field, quoting it only when necessary."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = (
        value.contains('"')
        | value.contains(",")
        | value.contains("\r")
        | value.contains("\n")
    )
    return F.when(needs_quotes, quoted).otherwise(value)
