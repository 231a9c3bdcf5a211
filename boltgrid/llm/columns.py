"""Column expressions for text and URLs, and helpers to pass input columns through an operator."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]+"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text_col: str) -> Column:
    """Replace invalid UTF-8 bytes with the Unicode replacement character so Python can decode the column."""
    return F.make_valid_utf8(F.col(text_col).cast("string"))


def byte_count(text: Column | str) -> Column:
    """Return the length in UTF-8 bytes, or 0 for null."""
    return F.octet_length(null_to_empty(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII strings use the built-in ``lower``, which is many times faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: Column | str) -> Column:
    """Return the number of words delimited by ASCII whitespace, or 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(_WORD)).cast("long")


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is no ``://``."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if there is no ``://``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def packed(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid name collisions with the working columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(expr.alias(name) for name, expr in working_cols.items())
    )


def unpack_row(df: DataFrame, *col_names: str, **extra_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``col_names`` and ``extra_cols``, replacing fields of the same name."""
    new_cols = {name: F.col(name) for name in col_names} | extra_cols
    row_fields = [
        name for name in df.schema["row"].dataType.names if name.lower() not in new_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in row_fields),
        *(expr.alias(name) for name, expr in new_cols.items())
    )
