"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boltgrid.llm.queries import CORPUS_SCHEMAS

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "hash",
    "slot",
    "rank",
    "band",
    "key",
    "lines",
    "best",
    "place",
    "count",
    "_salt",
    "a.b",
)


def words(count: int, seed: object) -> list[str]:
    """Generate ``count`` random words that are unique to the seed."""
    rng = random.Random(str(seed))
    return [f"w{rng.getrandbits(40):x}" for _ in range(count)]


def generate_text(count: int, seed: object) -> str:
    """Generate a text of ``count`` space-separated random words that are unique to the seed."""
    return " ".join(words(count, seed))


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns whose names conflict with the operators' temporary columns."""
    return spark.createDataFrame(list(rows), schema).select(
        "*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS)
    )


def texts(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs."""
    return table(spark, rows, "doc_id bigint, text string")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows that match the full ``documents`` schema."""
    return table(spark, rows, CORPUS_SCHEMAS["documents"])


def preserves_input_columns(rows: list) -> bool:
    """Return whether the conflicting columns were passed through unchanged."""
    return all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)


def spaced(text: str | None) -> list[str]:
    """Tokenize on ASCII whitespace, lowercasing only A to Z."""
    return re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode())


def shingle_set(tokens: list[str], width: int) -> set[tuple]:
    """Return the shingles of ``width`` tokens. A shorter, non-empty input yields a single shingle."""
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def is_jvm_only(df: DataFrame) -> bool:
    """Return whether the physical plan is free of Python, pandas and Arrow operators."""
    return not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
