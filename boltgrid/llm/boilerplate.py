"""Removal of boilerplate lines repeated across a site's pages, such as menus, banners and footers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.llm.columns import packed, unpack_row
from boltgrid.operators.joins import join_lookup
from boltgrid.sources.scratch import stage

# Sites rotate their menus, ads and footers, so each is on only a few percent of pages. Reprinted articles are rarer.
BOILERPLATE_RATIO = 0.01

# HTML elements that start a new line, and common entities. The ampersand goes last to avoid double decoding.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|head|header|hr|li|"
    "main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul"
)
_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&amp;": "&",
}

_HIDDEN_CONTENT = r"(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)"
_LINE_BREAK = rf"(?is)<(?:{_HIDDEN_CONTENT}|/?(?:{_BLOCK_TAGS})\b[^<>]*>)"
_INLINE_TAG = r"<[A-Za-z/!?][^<>]*>"
_PADDING = " \t\r\f\v"


def visible_lines(html: Column | str) -> Column:
    """Extract visible text, one line per block element and no blank lines, so markup does not hide duplicates."""
    text = F.regexp_replace(F.regexp_replace(html, _LINE_BREAK, "\n"), _INLINE_TAG, "")
    text = reduce(
        lambda acc, entity: F.replace(acc, F.lit(entity), F.lit(_ENTITIES[entity])),
        _ENTITIES,
        text,
    )
    return F.array_join(
        F.filter(F.split(text, "\n"), lambda line: _trim_line(line) != ""), "\n"
    )


def drop_site_boilerplate(
    pages: DataFrame,
    max_ratio: float = BOILERPLATE_RATIO,
    min_pages: int = 3,
    host_col: str = "host",
    text_col: str = "text",
) -> DataFrame:
    """Add ``clean_text``, which omits lines that appear on more than ``max_ratio`` of a host's pages.

    Also adds ``n_lines`` and ``n_dropped``; existing columns with these names are overwritten. Lines are trimmed
    before comparison and counted once per page. A line must also appear on at least ``min_pages`` pages, otherwise a
    small site would lose all its content.

    Every row counts as a page, including duplicates and rows without text. Blank lines are preserved, null text stays
    null with zero lines, and pages with a null or empty host belong to no site and keep all their lines.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    packed_df = packed(
        pages, host=F.nullif(F.col(host_col), F.lit("")), lines=F.split(text_col, "\n")
    )
    boilerplate = stage(
        _boilerplate_by_host(
            packed_df.filter(F.col("host").isNotNull()), max_ratio, min_pages
        )
    )

    joined = join_lookup(packed_df, boilerplate, ["host"], "left")
    drop_flags = F.transform(
        _line_hashes("lines"),
        lambda line_hash: _sorted_contains(F.col("boilerplate"), line_hash),
    )
    flagged = joined.withColumn("drops", drop_flags)
    return unpack_row(
        flagged,
        clean_text=F.array_join(
            F.zip_with("lines", "drops", lambda line, drop: F.when(~drop, line)), "\n"
        ),
        n_lines=F.coalesce(F.array_size("lines"), F.lit(0)),
        n_dropped=F.coalesce(
            F.array_size(F.filter("drops", lambda drop: drop)), F.lit(0)
        ),
    )


def _boilerplate_by_host(df: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """Return a sorted array of boilerplate line hashes for each host.

    The array size is bounded by the host's average lines per page divided by ``max_ratio``, regardless of page count.
    """
    host_totals = stage(
        df.groupBy("host")
        .agg(F.count("*").alias("host_pages"))
        .filter(F.col("host_pages") >= min_pages)
    )
    occurrences = df.select(
        "host",
        F.explode(F.array_distinct(F.array_compact(_line_hashes("lines")))).alias(
            "key"
        ),
    )
    page_counts = occurrences.groupBy("host", "key").agg(F.count("*").alias("pages"))
    repeated_lines = join_lookup(
        stage(page_counts.filter(F.col("pages") >= min_pages)), host_totals, ["host"]
    )
    frequent_lines = repeated_lines.filter(
        F.col("pages") / F.col("host_pages") > max_ratio
    )
    return frequent_lines.groupBy("host").agg(
        F.sort_array(F.collect_list("key")).alias("boilerplate")
    )


def _line_hashes(lines_col: str) -> Column:
    """Return a 64-bit hash of each trimmed line, or null for blank lines."""
    return F.transform(
        F.transform(lines_col, _trim_line),
        lambda line: F.when(line != "", F.xxhash64(line)),
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_PADDING))


def _sorted_contains(values: Column, target: Column) -> Column:
    """Test membership by binary search, avoiding quadratic cost on long pages with many boilerplate lines."""

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(values, next_index) <= target, next_index).otherwise(index)

    bits = F.sequence(
        F.ceil(F.log2(F.array_size(values))).cast("int"), F.lit(0), F.lit(-1)
    )
    return F.coalesce(
        F.get(values, F.aggregate(bits, F.lit(0), advance)) == target, F.lit(False)
    )
