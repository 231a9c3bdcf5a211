"""Credential detection in text, using proximity matching to confirm low-confidence matches.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong (high-confidence) matches are
always reported. Weak matches, such as a short password, a username or a URL, are reported only when an interval join
finds a complementary part nearby in the same paragraph.
"""

import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.llm.columns import sanitize_utf8
from boltgrid.sources.scratch import stage

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex, valid in both Python and RE2, whose last group is the span (or the whole match if it has no groups).

    A span of at least ``strong_from`` characters is reported on its own as ``kind``. Any other is a weak candidate,
    labelled ``weak_kind`` if that is set. A span must also contain a match for every pattern in ``having``.
    """

    kind: str
    part: str
    pattern: str
    strong_from: int | None = None
    weak_kind: str | None = None
    having: tuple[str, ...] = ()


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]+"
# Usernames and passwords have no length limit. A match cannot cross the next "://", so matching stays linear.
_LOGIN = r"""[^\x00-\x20/:@"'<>]+"""
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]{0,251}[A-Za-z0-9](?::[0-9]{1,5})?"
_ACCOUNT_WORDS = (
    r"user(?:_?name|_?id)?|login|uid|account(?:_?name|_?sid)?|(?:client|app|key)_?id"
)

# Detector order breaks ties between spans with the same start offset.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}({_VALUE})",
        8,
        "short_secret",
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}", 16),
    Detector("hex", SECRET, r"[0-9a-f]{32,}", 32),
    Detector(
        "passcode",
        SECRET,
        rf"(?i)(?:\b|_)(?:pwd|pass|pin|(?:access|account|secret)_?key){_ASSIGNMENT}({_VALUE})",
    ),
    Detector(
        "opaque",
        SECRET,
        r"[A-Za-z0-9+/]{32,}={0,2}",
        having=("[a-z][A-Z]", "[A-Za-z][0-9]+[A-Za-z]"),
    ),
    Detector("url_password", SECRET, rf"://{_LOGIN}:({_LOGIN})@"),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?:\b|_)(?:{_ACCOUNT_WORDS}){_ASSIGNMENT}([A-Za-z0-9_.@-]+)",
    ),
    Detector("url_account", IDENTIFIER, rf"://({_LOGIN}):{_LOGIN}@"),
    Detector(
        "server",
        ENDPOINT,
        rf"(?i)(?:\b|_)(?:host(?:name)?|server|endpoint){_ASSIGNMENT}(?:[a-z]{{2,16}}://)?({_HOST})",
    ),
    Detector("url_host", ENDPOINT, rf"://(?:{_LOGIN}(?::{_LOGIN})?@)?({_HOST})"),
)

_SCOPE_BREAK = r"\n[\x20\t\r]*\n"
_SPAN_ARROW_TYPE = pa.struct(
    [
        ("start", pa.int32()),
        ("order", pa.int32()),
        ("end", pa.int32()),
        ("kind", pa.string()),
        ("part", pa.string()),
        ("strong", pa.bool_()),
        ("scope", pa.int32()),
        ("match_start", pa.int32()),
    ]
)
_SPAN_TYPE = (
    "struct<start: int, order: int, end: int, kind: string, part: string, strong: boolean, scope: int, "
    "match_start: int>"
)


def find_credentials(
    docs: DataFrame,
    max_gap: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's ID and ``spans`` (``kind``, ``part``, ``strong``, ``start``, ``end``), sorted by start offset.

    Offsets are zero-based code point positions with an exclusive end. A weak secret is reported if an identifier or
    endpoint is within ``max_gap`` characters, with no blank line between them. A weak identifier or endpoint likewise
    requires a nearby secret. The text column is read once and never shuffled.

    By default a span covers only the value. With ``whole_matches``, a strong span covers the full regex match, so an
    assignment starts at its keyword. Gaps are always measured between values.

    Null or empty text has no spans. Rows are scanned independently, even if their ID is null or duplicated.
    Other columns are ignored, and empty input returns no rows.
    """
    if max_gap < 0:
        raise ValueError("max_gap must not be negative")
    scan_udf = F.arrow_udf(_scan, f"array<{_SPAN_TYPE}>")
    scanned = docs.select(
        F.col(id_col).alias("id"), scan_udf(sanitize_utf8(text_col)).alias("found")
    )
    staged = stage(scanned.withColumn("place", F.monotonically_increasing_id()))

    has_weak = F.exists("found", lambda span: ~span["strong"])
    unresolved = staged.filter(has_weak)
    paired = _find_paired_weak_spans(
        unresolved.select("place", F.explode("found").alias("span")), max_gap
    )
    resolved = unresolved.join(paired, "place", "left").unionByName(
        staged.filter(~has_weak), allowMissingColumns=True
    )

    strong_spans = F.filter("found", lambda span: span["strong"])
    if whole_matches:
        strong_spans = F.transform(
            strong_spans, lambda span: span.withField("start", span["match_start"])
        )
    reported = F.concat(strong_spans, F.coalesce("linked", F.array()))
    fields = ("kind", "part", "strong", "start", "end")
    spans = F.transform(
        F.sort_array(reported),
        lambda span: F.struct(*(span[name].alias(name) for name in fields)),
    )
    return resolved.select(F.col("id").alias(id_col), spans.alias("spans"))


def _find_paired_weak_spans(spans: DataFrame, max_gap: int) -> DataFrame:
    """Return each document's weak spans that have a complementary part nearby.

    The interval join uses bins about ``max_gap`` wide, so each bin holds few spans however long or dense the text is.
    """

    def explode_bins(df: DataFrame, padding: int, alias: str) -> DataFrame:
        bounds = (F.col("span.start") - padding, F.col("span.end") + padding)
        bins = F.sequence(*(F.floor(bound / (max_gap + 1)) for bound in bounds))
        return df.select(
            "place",
            "span.scope",
            F.explode(bins).alias("cell"),
            F.col("span").alias(alias),
        )

    weak, other = F.col("weak"), F.col("other")
    gap = F.greatest(other["start"] - weak["end"], weak["start"] - other["end"])
    is_complementary = (weak["part"] == SECRET) != (other["part"] == SECRET)
    candidates = explode_bins(spans.filter(~F.col("span.strong")), max_gap, "weak")
    pairs = candidates.join(explode_bins(spans, 0, "other"), ["place", "scope", "cell"])
    return (
        pairs.filter(is_complementary & gap.between(0, max_gap))
        .groupBy("place")
        .agg(F.collect_set(weak).alias("linked"))
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def _scan(texts: pa.Array) -> pa.Array:
    """Return all spans in each text. A linear-time RE2 prefilter selects the few detectors that match it."""
    masks = zip(
        *(
            pc.match_substring_regex(texts, detector.pattern).to_pylist()
            for detector in DETECTORS
        )
    )
    spans = [
        list(_detect_spans(text.as_py(), mask)) if any(mask) else []
        for text, mask in zip(texts, masks)
    ]
    return pa.array(spans, pa.list_(_SPAN_ARROW_TYPE))


def _detect_spans(text: str, detector_mask: tuple[bool, ...]) -> Iterator[tuple]:
    """Yield all strong spans, and any weak spans that do not duplicate an earlier span."""
    paragraph_breaks = [match.start() for match in re.finditer(_SCOPE_BREAK, text)]
    seen = set()
    for order, detector in compress(enumerate(DETECTORS), detector_mask):
        for match in re.finditer(detector.pattern, text, re.ASCII):
            start, end = span = match.span(match.re.groups)
            is_strong = (
                detector.strong_from is not None and end - start >= detector.strong_from
            )
            if (is_strong or span not in seen) and all(
                re.search(pattern, text[start:end]) for pattern in detector.having
            ):
                seen.add(span)
                kind = (
                    detector.kind if is_strong else detector.weak_kind or detector.kind
                )
                yield start, order, end, kind, detector.part, is_strong, bisect(
                    paragraph_breaks, start
                ), match.start()
