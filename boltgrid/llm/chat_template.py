"""Formatting and parsing for a chat template that prevents special token injection.

A turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. Message text is escaped by inserting a backslash after
every ``<`` that is followed by zero or more backslashes and a ``|``. This escapes every special token, leaves all
other text unchanged, and is reversed by removing one backslash. Roles are percent-encoded.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from boltgrid.functions.sharing import evaluate_once

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_BLOCK_CHARS = 256


def escape(text: Column) -> Column:
    """Escape the special tokens in a message."""
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Restore text escaped by :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*\|)", "<$1")


def turn_header(role: Column) -> Column:
    """Build a turn header from the start token, the encoded role and a newline."""
    return F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of turns, each with its ``role`` and unescaped ``text``."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        return F.struct(
            role.alias("role"),
            unescape(F.substr(turn, F.length(header) + 2)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def masked_text(formatted: Column, spans: Column) -> Column:
    """Concatenate the unescaped text covered by the loss mask spans, in order and without separators.

    Spark resolves an offset by scanning from the start of the string. Each span is therefore extracted from only the
    text blocks it overlaps, which avoids quadratic cost on long conversations.
    """

    def extract_span(span: Column, blocks: Column) -> Column:
        block_indices = F.sequence(
            *(
                F.floor(span[bound] / _BLOCK_CHARS).cast("int")
                for bound in ("start", "end")
            )
        )
        block_text = F.array_join(
            F.transform(block_indices, lambda index: F.get(blocks, index)), ""
        )
        return unescape(
            F.substr(
                block_text,
                span["start"] % _BLOCK_CHARS + 1,
                span["end"] - span["start"],
            )
        )

    text_blocks = F.regexp_extract_all(
        formatted, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0
    )
    return F.array_join(
        evaluate_once(
            text_blocks,
            lambda blocks: F.transform(spans, lambda span: extract_span(span, blocks)),
        ),
        "",
    )
