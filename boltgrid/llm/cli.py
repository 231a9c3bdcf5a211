"""Command-line interface: ``python -m boltgrid.llm COMMAND INPUT OUTPUT``, also runnable with ``spark-submit``.

Each command reads one Parquet table and writes a new one, so a pipeline can resume from the step that failed.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boltgrid.llm.boilerplate import (
    BOILERPLATE_RATIO,
    drop_site_boilerplate,
    visible_lines,
)
from boltgrid.llm.columns import byte_count, packed, unpack_row, url_host, word_count
from boltgrid.llm.credentials import find_credentials
from boltgrid.llm.decontamination import ContainmentConfig, drop_leaks, find_leaks
from boltgrid.llm.exact_duplicates import drop_exact_duplicates
from boltgrid.llm.language import MIN_RELATIVE_SIMILARITY, drop_rejected, fit_languages
from boltgrid.llm.mixing import MixSettings, mix_sources, repeat_rows
from boltgrid.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from boltgrid.llm.reply_trees import format_conversations, format_reply_trees
from boltgrid.llm.sharding import SHARD_BYTES, ShardDirectory
from boltgrid.llm.url_filter import ALLOW, BLOCK, classify_urls
from boltgrid.session import build_session
from boltgrid.sources.files import SharedPath
from boltgrid.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command, failing fast if the output path already exists."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    if SharedPath(spark, args.output).exists():
        raise FileExistsError(args.output)
    with scratch_scope():
        args.run(spark.read.parquet(args.input), args).write.parquet(
            args.output, partitionBy=args.folders
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="boltgrid.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str, partition_by: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("input", help="Parquet table")
        subparser.add_argument("output", help="folder to create")
        subparser.set_defaults(run=handler, folders=partition_by)
        return subparser

    url_cmd = add_command(
        "filter-urls", _filter_urls, "keep the pages whose url the rules allow"
    )
    url_cmd.add_argument(
        "--rules", required=True, help="Parquet table of host, path and verdict"
    )
    url_cmd.add_argument(
        "--unlisted",
        choices=(ALLOW, BLOCK),
        default=ALLOW,
        help="the verdict where no rule fits",
    )

    boilerplate_cmd = add_command(
        "strip-boilerplate",
        _strip_boilerplate,
        "replace html by its text, less what its site repeats",
    )
    boilerplate_cmd.add_argument(
        "--max-ratio",
        type=float,
        default=BOILERPLATE_RATIO,
        help="share of its site a line may be on",
    )

    language_cmd = add_command(
        "keep-languages",
        _filter_languages,
        "keep the documents that are near a labelled language",
    )
    language_cmd.add_argument(
        "--labelled",
        help="Parquet table of lang and text to learn from, if not the input",
    )
    language_cmd.add_argument(
        "--min-closeness",
        type=float,
        default=MIN_RELATIVE_SIMILARITY,
        help="share of the expected cosine",
    )

    exact_dedupe_cmd = add_command(
        "drop-copies", _dedupe_exact, "keep one document of each text"
    )
    exact_dedupe_cmd.add_argument(
        "--keep",
        choices=("smallest", "largest"),
        default="smallest",
        help="which id stays",
    )

    near_dedupe_cmd = add_command(
        "drop-near-copies",
        _dedupe_near,
        "keep one document of each group of similar ones",
    )
    decontaminate_cmd = add_command(
        "decontaminate", _decontaminate, "drop the documents that hold a benchmark item"
    )
    decontaminate_cmd.add_argument(
        "--benchmark", required=True, help="Parquet table of item_id and text"
    )
    for subparser, defaults in (
        (near_dedupe_cmd, SimilarityConfig()),
        (decontaminate_cmd, ContainmentConfig()),
    ):
        subparser.add_argument(
            "--shingle-words",
            type=int,
            default=defaults.shingle_words,
            help="words in a shingle",
        )
        subparser.add_argument(
            "--min-percent",
            type=int,
            default=defaults.min_percent,
            help="share of shingles in common",
        )

    mix_cmd = add_command(
        "mix",
        _mix,
        "leave out or repeat documents so that each source meets its share of the words",
    )
    mix_cmd.add_argument(
        "--weights", required=True, help="Parquet table of source and weight"
    )
    mix_cmd.add_argument(
        "--total-share",
        type=float,
        default=MixSettings.total_share,
        help="size against the input's",
    )
    mix_cmd.add_argument(
        "--max-epochs",
        type=int,
        default=MixSettings.max_epochs,
        help="how often a source may come",
    )
    mix_cmd.add_argument(
        "--seed",
        type=int,
        default=MixSettings.seed,
        help="another seed draws another sample",
    )

    shard_cmd = add_command(
        "shard",
        _shard,
        "write the documents as one file per shard",
        partition_by="shard_id",
    )
    shard_cmd.add_argument(
        "--max-bytes", type=int, default=SHARD_BYTES, help="the most text in a shard"
    )

    add_command(
        "scan-secrets",
        _scan_secrets,
        "list the documents that hold credentials, with their spans",
    )
    chat_cmd = add_command(
        "format-chats",
        _format_chats,
        "format reply trees, or numbered turns if there is no parent_id",
    )
    chat_cmd.add_argument(
        "--branches",
        type=int,
        default=1,
        help="how many of a tree's best paths to format",
    )
    return parser


def _filter_urls(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    rules = pages.sparkSession.read.parquet(args.rules)
    classified = classify_urls(
        packed(pages, url=F.col("url")), rules, unlisted=args.unlisted
    )
    return unpack_row(classified.filter(F.col("verdict") == ALLOW))


def _strip_boilerplate(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    packed_df = packed(pages, host=url_host("url"), text=visible_lines("html"))
    packed_df = packed_df.withColumn("row", F.col("row").dropFields("html"))
    return unpack_row(
        drop_site_boilerplate(packed_df, args.max_ratio), text=F.col("clean_text")
    )


def _filter_languages(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    labelled = docs.sparkSession.read.parquet(args.labelled) if args.labelled else docs
    return drop_rejected(docs, fit_languages(labelled), args.min_closeness)


def _dedupe_exact(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    return drop_exact_duplicates(docs, keep=args.keep)


def _dedupe_near(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    return drop_near_duplicates(
        docs, SimilarityConfig(args.shingle_words, args.min_percent)
    )


def _decontaminate(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    return drop_leaks(
        docs,
        find_leaks(
            docs, benchmark, ContainmentConfig(args.shingle_words, args.min_percent)
        ),
    )


def _mix(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    weights = docs.sparkSession.read.parquet(args.weights)
    settings = MixSettings(args.total_share, args.max_epochs, seed=args.seed)
    packed_df = packed(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), text=F.col("text")
    )
    return unpack_row(
        repeat_rows(
            mix_sources(packed_df, weights, word_count("text"), settings), "copies"
        )
    )


def _shard(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    return ShardDirectory.build(docs, byte_count("text"), args.max_bytes).gather(docs)


def _scan_secrets(docs: DataFrame, _: argparse.Namespace) -> DataFrame:
    return find_credentials(docs).filter(F.array_size("spans") > 0)


def _format_chats(messages: DataFrame, args: argparse.Namespace) -> DataFrame:
    if "parent_id" in messages.columns:
        return format_reply_trees(messages, args.branches)
    return format_conversations(messages)
