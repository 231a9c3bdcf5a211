"""Convert reply trees into training conversations, one for each of a tree's top-scoring root-to-leaf paths.

Paths are resolved by pointer jumping, so a tree of depth d takes log2(d) self-joins, which carry only ids and scores.
Message text is shuffled once, at the end. For large trees, only the text on the selected paths is shuffled.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boltgrid.llm.chat_template import (
    TURN_END,
    escape,
    masked_text,
    parse_turns,
    turn_header,
)
from boltgrid.llm.columns import null_to_empty
from boltgrid.operators.joins import (
    fits_broadcast,
    join_lookup,
    null_safe_join,
    union_all,
)
from boltgrid.sources.scratch import stage, stage_result

TRAINED_ROLES = ("assistant",)

_MESSAGE = ["conv_id", "message_id"]
_ANCESTOR = ["conv_id", "ancestor"]
_BRANCH = ["conv_id", "branch", "leaf_id", "score"]
_LARGE_TREE = 1000


def format_reply_trees(
    messages: DataFrame,
    branches: int = 1,
    trained_roles: Collection[str] = TRAINED_ROLES,
) -> DataFrame:
    """Format the top ``branches`` paths of each conversation, ranked by mean message score.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns are
    ignored. The result has ``conv_id``, the rank ``branch``, ``leaf_id``, ``score``, the ``formatted`` text and its
    ``loss_spans``: the zero-based, end-exclusive code point ranges of the text from ``trained_roles``.

    Ties go to the longer path and then to the smaller leaf id. A null role or text is treated as empty, a null or NaN
    score as 0, and a null ``conv_id`` as a regular key. A message whose parent is null or missing is a root.
    Rows with the same id are deduplicated, keeping the highest score. Messages without an id, and those in or
    descended from a cycle, are dropped. Empty input returns no rows.
    """
    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    link = F.struct(score.alias("score"), "parent_id").alias("link")
    contents = messages.filter(F.col("message_id").isNotNull()).select(
        *_MESSAGE, link, _content_struct()
    )
    links = (
        contents.groupBy(*_MESSAGE)
        .agg(F.max("link").alias("link"))
        .select(*_MESSAGE, "link.*")
    )
    best_content = F.array_compact(F.array(F.max(F.struct("link", "content")).content))
    return _render_paths(
        _with_contents(best_paths(links, branches), contents, best_content),
        trained_roles,
    )


def format_conversations(
    turns: DataFrame, trained_roles: Collection[str] = TRAINED_ROLES
) -> DataFrame:
    """Format linear conversations (``conv_id``, ``turn``, ``role``, ``text``) as in :func:`format_reply_trees`.

    All rows are kept. Null turns sort last, and rows with the same turn are ordered by role and then text.
    """
    contents = turns.select(
        "conv_id",
        F.coalesce("turn", F.lit(2**63 - 1)).alias("message_id"),
        _content_struct(),
    )
    previous_id = F.lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("message_id")
    )
    links = (
        contents.select(*_MESSAGE)
        .distinct()
        .withColumns({"parent_id": previous_id, "score": F.lit(0.0)})
    )
    return _render_paths(
        _with_contents(
            best_paths(links), contents, F.sort_array(F.collect_list("content"))
        ),
        trained_roles,
    )


def best_paths(links: DataFrame, branches: int = 1) -> DataFrame:
    """Return one row per message on each of a conversation's top paths, with its ``height`` above the path's leaf.

    ``links`` has one row per message, with ``conv_id``, ``message_id``, ``parent_id`` and ``score``.
    """

    def build_paths() -> DataFrame:
        staged_links = stage(links)
        paths, jump_tables = _accumulate_path_scores(staged_links)
        parents = staged_links.select(
            "conv_id",
            F.col("parent_id").alias("message_id"),
            F.lit(True).alias("answered"),
        )
        leaves = null_safe_join(paths, parents.distinct(), _MESSAGE, "left").filter(
            F.col("answered").isNull()
        )
        scored = leaves.withColumns(
            {"leaf_id": F.col("message_id"), "score": F.col("total") / F.col("length")}
        )
        rank_window = Window.partitionBy("conv_id").orderBy(
            F.desc("score"), F.desc("length"), "leaf_id"
        )
        top_leaves = scored.withColumn(
            "branch", F.row_number().over(rank_window)
        ).filter(F.col("branch") <= branches)
        return _expand_leaf_paths(
            top_leaves.select(*_BRANCH, "message_id"), jump_tables
        )

    return stage_result(links.sparkSession, build_paths)


def audit_formatted(conversations: DataFrame) -> DataFrame:
    """Compute counts and digests from the formatted text and its loss mask, to reconcile with the source messages."""
    turns = parse_turns(F.col("formatted"))
    loss_text = masked_text(F.col("formatted"), F.col("loss_spans"))
    parsed = conversations.withColumns({"turns": turns, "trained": loss_text})
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def _content_struct() -> Column:
    return F.struct(
        null_to_empty("role").alias("role"), null_to_empty("text").alias("text")
    ).alias("content")


def _accumulate_path_scores(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``length`` and ``total`` score of each message's path from its root, along with the jump tables.

    The k-th jump table maps each message to its ``ancestor`` 2**k levels up, omitting messages that have none.
    """
    paths = messages.select(
        *_MESSAGE,
        F.col("parent_id").alias("ancestor"),
        F.lit(1).alias("length"),
        F.col("score").alias("total"),
    )
    resolved = []
    jump_tables = []
    previous_count = None
    while True:
        resolved.append(paths.filter(F.col("ancestor").isNull()))
        pending = paths.filter(F.col("ancestor").isNotNull())
        # Every iteration resolves a message while any can still reach a root, so no progress means the rest hit cycles.
        if (count := pending.count()) in (0, previous_count):
            return union_all(resolved), jump_tables
        jump_tables.append(pending.select(*_MESSAGE, "ancestor"))
        lookup = union_all([*resolved, pending]).select(
            "conv_id",
            F.col("message_id").alias("ancestor"),
            F.struct("ancestor", "length", "total").alias("above"),
        )
        if fits_broadcast(pending, lookup, row_count=count):
            ancestor_keys = pending.select(*_ANCESTOR)
            lookup = join_lookup(
                lookup,
                ancestor_keys,
                _ANCESTOR,
                "left_semi",
                matching_nulls=True,
                lookup_rows=count,
            )
        extended_paths = join_lookup(
            pending, lookup, _ANCESTOR, "left", matching_nulls=True, lookup_rows=count
        ).select(
            *_MESSAGE,
            "above.ancestor",
            *(
                (F.col(name) + F.coalesce(F.col("above")[name], F.lit(0))).alias(name)
                for name in ("length", "total")
            ),
        )
        paths = stage(extended_paths)
        previous_count = count


def _expand_leaf_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf by binary lifting into one row per message on its path, with its ``height`` above the leaf."""
    path_nodes = leaves.withColumn("height", F.lit(0))
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        current = F.struct("message_id", "height")
        ancestor = F.struct(
            F.col("ancestor").alias("message_id"),
            (F.col("height") + 2**level).alias("height"),
        )
        expanded = F.when(F.col("ancestor").isNull(), F.array(current)).otherwise(
            F.array(current, ancestor)
        )
        path_nodes = null_safe_join(path_nodes, jump_table, _MESSAGE, "left").select(
            *_BRANCH, F.inline(expanded)
        )
    return path_nodes


def _with_contents(
    nodes: DataFrame, contents: DataFrame, content_agg: Column
) -> DataFrame:
    """Join each path node to the ``content`` rows that ``content_agg`` collects for its message, indexed by ``place``.

    Both inputs are partitioned by conversation, so the paths can then be rendered without another shuffle.
    """
    tree_sizes = contents.groupBy("conv_id").count()
    large_trees = stage(
        tree_sizes.filter(F.col("count") > _LARGE_TREE).select("conv_id")
    )
    if not large_trees.isEmpty():
        small_contents, large_contents = (
            join_lookup(contents, large_trees, ["conv_id"], how, matching_nulls=True)
            for how in ("left_anti", "left_semi")
        )
        path_keys = stage(
            null_safe_join(nodes.select(*_MESSAGE), large_trees, ["conv_id"])
        )
        contents = small_contents.union(
            join_lookup(
                large_contents, path_keys, _MESSAGE, "left_semi", matching_nulls=True
            )
        )

    combined = union_all(
        [
            contents,
            nodes.select(*_MESSAGE, F.struct(*_BRANCH[1:], "height").alias("step")),
        ],
        ragged=True,
    )
    by_message = combined.repartition("conv_id").groupBy(*_MESSAGE)
    cogrouped = by_message.agg(
        F.collect_list("step").alias("steps"), content_agg.alias("contents")
    )
    return cogrouped.select(
        "conv_id", F.inline("steps"), F.posexplode("contents").alias("place", "content")
    )


def _render_paths(nodes: DataFrame, trained_roles: Collection[str]) -> DataFrame:
    sort_key = F.struct(-F.col("height"), "place").alias("order")
    bodies = nodes.select(
        *_BRANCH, sort_key, "content.role", escape(F.col("content.text")).alias("body")
    )
    turn = F.concat(turn_header(F.col("role")), "body", F.lit(TURN_END))
    end_offset = F.sum(F.length(turn)).over(
        Window.partitionBy("conv_id", "branch").orderBy("order")
    ) - len(TURN_END)
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    loss_span = F.when(F.col("role").isin(list(trained_roles)), span)
    segment = F.struct("order", turn.alias("turn"), loss_span.alias("span"))
    with_offsets = bodies.withColumn("end", end_offset.cast("int"))
    paths = with_offsets.groupBy(*_BRANCH).agg(
        F.sort_array(F.collect_list(segment)).alias("pieces")
    )
    return paths.select(
        *_BRANCH,
        F.array_join("pieces.turn", "").alias("formatted"),
        F.array_compact("pieces.span").alias("loss_spans"),
    )
