"""Connected components of spatiotemporal boxes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boltgrid.operators.joins import join_lookup
from boltgrid.operators.kernels import contract_edges
from boltgrid.sources.scratch import stage

BOX_AXES = ("slot", "cell_y", "cell_x")


def aggregate_by_box(
    df: DataFrame, *agg_exprs: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by ``slot``, ``cell_y`` and ``cell_x``, packed into a ``box`` struct, and any extra ``keys``."""
    return (
        df.groupBy(*BOX_AXES, *keys)
        .agg(*agg_exprs)
        .withColumn("box", F.struct(*BOX_AXES))
        .drop(*BOX_AXES)
    )


def neighbouring_boxes(boxes: DataFrame, reach: int) -> DataFrame:
    """Return unique row pairs whose boxes are at most one slot and ``reach`` cells apart, as structs ``a`` and ``b``.

    Rows must be unique by ``box``, and ``a`` has the smaller one. The join key is a block four times the search
    width (256 boxes for a reach of 1), which prevents hot keys regardless of the number of strikes per box.
    """
    a, b = F.col("a.box"), F.col("b.box")
    offset_ranges = {
        "slot": (0, 1),
        "cell_y": (-reach, reach),
        "cell_x": (-reach, reach),
    }
    left = boxes.select(F.struct("*").alias("a"))
    right = boxes.select(F.struct("*").alias("b"))
    is_neighbour = a < b
    for axis, (min_offset, max_offset) in offset_ranges.items():
        shift = (2 * (max_offset - min_offset)).bit_length()
        blocks = F.sequence(
            F.shiftright(a[axis] + min_offset, shift),
            F.shiftright(a[axis] + max_offset, shift),
        )
        left = left.withColumn(axis, F.explode(blocks))
        right = right.withColumn(axis, F.shiftright(b[axis], shift))
        is_neighbour = (b[axis] - a[axis]).between(
            min_offset, max_offset
        ) & is_neighbour
    return left.join(right, list(BOX_AXES)).filter(is_neighbour).select("a", "b")


def connected_components(edges: DataFrame, chunk_edges: int = 100_000) -> DataFrame:
    """Label each ``node`` with the minimum node in its connected ``component``.

    ``edges`` has two columns, both structs of non-null integers. In each iteration, tasks contract edges within
    bounded chunks. Nodes shared between chunks link their local roots, and those links form a much smaller graph
    for the next iteration. Sorting them keeps neighbours in the same chunk, so long chains shrink by a factor of
    the chunk size per iteration, and no component has to fit in a single task.
    """
    edges = edges.toDF("source", "target")
    node_type = edges.schema["source"].dataType
    roots_schema = StructType().add("node", node_type).add("root", node_type)
    # Sort deterministically so that a retried task produces the same chunks.
    sort_keys = [
        f"{endpoint}.{field}" for endpoint in edges.columns for field in node_type.names
    ]
    edges = edges.sortWithinPartitions(*sort_keys)
    roots = F.col("roots")
    labels_by_iteration = []
    while True:
        node_roots = stage(
            edges.mapInArrow(
                partial(contract_edges, chunk_edges=chunk_edges), roots_schema
            )
            .groupBy("node")
            .agg(F.sort_array(F.collect_set("root")).alias("roots"))
        )
        labels_by_iteration.append(
            node_roots.select("node", roots[0].alias("component"))
        )
        shared_nodes = node_roots.filter(F.size(roots) > 1)
        if shared_nodes.isEmpty():
            break
        root_edges = shared_nodes.select(
            roots[0].alias("least"),
            F.explode(F.slice(roots, 2, F.size(roots))).alias("other"),
        )
        symmetric_edges = root_edges.distinct().select(
            F.inline(F.array(_edge("least", "other"), _edge("other", "least")))
        )
        edges = symmetric_edges.sort(*sort_keys)

    labels = labels_by_iteration.pop()
    for previous_labels in reversed(labels_by_iteration):
        label_mapping = labels.select(
            F.col("node").alias("component"), F.col("component").alias("merged_into")
        )
        relabelled = join_lookup(previous_labels, label_mapping, ["component"], "left")
        labels = stage(
            relabelled.select(
                "node", F.coalesce("merged_into", "component").alias("component")
            )
        )
    return labels


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the minimum node connected to each row's ``node_col``, which may be the node itself."""
    labels = connected_components(edges).toDF(node_col, output_col)
    return join_lookup(df, labels, [node_col], "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _edge(source: str, target: str) -> Column:
    return F.struct(F.col(source).alias("source"), F.col(target).alias("target"))
