"""NumPy and Arrow kernels that run on executors. Their input sizes do not grow with the number of strikes."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEGMENT_FIELDS = ("x", "y", "unit_x", "unit_y", "half_length")

# Distance tolerance for pruning segments, large enough to preserve ties and absorb floating-point error.
_EPSILON = 1e-8


def contract_edges(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    """Find connected components per chunk of edges. The ``root`` of each ``node`` is its component's smallest node."""
    chunk, edge_count = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_edges):
            chunk.append(batch.slice(start, chunk_edges))
            edge_count += chunk[-1].num_rows
            if edge_count >= chunk_edges:
                yield _contract_edges(chunk)
                chunk, edge_count = [], 0
    if chunk:
        yield _contract_edges(chunk)


def _contract_edges(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [batch.column(side) for side in (0, 1) for batch in chunk]
    )
    fields = np.stack([field.to_numpy() for field in endpoints.flatten()])
    order = np.lexsort(fields[::-1])
    is_first_occurrence = np.concatenate(
        [[True], np.diff(fields[:, order]).any(axis=0)]
    )
    ranks = np.empty(len(endpoints), np.int64)
    ranks[order] = np.cumsum(is_first_occurrence) - 1
    nodes = endpoints.take(order[is_first_occurrence])

    parent = np.arange(len(nodes))
    left, right = ranks.reshape(2, -1)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return pa.record_batch({"node": nodes, "root": nodes.take(parent)})


def possibly_nearest(cells: pa.Table, offered: pa.Table) -> pa.Table:
    """Pair each cell with the candidate segments in ``offered`` that could be nearest to a point in its ``extent``.

    The reference point is the point on any candidate closest to the cell's centre. Points closer to it than to a
    given segment form a convex set, so the segment can be pruned if all four corners are in that set.
    """
    raw_segments = offered["segment"].combine_chunks()
    segments = pa.StructArray.from_arrays(
        raw_segments.flatten(), [field.name for field in raw_segments.type]
    )
    x, y, unit_x, unit_y, half_length = (
        segments.field(name).to_numpy() for name in _SEGMENT_FIELDS
    )
    midpoint = x + 1j * y
    direction = unit_x + 1j * unit_y

    def project_onto_segments(points: np.ndarray) -> np.ndarray:
        return midpoint + direction * np.clip(
            ((points - midpoint) * direction.conj()).real, -half_length, half_length
        )

    cell_indices, segment_indices = [], []
    for row_index, box in enumerate(
        cells["extent"].to_pylist() if len(segments) else []
    ):
        corners = np.array(
            [
                [complex(box[x], box[y])]
                for x in ("min_x", "max_x")
                for y in ("min_y", "max_y")
            ]
        )
        projections = project_onto_segments(corners.mean())
        reference = projections[abs(projections - corners.mean()).argmin()]
        is_farther = (
            abs(project_onto_segments(corners) - corners)
            > abs(reference - corners) * (1 + _EPSILON) + _EPSILON
        )
        candidate_indices = np.flatnonzero(~is_farther.all(axis=0)).tolist()
        cell_indices += [row_index] * len(candidate_indices)
        segment_indices += candidate_indices
    return pa.table(
        {
            "_cell_key": cells["_cell_key"].take(pa.array(cell_indices, pa.int64())),
            "segment": segments.take(pa.array(segment_indices, pa.int64())),
        }
    )


def chain_rings(steps: pa.Table) -> pa.Table:
    """Assemble one zone's directed boundary edges (``start`` to ``end``) into closed rings.

    The exterior ring, which passes through the westernmost vertex, comes first.
    """
    starts, ends = (
        [(point["x"], point["y"]) for point in steps[name].to_pylist()]
        for name in ("start", "end")
    )
    successors = dict(zip(starts, ends))
    rings = []
    for start in sorted(starts):
        ring = [start]
        while ring[-1] in successors:
            ring.append(successors.pop(ring[-1]))
        if len(ring) > 1:
            rings.append([{"x": x, "y": y} for x, y in ring])
    return pa.table({"zone": steps["zone"].slice(0, 1), "rings": pa.array([rings])})
