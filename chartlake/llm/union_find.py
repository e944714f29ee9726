"""Connected components of linked ids: union-find within each task, then a merge across tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartlake.operators.aliases import find_connected_components

LINKS_SCHEMA = "high long, low long"
_LINKS_PER_FOREST = 1_000_000


def components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in the id pairs to its ``component``, the smallest id connected to it.

    Component roots are omitted from the output. Each task reduces its links to a star forest, and
    the forests are merged with joins, so no process has to hold a whole component in memory.
    """
    forests = (
        links.toDF("high", "low")
        .mapInArrow(_build_spanning_forests, LINKS_SCHEMA)
        .distinct()
    )
    return find_connected_components(forests).toDF("node", "component")


def compute_spanning_links(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return one link from each non-root id to the smallest id in its connected component."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = np.arange(len(ids))
    union_pairs(parents, endpoints[: len(left)], endpoints[len(left) :])
    non_root = parents != np.arange(len(ids))
    return pa.record_batch({"high": ids[non_root], "low": ids[parents[non_root]]})


def union_pairs(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union all pairs in place. ``parents`` must be fully path-compressed, and remains so."""
    while (disjoint := parents[left] != parents[right]).any():
        left = parents[left[disjoint]]
        right = parents[right[disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents[:] = grandparents


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, n_links = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_links += len(batch)
        if n_links >= _LINKS_PER_FOREST:
            yield compute_spanning_links(*np.hstack(buffer))
            buffer, n_links = [], 0
    if buffer:
        yield compute_spanning_links(*np.hstack(buffer))
