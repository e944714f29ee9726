"""Exact set similarity join across connected components, without materializing candidate pairs.

A passage shared by many documents puts them in the same bucket even though few are similar. Two
exact filters prune most of them. First, a shingle that occurs in only one component cannot be in a
cross-component intersection. Second, similar sets must share one of their rarest shingles (prefix
filtering; Chaudhuri, Ganti and Kaushik, 2006). The rest are compared in tiles of bounded size.
"""

from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.arrays import lengths_to_segment_ids
from chartlake.llm.frames import join_lookup
from chartlake.llm.union_find import LINKS_SCHEMA, compute_spanning_links
from chartlake.sources.scratch import as_table

BLOCK_SHINGLES = 500_000
BLOCK_SETS = 1000
_MIN_BLOCK_FRACTION = 0.1
_MATRIX_COLUMNS = 2048

Number = TypeVar("Number", Column, np.ndarray)


def is_similar(
    intersection_size: Number, size: Number, other_size: Number, percent: int
) -> Number:
    """Check whether the Jaccard similarity is at least ``percent``, using exact arithmetic."""
    return 100 * intersection_size >= percent * (size + other_size - intersection_size)


def find_cross_component_links(
    shingle_sets: DataFrame, percent: int, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return links that connect any two components containing a similar pair of sets.

    ``shingle_sets`` has the columns ``node``, ``component`` and ``shingles``.
    """
    candidates = as_table(_assign_neighbourhoods(shingle_sets, percent))
    if candidates.isEmpty():
        return candidates.select(
            F.col("component").alias("high"), F.col("component").alias("low")
        )
    tiles = _assign_tiles(candidates, percent, block_shingles).groupBy(
        "neighbourhood", "left", "right"
    )
    compare = partial(_compare_tile, percent=percent)
    return tiles.applyInArrow(lambda tile: compare(tile), LINKS_SCHEMA)


def _assign_neighbourhoods(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per candidate set and ``neighbourhood`` (blocking key) in which it may match.

    Each row keeps only its ``shared`` shingles, those that also occur in other components. A
    shingle's neighbourhood is the lowest component id containing it. This is mostly the same for all
    shingles of a passage, so a set has few neighbourhoods even if it has many rare shingles.
    """
    # The hash distinguishes sets of the same node. Compute it before exploding, to avoid copying the array.
    annotated_sets = shingle_sets.select(
        "*",
        F.size("shingles").cast("long").alias("size"),
        F.xxhash64("shingles").alias("variant"),
    )
    keys = ["node", "variant", "component", "size"]
    postings = annotated_sets.select(*keys, F.explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("frequency"),
        F.min("component").alias("first"),
        F.max("component").alias("last"),
    )
    shared_shingles = as_table(
        shingle_stats.filter(F.col("first") < F.col("last")).drop("last")
    )
    rarest_first = F.sort_array(
        F.collect_list(F.struct("frequency", "shingle", "first"))
    )
    shared_postings = join_lookup(
        postings, shared_shingles, ["shingle"], "node", size="frequency"
    )
    ranked_sets = shared_postings.groupBy(*keys).agg(rarest_first.alias("ranked"))
    prefix_length = F.size("ranked") - F.ceil(F.col("size") * percent / 100) + 1
    neighbourhoods = F.array_distinct(F.slice("ranked.first", 1, prefix_length))
    return ranked_sets.filter(prefix_length > 0).select(
        "node",
        "component",
        "size",
        F.col("ranked.shingle").alias("shared"),
        F.explode(neighbourhoods).alias("neighbourhood"),
    )


def _assign_tiles(
    candidates: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Assign each candidate a ``block`` and replicate it to every tile that needs that block.

    A tile pairs a ``left`` and a ``right`` block. The blocks of a neighbourhood's largest component
    (``family``) are numbered last and never compared with each other, so the cost of a large
    component is proportional to the number of candidates from other components.
    """
    load = F.greatest(F.size("shared") / block_shingles, F.lit(1 / BLOCK_SETS))
    component_loads = candidates.groupBy("neighbourhood", "component").agg(
        F.sum(load).alias("load"),
        F.min("size").alias("smallest"),
        F.count("*").alias("sets"),
    )
    # If the other components are small, they are cheap to replicate, so split the largest across more tasks.
    other_load = F.sum("load") - F.max("load")
    family_block_load = F.least(
        F.greatest(other_load, F.lit(_MIN_BLOCK_FRACTION)), F.lit(1.0)
    )
    layouts = component_loads.groupBy("neighbourhood").agg(
        F.max_by("component", "load").alias("family"),
        F.ceil(F.max("load") / family_block_load).alias("family_blocks"),
        F.ceil(other_load).alias("other_blocks"),
        F.min("smallest").alias("smallest"),
        F.sum("sets").alias("sets"),
    )
    family_blocks = F.col("family_blocks")
    other_blocks = F.col("other_blocks")
    in_family = F.col("component") == F.col("family")
    node_hash = F.xxhash64("node")
    block = F.when(in_family, other_blocks + F.pmod(node_hash, family_blocks))
    n_partner_blocks = F.when(in_family, other_blocks).otherwise(
        other_blocks + family_blocks
    )
    best_case_sizes = F.size("shared").cast("long"), F.col("size"), F.col("smallest")
    multi_component_layouts = as_table(layouts.filter(other_blocks > 0))
    return (
        join_lookup(
            candidates, multi_component_layouts, ["neighbourhood"], "node", size="sets"
        )
        .filter(is_similar(*best_case_sizes, percent))
        .withColumn("block", block.otherwise(F.pmod(node_hash, other_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partner_blocks - 1)))
        .withColumns(
            {
                "left": F.least("block", "partner"),
                "right": F.greatest("block", "partner"),
            }
        )
        .select(
            "neighbourhood", "left", "right", "block", "component", "size", "shared"
        )
    )


def _compare_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return spanning links for the components connected by similar pairs in the tile."""
    block, component, size = (
        tile[name].to_numpy() for name in ("block", "component", "size")
    )
    left, right = (block == tile[side][0].as_py() for side in ("left", "right"))
    intersections = _compute_intersection_sizes(
        tile["shared"].combine_chunks(), left, right
    )
    left_idx, right_idx = np.nonzero(
        is_similar(intersections, size[left, None], size[right], percent)
    )
    return pa.table(
        compute_spanning_links(component[left][left_idx], component[right][right_idx])
    )


def _compute_intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between the sets selected by the two masks."""
    set_ids = lengths_to_segment_ids(sets.value_lengths().to_numpy())
    columns = sets.flatten().dictionary_encode().indices.to_numpy()
    order = np.argsort(columns)
    set_ids, columns = set_ids[order], columns[order]
    intersections = np.zeros((left.sum(), right.sum()), dtype=np.int64)
    for start in range(0, columns[-1] + 1, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        membership = np.zeros(
            (len(sets), columns[chunk][-1] - start + 1), dtype=np.float32
        )
        membership[set_ids[chunk], columns[chunk] - start] = 1
        intersections += (membership[left] @ membership[right].T).astype(np.int64)
    return intersections
