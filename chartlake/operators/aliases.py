"""Resolve channel aliases by grouping the titles that belong to the same channel.

A title is a channel's only identifier, and channels can be renamed. Two titles that appear with
the same video belong to the same channel, and this relation is transitive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import materialize_lookup, broadcast_if_small
from chartlake.sources.scratch import as_table, materialise

# Placeholder ids such as "#NAME?" are shared by many videos and would link unrelated channels.
WELL_FORMED_VIDEO_ID = r"^[A-Za-z0-9_-]{11}\z"


def build_alias_groups(silver: DataFrame) -> DataFrame:
    """Return one row per channel title, with its group's minimum title, size and total views."""
    video_id = F.col("video_id")
    uploads = as_table(
        silver.filter(F.col("channel_title") != "")
        .groupBy("channel_title", video_id)
        .agg(F.sum("view_count").alias("views"))
    )
    shared_videos = (
        uploads.filter(video_id.rlike(WELL_FORMED_VIDEO_ID))
        .groupBy(video_id)
        .agg(F.min("channel_title").alias("low"), F.max("channel_title").alias("high"))
        .filter(F.col("low") < F.col("high"))
        .drop("high")
    )
    # Linking each title to its video's minimum title gives the same components as all pairs would.
    edges = _normalize_links(
        uploads.join(materialize_lookup(shared_videos), "video_id"),
        "channel_title",
        "low",
    )
    components = find_connected_components(edges).toDF("channel_title", "group_title")
    titles = (
        uploads.groupBy("channel_title")
        .agg(F.sum("views").alias("views"))
        .join(components, "channel_title", "left")
        .withColumn("group_title", F.coalesce("group_title", "channel_title"))
    )
    groups = titles.groupBy("group_title").agg(
        F.count("*").alias("group_size"), F.sum("views").alias("group_views")
    )
    multi_title_groups = materialize_lookup(groups.filter(F.col("group_size") > 1))
    return titles.join(multi_title_groups, "group_title", "left").select(
        "channel_title",
        "group_title",
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("group_views", "views").alias("group_views"),
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node (root), given edges with ``high`` > ``low``.

    Each iteration moves both endpoints of every edge to their minimum neighbours, which halves path
    lengths (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components",
    2019). It converges when every component is a star. Roots have no row of their own.
    """
    high, low = F.col("high"), F.col("low")
    while True:
        edges = as_table(edges)
        unconverged = materialise(_find_unconverged_nodes(edges))
        if unconverged.isEmpty():
            return edges
        parents = broadcast_if_small(unconverged)
        edges_with_parents = edges.join(
            parents.toDF("high", "high_parent"), "high", "left"
        ).join(parents.toDF("low", "low_parent"), "low", "left")
        # Keep a node as the endpoint of the edge to its own parent, or it would be disconnected.
        src = F.when(F.col("high_parent") < low, F.col("high_parent")).otherwise(high)
        edges = _normalize_links(edges_with_parents, src, F.coalesce("low_parent", low))


def _normalize_links(
    rows: DataFrame, src: Column | str, dst: Column | str
) -> DataFrame:
    edges = rows.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return edges.filter(F.col("high") > F.col("low")).distinct()


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that are neither the root nor a leaf of a star, with their minimum neighbour."""
    neighbours = edges.select("high", "low").union(edges.select("low", "high"))
    parent = F.col("parent")
    return (
        neighbours.toDF("node", "neighbour")
        .groupBy("node")
        .agg(F.min("neighbour").alias("parent"), F.max("neighbour").alias("greatest"))
        .filter((parent < F.col("node")) & (parent < F.col("greatest")))
        .drop("greatest")
    )
