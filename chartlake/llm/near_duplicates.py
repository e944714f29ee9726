"""Group near-duplicate documents using SuperMinHash, LSH banding, verification and union-find.

Documents with identical shingle sets are deduplicated first. The rest are hashed into buckets, one
per signature band. All-pairs comparison within a bucket would not scale, so each member is verified
only against the bucket's most central member, which links a near-duplicate cluster in linear time.
Buckets that still span several connected components are resolved exactly by ``overlaps``.
"""

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm import overlaps, superminhash
from chartlake.llm.arrays import lengths_to_offsets
from chartlake.llm.batches import to_list_array, map_texts
from chartlake.llm.frames import (
    join_lookup,
    join_salted,
    materialize_lookup,
    with_struct_fields,
)
from chartlake.llm.union_find import components
from chartlake.operators.joins import broadcast_if_small
from chartlake.sources.scratch import BucketedTable, as_table

_CHUNK_BYTES = 1024 * 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and LSH parameters for near-duplicate detection.

    With the default bands, the probability that a pair shares no bucket is about 5 in a million at
    exactly 75% similarity, and about 5 in a hundred million at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Documents are linked if the Jaccard similarity of their shingle sets, with A-Z lowercased, is at
    least ``similarity.percent``. Every link is verified on the full sets. ``component_id`` is the
    smallest id in the connected component, and that document is the one kept.

    Texts that are null or have no words are never linked. Rows with a null id are never linked and
    always kept. Rows that share an id count as one document, with the links of all its texts. Empty
    input returns no rows. Only the ``doc_id`` and ``text`` columns are read.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text")
    sketch_schema = "size long, digest binary, buckets array<long>"
    sketch = map_texts(
        "text",
        partial(_compute_sketches, similarity=similarity),
        sketch_schema,
        _CHUNK_BYTES,
    )
    sketches = as_table(with_struct_fields(texts, sketch).drop("text"))
    valid_sketches = sketches.filter(F.col("node").isNotNull() & (F.col("size") > 0))

    exact_duplicates = as_table(_find_exact_duplicates(valid_sketches))
    deduplicated = valid_sketches.join(
        broadcast_if_small(exact_duplicates), ["node", "digest"], "left_anti"
    )
    members = as_table(_get_shared_bucket_members(deduplicated))
    shingle_sets = _build_candidate_shingle_sets(texts, members, similarity)
    links = _link_to_bucket_centres(members, shingle_sets, similarity).union(
        exact_duplicates.select("node", "original")
    )
    node_components = components(links)

    unresolved = _find_unresolved_members(members, node_components)
    if not unresolved.isEmpty():
        candidates = shingle_sets.join(broadcast_if_small(unresolved), "node")
        new_links = as_table(
            overlaps.find_cross_component_links(candidates, similarity.percent)
        )
        node_components = (
            node_components
            if new_links.isEmpty()
            else components(node_components.union(new_links))
        )

    component = F.coalesce("component", "node")
    return sketches.join(broadcast_if_small(node_components), "node", "left").select(
        F.col("node").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``group_near_duplicates`` keeps, with all their columns.

    If several rows share a kept id, only the one whose text sorts first is returned.
    """
    labelled = group_near_duplicates(documents, similarity).filter(
        F.col("doc_id").isNotNull()
    )
    id_counts = labelled.groupBy("doc_id", "kept").count()
    duplicate_ids = as_table(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    columns = [documents[index] for index in range(len(documents.columns))]
    unique_rows = documents.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    ).select(*columns)
    if duplicate_ids.filter("kept").isEmpty():
        return unique_rows
    shared_id_rows = documents.join(duplicate_ids.filter("kept"), "doc_id", "left_semi")
    first_row = F.min_by(F.struct("*"), F.struct("text")).alias("row")
    return unique_rows.unionByName(
        shared_id_rows.groupBy("doc_id").agg(first_row).select("row.*")
    )


def _compute_sketches(texts: list[bytes], similarity: SimilarityConfig) -> dict:
    shingles, sizes = superminhash.compute_shingle_sets(texts, similarity.shingle_words)
    signatures = superminhash.compute_signatures(
        shingles, sizes, similarity.bands * similarity.band_rows
    )
    band_keys = superminhash.compute_band_keys(signatures, similarity.bands).view(
        np.int64
    )
    shingle_sets = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
    return {
        "size": sizes,
        "digest": [
            hashlib.sha256(shingle_set).digest()[:16] for shingle_set in shingle_sets
        ],
        "buckets": to_list_array(
            band_keys.reshape(-1), np.full(len(texts), similarity.bands)
        ),
    }


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return documents sharing a shingle set with a smaller id; the smallest is ``original``."""
    node = F.col("node")
    digest_groups = sketches.groupBy("digest").agg(
        F.min(node).alias("original"),
        F.max(node).alias("last"),
        F.count("*").alias("count"),
    )
    duplicate_groups = as_table(
        digest_groups.filter(F.col("original") < F.col("last")).drop("last")
    )
    matches = join_lookup(sketches, duplicate_groups, ["digest"], node, size="count")
    return matches.filter(node > F.col("original")).select(node, "digest", "original")


def _get_shared_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return members of shared buckets. ``company`` is the sum of their sizes for each document."""
    entries = sketches.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = as_table(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    members = join_lookup(entries, shared_buckets, ["bucket"], "node", size="count")
    return members.withColumn(
        "company", F.sum("count").over(Window.partitionBy("node"))
    )


def _build_candidate_shingle_sets(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute full shingle sets for only the documents that share an LSH bucket.

    The result is bucketed by ``node``, so joins and aggregations by document don't shuffle it.
    """

    def compute_shingles(chunk: list[bytes]) -> dict:
        shingles, sizes = superminhash.compute_shingle_sets(
            chunk, similarity.shingle_words
        )
        return {"shingles": to_list_array(shingles.view(np.int64), sizes)}

    candidate_texts = texts.join(
        materialize_lookup(members.select("node").distinct()), "node", "left_semi"
    )
    # Repartition before shingling: texts are smaller than their shingle sets, and a shuffle join
    # will already have partitioned them this way.
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_texts = candidate_texts.repartition(n_partitions, "node")
    shingle_sets = with_struct_fields(
        partitioned_texts, map_texts("text", compute_shingles, "shingles array<long>")
    ).drop("text")
    return BucketedTable(shingle_sets, "node", n_partitions).rows


def _link_to_bucket_centres(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified links to each bucket's centre, the member with the highest ``company``."""
    centre = F.max(F.struct("company", "node", "size"))
    centres = members.groupBy("bucket").agg(
        centre["node"].alias("centre"),
        centre["size"].alias("other_size"),
        F.count("*").alias("crowd"),
    )
    sizes = F.col("size"), F.col("other_size")
    candidate_pairs = as_table(
        join_lookup(members, as_table(centres), ["bucket"], "node", size="crowd")
        .filter(F.col("node") != F.col("centre"))
        .filter(overlaps.is_similar(F.least(*sizes), *sizes, similarity.percent))
        .select("node", "centre")
        .distinct()
    )
    pair_counts = candidate_pairs.groupBy("centre").count()
    centre_sets = shingle_sets.toDF("centre", "other_shingles").join(
        pair_counts, "centre", "left_semi"
    )
    paired_sets = join_salted(
        candidate_pairs.join(shingle_sets, "node"), centre_sets, pair_counts, "node"
    )
    shingle_cols = "shingles", "other_shingles"
    counts = (
        F.size(column).cast("long")
        for column in (F.array_intersect(*shingle_cols), *shingle_cols)
    )
    return paired_sets.filter(overlaps.is_similar(*counts, similarity.percent)).select(
        "node", "centre"
    )


def _find_unresolved_members(
    members: DataFrame, node_components: DataFrame
) -> DataFrame:
    """Return each ``node`` and ``component`` in buckets that may hold a cross-component link."""
    # Skip two-member buckets, whose only pair has already been verified.
    labelled = members.filter(F.col("count") > 2).join(
        broadcast_if_small(node_components), "node", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    bucket_stats = labelled.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed"),
        F.count("*").alias("crowd"),
    )
    mixed_buckets = as_table(bucket_stats.filter("mixed").drop("mixed"))
    unresolved = join_lookup(labelled, mixed_buckets, ["bucket"], "node", size="crowd")
    return as_table(unresolved.select("node", "component").distinct())
