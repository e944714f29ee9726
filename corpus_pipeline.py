"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the output of the previous one, and all but the last preserve the input schema.
Each result is materialized as Parquet in the shared scratch directory before the next stage reads
it, so losing an executor only requires recomputing tasks from a single stage.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import jobs, mixing
from chartlake.llm.batches import encode_utf8
from chartlake.llm.decontamination import find_contamination
from chartlake.llm.near_duplicates import drop_near_duplicates
from chartlake.llm.quality import evaluate_quality, train_quality_model
from chartlake.llm.sharding import assign_shards, write_shards
from chartlake.session import build_session
from chartlake.sources.scratch import as_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short, repetitive, junk or toxic documents, using a model trained on ``labels``.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    model = train_quality_model(docs, jobs.read_corpus_table(spark, sf_dir, "labels"))
    return _apply_text_filter(
        docs, lambda df: evaluate_quality(df, model).filter("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID per near-duplicate group and one row per ID.

    Documents with no words or a null ID belong to no group and are kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null texts are kept.

    The whole document is dropped because the text around a test question often leaks its answer.
    """
    benchmark = jobs.read_corpus_table(spark, sf_dir, "benchmark")
    is_clean = ~F.col("contaminated")
    return _apply_text_filter(
        docs, lambda df: find_contamination(df, benchmark).filter(is_clean)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to approximate each source's weighted share.

    Each input row appears at most twice, and documents with no words are dropped. A null source is
    treated as a separate source.
    """
    sizes = mixing.compute_document_sizes(docs)
    return mixing.plan_mix(sizes, jobs.source_weights(sizes)).whole_documents(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (``shard``, ``slot``) pair to every row, including duplicates and nulls."""
    record_bytes = F.length(encode_utf8("text")) + jobs.RECORD_OVERHEAD_BYTES
    return assign_shards(
        docs, jobs.SHARDS, record_bytes, identity=F.struct("doc_id", "text")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces an empty result."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = as_table(stage(spark, docs, sf_dir))
    return docs


def _apply_text_filter(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text filter without letting the columns it adds overwrite the input columns."""
    return filter_fn(docs.select(F.struct("*").alias("row"), "text")).select("row.*")


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    write_shards(run(build_session(), data_dir), output_dir)
