"""Jobs that run the operators with production settings on the corpus tables in ``data_dir``.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``labels`` (doc_id, quality, toxic) and ``benchmark`` (item_id, text), each as ``NAME.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.llm import mixing, warc
from chartlake.llm.batches import encode_utf8
from chartlake.llm.decontamination import find_contamination
from chartlake.llm.html_extraction import extract_articles
from chartlake.llm.language_model import score_documents
from chartlake.llm.near_duplicates import group_near_duplicates
from chartlake.llm.quality import QualityModel, evaluate_quality, train_quality_model
from chartlake.llm.sharding import assign_shards
from chartlake.llm.site_quality import pool_by_site, extract_site_columns
from chartlake.llm.url_filter import ALLOW, BLOCK, classify_urls
from chartlake.operators.ranking import with_row_number
from chartlake.sources.inputs import repartition_for_parallelism, table_path
from chartlake.sources.rows import create_literal_df
from chartlake.sources.scratch import new_scratch_path

SHARDS = 24
# Bytes that each record occupies in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 8
# Weights assigned round-robin to sources, sorted by name.
SOURCE_WEIGHTS = [3, 1, 2]
# Host, path and verdict.
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]
# Documents are split into folds by the CRC-32 of their id. One is held out from the language model.
FOLDS, HELD_OUT_FOLD = 7, 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def source_weights(documents: DataFrame) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``SOURCE_WEIGHTS``, round-robin by name, nulls last."""
    sources = with_row_number(
        documents.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight_index = ((F.col("place") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    return sources.select(
        "source", F.get(F.lit(SOURCE_WEIGHTS), weight_index).alias("weight")
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    text_bytes = encode_utf8("text")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("group"),
    )
    return assign_shards(
        records, SHARDS, F.col("size"), F.col("doc_id"), F.col("group")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the packed blocks of the weighted source mix."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sizes = mixing.compute_document_sizes(documents)
    mix = mixing.plan_mix(sizes, source_weights(sizes))
    return mix.usage(mix.blocks(documents))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    schema = StructType.fromDDL("host string, path string, verdict string")
    rules = create_literal_df(spark, URL_RULES, schema)
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return group_near_duplicates(
        repartition_for_parallelism(read_corpus_table(spark, data_dir, "documents"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, class probabilities and filter verdict."""
    return _evaluate_corpus_quality(spark, data_dir).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "p_quality",
        "p_toxic",
    )


def site_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of being high quality, given its text and origin.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    scored_df = _evaluate_corpus_quality(spark, data_dir)
    return pool_by_site(
        scored_df.withColumns({"host": F.col("source"), "path": F.col("lang")})
    )


def page_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each page's probability of being high quality, given its article, host and path."""
    scored_df = evaluate_quality(
        article_texts(spark, data_dir), _train_corpus_quality_model(spark, data_dir)
    )
    with_site_df = scored_df.withColumns(
        {"doc_id": F.col("page_id"), **extract_site_columns(F.col("url"))}
    )
    return pool_by_site(with_site_df).withColumnRenamed("doc_id", "page_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files to a new scratch directory and read back their captures."""
    archive_dir = new_scratch_path(spark)
    warc.archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_page_captures(spark, archive_dir)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and a hash of the matched item ids."""
    documents = repartition_for_parallelism(
        read_corpus_table(spark, data_dir, "documents")
    )
    return find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = repartition_for_parallelism(read_corpus_table(spark, data_dir, "pages"))
    return extract_articles(pages).select("page_id", "url", "text", "n_chars")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained without the held-out fold."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    return score_documents(
        repartition_for_parallelism(read_corpus_table(spark, data_dir, "documents")),
        is_held_out,
    )


def _train_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_quality_model(*tables)


def _evaluate_corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = repartition_for_parallelism(
        read_corpus_table(spark, data_dir, "documents")
    )
    return evaluate_quality(documents, _train_corpus_quality_model(spark, data_dir))
