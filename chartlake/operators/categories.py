"""Parse category lists, upsert them into the category lookup, and enrich Silver with it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.aggregates import max_by_weight, nulls_last_sort_key
from chartlake.functions.json_values import json_boolean, json_text, with_parsed_json
from chartlake.functions.parsing import to_integer
from chartlake.functions.text import extract_region_from_path, strip_to_null
from chartlake.operators.joins import materialize_lookup, join_on

LOOKUP_KEY = ("region", "category_id")
_LIST_SCHEMA = "struct<items: array<variant>>"
_ITEM_SCHEMA = (
    "struct<id: variant, snippet: struct<title: variant, assignable: variant>>"
)


def parse_category_lists(files: DataFrame) -> DataFrame:
    """Parse category files into one row per item, plus one row per malformed file.

    ``piece_no`` is the item's 1-based position. ``raw_text`` and ``reason`` are set on rows to
    quarantine: malformed files and items without a valid integer id.
    """
    parsed = with_parsed_json(files, "list", F.col("body"), _LIST_SCHEMA)
    items = parsed.select(
        "file_path",
        "landed_at",
        F.when(F.col("list.items").isNull(), F.col("body")).alias("failed_body"),
        F.posexplode_outer("list.items").alias("position", "item"),
    ).filter(F.col("position").isNotNull() | F.col("failed_body").isNotNull())
    entries = items.withColumn(
        "entry", F.try_variant_get("item", "$", _ITEM_SCHEMA)
    ).withColumns(
        {
            "id": strip_to_null(json_text(F.col("entry.id"))),
            "category_name": strip_to_null(json_text(F.col("entry.snippet.title"))),
            "assignable": json_boolean(F.col("entry.snippet.assignable")),
        }
    )
    category_id = to_integer(F.col("id"), "int")
    is_malformed_file = F.col("failed_body").isNotNull()
    raw_text = F.coalesce("failed_body", F.to_json("item"))
    return entries.select(
        extract_region_from_path("file_path").alias("region"),
        category_id.alias("category_id"),
        "category_name",
        "assignable",
        "file_path",
        (F.col("position") + 1).cast("long").alias("piece_no"),
        "landed_at",
        F.when(category_id.isNull(), raw_text).alias("raw_text"),
        F.when(is_malformed_file, "not a JSON object with an items array")
        .when(category_id.isNull(), "no integer id")
        .alias("reason"),
    )


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the rejected files and items in the quarantine schema."""
    return parsed.filter(F.isnotnull("reason")).select(*schemas.QUARANTINE.names)


def get_latest_entries(parsed: DataFrame) -> DataFrame:
    """Deduplicate valid entries by region and id, keeping the last item from the latest file."""
    latest_entry = F.max(
        F.struct("landed_at", "file_path", "piece_no", "category_name", "assignable")
    )
    return (
        parsed.filter(F.col("reason").isNull())
        .groupBy(*LOOKUP_KEY)
        .agg(latest_entry.alias("newest"))
        .select(
            *LOOKUP_KEY, "newest.category_name", "newest.assignable", "newest.file_path"
        )
    )


def upsert_entries(lookup: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the lookup and label each entry with its ``outcome``.

    Duplicate keys in the lookup resolve to the smallest name, then to ``assignable`` false before
    true, with nulls last. No keys are deleted.
    """
    entry = nulls_last_sort_key("category_name", "assignable")
    existing = lookup.groupBy(*LOOKUP_KEY).agg(F.min(entry).alias("old"))
    incoming = updates.select(*LOOKUP_KEY, entry.alias("new"))
    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "kept")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    current = F.coalesce("new", "old")
    return join_on(existing, incoming, LOOKUP_KEY, "full").select(
        *LOOKUP_KEY,
        current["category_name"].alias("category_name"),
        current["assignable"].alias("assignable"),
        outcome.alias("outcome"),
    )


def with_category_name(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``category_name``: the lookup's most frequent name for the id, or null if it has none."""
    name_counts = lookup.groupBy("category_id", "category_name").count()
    most_common_name = max_by_weight("category_name", "count").alias("category_name")
    names = name_counts.groupBy("category_id").agg(most_common_name)
    enriched = silver.join(materialize_lookup(names), "category_id", "left")
    return enriched.select(*silver.columns, "category_name")


def find_unmatched_categories(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the region and category id pairs that appear in Silver but not in the lookup."""
    category_counts = (
        silver.filter(F.col("category_id").isNotNull() & (F.col("region") != ""))
        .groupBy(*LOOKUP_KEY)
        .agg(
            F.count("*").alias("observations"),
            F.count_distinct("video_id").alias("unique_videos"),
        )
    )
    known_ids = lookup.select("category_id", F.lit(True).alias("listed")).distinct()
    return (
        category_counts.join(lookup, list(LOOKUP_KEY), "left_anti")
        .join(known_ids, "category_id", "left")
        .select(
            *category_counts.columns,
            F.col("listed").isNotNull().alias("listed_elsewhere"),
        )
    )
