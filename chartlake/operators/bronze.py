"""Bronze operators: schema normalization, inventory, reject auditing and schema drift detection."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, TimestampNTZType

from chartlake import schemas
from chartlake.functions import csv_records
from chartlake.functions.json_values import json_kind, with_parsed_json
from chartlake.functions.text import region_folder
from chartlake.operators import conversion
from chartlake.operators.joins import union_all

# line_end is the record's line terminator in its source file, or null if it was read from a table.
RAW_RECORD_SCHEMA = schemas.struct(
    file_path=StringType(),
    piece_no=LongType(),
    raw_bytes=BinaryType(),
    line_end=StringType(),
    fetched_at=TimestampNTZType(),
    landed_at=TimestampNTZType(),
    dataset=StringType(),
    region=StringType(),
)

# Maps the common record number and payload columns to their names in each Bronze table.
_DATASET_COLUMN_NAMES = {
    "csv": {"piece_no": "record_no", "raw_bytes": "record_text"},
    "json": {"piece_no": "line_no", "raw_bytes": "line_text"},
    "api": {"raw_bytes": "body"},
    "category": {"raw_bytes": "body"},
}


def to_raw_records(bronze_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union Bronze tables, keyed by dataset, into ``RAW_RECORD_SCHEMA`` without altering text."""
    return union_all(_to_raw_records(dataset, df) for dataset, df in bronze_dfs.items())


def _to_raw_records(dataset: str, df: DataFrame) -> DataFrame:
    renamed = df.withColumnsRenamed(
        {source: target for target, source in _DATASET_COLUMN_NAMES[dataset].items()}
    )
    exprs = (
        {"piece_no": F.lit(1), "line_end": F.lit(None), "fetched_at": F.lit(None)}
        | {name: F.col(name) for name in renamed.columns}
        | {"dataset": F.lit(dataset), "region": region_folder("file_path")}
    )
    return renamed.select(
        *(
            exprs[field.name].cast(field.dataType).alias(field.name)
            for field in RAW_RECORD_SCHEMA
        )
    )


def to_dataset_schema(raw_records: DataFrame, dataset: str) -> DataFrame:
    """Convert one dataset's raw records back to the schema of its Bronze table."""
    columns = schemas.INPUT_TABLES[schemas.BRONZE_TABLES[dataset]].names
    dataset_records = raw_records.filter(F.col("dataset") == dataset)
    decoded = dataset_records.withColumn("raw_bytes", F.col("raw_bytes").cast("string"))
    return decoded.withColumnsRenamed(_DATASET_COLUMN_NAMES[dataset]).select(*columns)


def inventory(raw_records: DataFrame) -> DataFrame:
    """Return file, record and byte counts and the latest landing time per dataset and region."""
    return raw_records.groupBy("dataset", "region").agg(
        F.count_distinct("file_path").alias("files"),
        F.count("*").alias("pieces"),
        F.sum(F.octet_length("raw_bytes")).alias("text_bytes"),
        F.max("landed_at").alias("last_landed_at"),
    )


def reject_audit(records: DataFrame, lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Count the raw records, rejected records and resulting Silver rows for each file.

    Only record structure is validated; field values are not converted.
    """
    is_data_record = ~conversion.is_csv_header()
    is_well_formed = csv_records.is_valid_record(
        F.col("record_text"), len(conversion.CSV_COLUMN_MAPPING)
    )
    lines = with_parsed_json(lines, "line", F.col("line_text"), "struct<>")
    pages = with_parsed_json(
        pages, "reply", F.col("body"), "struct<items: array<struct<>>>"
    )
    audit_dfs = [
        _select_audit_columns(
            "csv", records, F.when(is_data_record & is_well_formed, 1), is_data_record
        ),
        _select_audit_columns(
            "json", lines, F.when(F.col("line").isNotNull(), 1), F.lit(True)
        ),
        _select_audit_columns(
            "api", pages, F.array_size(F.array_compact("reply.items")), F.lit(True)
        ),
    ]
    return (
        union_all(audit_dfs)
        .groupBy("dataset", "file_path")
        .agg(
            F.count_if("is_piece").alias("pieces"),
            F.count_if(F.col("is_piece") & F.col("silver_rows").isNull()).alias(
                "rejected"
            ),
            F.coalesce(F.sum("silver_rows"), F.lit(0)).alias("silver_rows"),
        )
    )


def _select_audit_columns(
    dataset: str, df: DataFrame, silver_rows: Column, is_data_record: Column
) -> DataFrame:
    return df.select(
        F.lit(dataset).alias("dataset"),
        "file_path",
        is_data_record.alias("is_piece"),
        silver_rows.alias("silver_rows"),
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Return counts and first and last landing times per top-level JSON key and value type."""
    parsed = with_parsed_json(lines, "line", F.col("line_text"), "map<string, variant>")
    # explode_outer keeps Spark from inferring a filter that would parse every line again.
    entries = parsed.select(
        "file_path", "landed_at", F.explode_outer("line").alias("key", "value")
    )
    return (
        entries.filter(F.col("key").isNotNull())
        .groupBy(
            F.col("key").alias("key_name"),
            json_kind(F.col("value")).alias("value_kind"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_path").alias("file_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .withColumn("expected", F.col("key_name").isin(*conversion.JSON_KEYS))
    )
