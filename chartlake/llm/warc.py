"""Write pages to WARC archives with payload deduplication, and read archives back."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import warc_source
from chartlake.llm.batches import encode_utf8
from chartlake.llm.frames import join_lookup
from chartlake.sources.scratch import as_table

# Extension headers that link a record to its page.
PAGE_ID = "Page-ID"
ORIGINAL_PAGE_ID = "Refers-To-Page-ID"
PAYLOAD_LENGTH = "Payload-Length"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Spark's base 32 alphabet and the RFC 4648 alphabet.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(warc_source.WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    payloads: bool = True,
    partition_bytes: int = warc_source.PARTITION_BYTES,
) -> DataFrame:
    """Read the records matching ``where`` from an archive or a directory of archives.

    Header predicates are pushed down. If ``payloads`` is false, payloads are not decoded. Missing
    headers are null. A corrupt or truncated file raises an error that includes its path.
    """
    register_warc(spark)
    reader = spark.read.format("warc").option("partitionBytes", partition_bytes)
    schema = warc_source.SCHEMA if payloads else warc_source.HEADER_SCHEMA
    # Spark reuses filters pushed to a Python source in every later query on the same load. The
    # nondeterministic filter blocks further pushdown, so the result is safe to filter in many ways.
    return (
        reader.schema(schema)
        .load(path)
        .filter(where)
        .filter(F.spark_partition_id() >= 0)
    )


def archive_pages(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = UNKNOWN_DATE
) -> None:
    """Append one record per row of ``page_id``, ``url`` and ``html`` to the directory ``path``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the largest id gets a
    ``response`` record and the others get ``revisit`` records. Only digests are aggregated, and the
    pages are not shuffled as long as the table of duplicate digests is small enough to broadcast.

    Null html becomes an empty payload, and a null URL or id omits its header. A row without an id
    is a revisit of an identical page that has one. Duplicates of a response row are also responses.
    Empty input produces an empty directory. Other columns are not read.
    """
    register_warc(pages.sparkSession)
    page_id = F.col("page_id")
    payload = F.col("payload")
    hashed = pages.select(
        page_id, "url", encode_utf8("html").alias("payload")
    ).withColumn("sha1", F.sha1(payload))
    duplicates = as_table(
        hashed.filter(F.length(payload) >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max(page_id).alias("original"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    original_id = F.col("original")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(page_id)
    extensions = {
        PAGE_ID: page_id,
        PAYLOAD_LENGTH: F.length(payload),
        ORIGINAL_PAGE_ID: F.when(is_revisit, original_id),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
    }
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.length(payload)).cast(
        "binary"
    )
    salt_key = F.struct(page_id, "url")
    records = join_lookup(
        hashed, duplicates, ["sha1"], salt_key, size="count", how="left"
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(page_id).alias("record_id"),
        F.lit(date).alias("date"),
        F.col("url").alias("target_uri"),
        F.when(is_revisit, _record_id(original_id)).alias("refers_to"),
        F.concat(F.lit("sha1:"), sha1_to_base32(F.col("sha1"))).alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(
            F.lit(list(extensions)),
            F.array(*(v.cast("string") for v in extensions.values())),
        ).alias("headers"),
        F.when(is_revisit, http_header)
        .otherwise(F.concat(http_header, payload))
        .alias("block"),
    )
    records.write.format("warc").mode("append").save(path)


def read_page_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read each page's capture metadata from archives written by ``archive_pages``.

    A response's size and digest are computed from the stored payload. A revisit has no payload,
    so they are taken from its headers.
    """
    is_response = F.col("record_type") == "response"

    def header_as_long(header: str) -> Column:
        return F.try_element_at("headers", F.lit(header.lower())).cast("long")

    size = F.when(is_response, F.length("payload")).otherwise(
        header_as_long(PAYLOAD_LENGTH)
    )
    digest = F.when(is_response, sha1_to_base32(F.sha1("payload")))
    return read_warc(
        spark, path, F.col("record_type").isin("response", "revisit")
    ).select(
        header_as_long(PAGE_ID).alias("page_id"),
        size.alias("payload_bytes"),
        digest.otherwise(F.substring_index("payload_digest", ":", -1)).alias(
            "payload_digest"
        ),
        "record_type",
        header_as_long(ORIGINAL_PAGE_ID).alias("refers_to"),
        F.col("target_uri").alias("url"),
    )


def sha1_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to uppercase base 32. Every ten hex digits map to eight characters."""
    chunks = (
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in (1, 11, 21, 31)
    )
    return F.translate(F.concat(*chunks), _DIGITS, _BASE32)


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    digest = F.sha1(F.concat_ws(" ", page_id, "sha1"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )
