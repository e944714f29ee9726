"""Tests for WARC round trips and for reading archives written by other tools."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import datasource
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.llm import warc, warc_records, warc_source
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_words


def record(record_type, uri, block):
    lines = ["WARC/1.0", f"warc-type: {record_type}", "Note: folded", " over"]
    lines += [f"Content-Length: {len(block)}"] + [f"WARC-Target-URI: {uri}"] * bool(uri)
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


LONG_BLOCK = " ".join(generate_words(1, 30_000)).encode()
CONTENTS = [
    ("warcinfo", None, b""),
    ("request", "http://a.org/", LONG_BLOCK),
    ("resource", "http://a.org/", record("response", "http://nested/", b"\x1f\x8b")),
    ("resource", "https://b.org/", LONG_BLOCK),
]
RECORDS = [record(*fields) for fields in CONTENTS]
COMPRESSORS = {
    "plain.warc": bytes,
    "foreign.warc.gz": gzip.compress,
    "own.warc.gz": lambda data: warc_records.encode_gzip_member(data, 1),
}


def read_directly(path, *predicates, schema=warc_source.SCHEMA):
    reader = warc_source.WarcReader({"path": str(path)}, StructType.fromDDL(schema))
    assert not list(reader.pushFilters(list(predicates)))
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [row for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, min_bytes):
    htmls = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        *["<p>hot</p>"] * 50,
    ]
    payloads = [(html or "").encode() for html in htmls]
    pages_df = make_df(
        spark, [(i, f"http://a/\r\n{i}", html) for i, html in enumerate(htmls)], "pages"
    )
    warc.archive_pages(
        pages_df.withColumn("sha1", F.lit(0)).repartition(3), str(tmp_path), min_bytes
    )

    last_id_by_payload = {payload: i for i, payload in enumerate(payloads)}
    expected = []
    expected_payloads = []
    for i, payload in enumerate(payloads):
        is_revisit = len(payload) >= min_bytes and last_id_by_payload[payload] != i
        type_and_reference = (
            ("revisit", last_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (i, len(payload), digest, *type_and_reference, f"http://a/%0D%0A{i}")
        )
        expected_payloads.append(b"" if is_revisit else payload)
    assert_same_rows(warc.read_page_captures(spark, str(tmp_path)), expected)
    records = read_directly(tmp_path)
    assert sorted(row["payload"] for row in records) == sorted(expected_payloads)
    digests = {
        r["record_id"]: r["payload_digest"] for r in records if not r["refers_to"]
    }
    assert all(
        digests[r["refers_to"]] == r["payload_digest"]
        for r in records
        if r["refers_to"]
    )
    assert all(
        gzip.decompress(file.read_bytes())[:5] == b"WARC/"
        for file in tmp_path.iterdir()
    )


@pytest.mark.parametrize("name", COMPRESSORS)
def test_reads_and_filters_records_in_every_compression_format(spark, tmp_path, name):
    (tmp_path / name).write_bytes(b"".join(map(COMPRESSORS[name], RECORDS)))
    rows = read_directly(tmp_path)
    assert [(r["record_type"], r["target_uri"], r["payload"]) for r in rows] == CONTENTS
    assert rows[0]["headers"] == [("note", "folded over")]
    assert (
        read_directly(tmp_path, datasource.EqualTo(("record_type",), "resource"))
        == rows[2:]
    )


@pytest.mark.parametrize("schema", [warc_source.SCHEMA, warc_source.HEADER_SCHEMA])
@pytest.mark.parametrize("name", COMPRESSORS)
def test_truncated_file_raises_error_with_file_name(spark, tmp_path, name, schema):
    (tmp_path / name).write_bytes(b"".join(map(COMPRESSORS[name], RECORDS))[:-30])
    with pytest.raises(warc_records.MalformedArchive, match=name):
        read_directly(tmp_path, schema=schema)


def test_predicate_pushdown_skips_decoding_filtered_payloads(spark, tmp_path):
    members = [
        bytearray(warc_records.encode_gzip_member(raw_record, 1))
        for raw_record in RECORDS
    ]
    # Deliberately corrupt the request payload so that decoding it would fail.
    members[1][5000:5100] = bytes(100)
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    filtered_df = warc.read_warc(spark, str(tmp_path), "record_type <> 'request'")
    assert len(filtered_df.collect()) == 3
    with pytest.raises(warc_records.MalformedArchive):
        read_directly(tmp_path)


def test_predicates_follow_sql_semantics_and_do_not_leak_across_queries(
    spark, tmp_path
):
    (tmp_path / "a.warc").write_bytes(b"".join(RECORDS))
    records_df = warc.read_warc(spark, str(tmp_path), payloads=False)
    counts = {
        "target_uri NOT LIKE 'https:%'": 2,
        "record_type IN ('warcinfo', 'request') AND content_length > 0": 1,
        "target_uri IS NULL OR content_length > 1000": 3,
        "true": 4,
    }
    assert {
        predicate: records_df.filter(predicate).count() for predicate in counts
    } == counts
    for predicate in list(counts)[:2]:
        assert (
            warc.read_warc(spark, str(tmp_path), predicate).count() == counts[predicate]
        )


def test_partitioning_packs_small_files_and_skips_hidden_and_non_warc_files(
    spark, tmp_path
):
    for name, size in {
        "a.warc": 90,
        "b.warc": 40,
        "c.warc": 40,
        ".d.warc": 5,
        "e.txt": 5,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    options = {"path": str(tmp_path), "partitionBytes": "100"}
    partitions = warc_source.WarcReader(
        options, StructType.fromDDL(warc_source.SCHEMA)
    ).partitions()
    assert [[path[-6] for path in partition.paths] for partition in partitions] == [
        ["a"],
        ["b", "c"],
    ]
