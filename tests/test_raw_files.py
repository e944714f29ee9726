"""Tests that raw file ingestion is lossless. All files, including corrupt ones, are synthetic."""

import gzip
import hashlib
import io
from dataclasses import replace
from datetime import datetime
from itertools import groupby, product
from random import Random

import pytest

from chartlake.plans import bronze
from chartlake.sources import file_pieces, stores
from chartlake.sources.inputs import read_bronze
from chartlake.sources.raw_files import DELIVERY_FOLDERS, DeliveryArea
from tests.comparison import assert_same_rows
from tests.tables import LANDED_AT, split_csv_records, list_data_files, write_raw_file

BOM = "\ufeff".encode()
EARLIER = datetime(2024, 1, 1)


def test_sample_tables_round_trip_through_raw_files(spark, lake, sample_dir, tmp_path):
    expected = {}
    for dataset, df in read_bronze(spark, sample_dir, ["csv", "json"]).items():
        bronze_rows, expected[dataset] = sorted(map(tuple, df.collect())), []
        for (path, landed_at), file_rows in groupby(
            bronze_rows, lambda row: (row[0], row[3])
        ):
            content = "".join(f"{text}\n" for _, _, text, _ in file_rows).encode()
            landed_at, body = landed_at.replace(microsecond=0), content.removeprefix(
                BOM
            )
            write_raw_file(tmp_path / "raw", path, content, landed_at)
            records = enumerate(
                split_csv_records(body) if dataset == "csv" else body.splitlines(),
                start=1,
            )
            expected[dataset] += [
                (path, n, record.decode(), landed_at) for n, record in records
            ]
    bronze.ingest_files(lake, str(tmp_path / "raw"))
    for dataset, df in read_bronze(spark, lake.root, expected).items():
        assert_same_rows(df, expected[dataset])


def test_record_splitting_matches_brute_force_on_all_short_inputs():
    for byte_values in (
        sequence for n in range(8) for sequence in product(b'a,"\n\r', repeat=n)
    ):
        content = bytes(byte_values)
        records = file_pieces.read_records(
            io.BytesIO(content), io.BytesIO(content), len(content)
        )
        assert [
            file_pieces.split_line_end(record)[0] for record in records
        ] == split_csv_records(content)


def test_unterminated_quote_affects_only_its_own_line():
    content = b'cut,"off\n' + b"sound,record\n" * 200_000
    records = file_pieces.read_records(
        io.BytesIO(content), io.BytesIO(content), len(content)
    )
    assert list(records) == content.splitlines(keepends=True)


@pytest.mark.parametrize("block_bytes", [50, 1_000_000])
def test_record_splitting_is_independent_of_block_boundaries(
    spark, tmp_path, block_bytes
):
    # Include multiline fields whose lines look like other fields when parsed in isolation.
    fields = [
        "",
        "a",
        '""',
        '"\n"',
        '"\n\n,\n"',
        '"a\n""b"",\n""\n"',
        '",\n"',
        '5" disk',
        '7"',
    ]
    fields.append('"' + "lines longer than a block\n" * 5 + '"')
    rng = Random(3)
    records = [",".join(rng.choices(fields, k=rng.randint(1, 3))) for _ in range(40)]
    content = "\n".join([*records, 'cut,"off\nhere']).encode()
    lines = [b"%d" % number for number in range(1, 100)]
    write_raw_file(tmp_path, "trending_csv/a.csv", BOM + content)
    write_raw_file(tmp_path, "trending_csv/b.csv", "unaffected\n")
    write_raw_file(tmp_path, "trending_json/a.jsonl", b"\n".join(lines))
    area = replace(DeliveryArea.at(spark, str(tmp_path)), block_bytes=block_bytes)
    assert_same_rows(
        area.pieces(area.inspect(area.files())).select("piece_no", "raw_bytes"),
        [
            *enumerate(split_csv_records(content), start=1),
            (1, b"unaffected"),
            *enumerate(lines, start=1),
        ],
    )


def test_every_file_is_in_manifest_and_restorable_byte_for_byte(lake, tmp_path):
    files = {
        "trending_csv/region=Fr/_a b+%20": (
            "csv",
            4,
            BOM + b'id\r\ncaf\xe9\n"a\r\nb"\r\nend\r',
        ),
        "trending_csv/empty.csv": ("csv", 0, b""),
        "trending_json/.mark only": ("json", 0, BOM),
        "trending_json/a.jsonl": ("json", 3, b"{}\r\n\n{}"),
        "polls/empty.json": ("api", 1, b""),
        "reference_data/a.json": ("category", 1, BOM + b"{\r\n}\n"),
        "video_api/renamed.json": ("unknown", None, BOM + bytes(range(256)) * 9000),
        "trending_csv_notes": ("unknown", None, b""),
    }
    for path, (_, _, content) in files.items():
        write_raw_file(tmp_path / "a root+1", path, content)
    folders = DELIVERY_FOLDERS | {"api": ["polls"]}
    assert_same_rows(
        bronze.ingest_files(lake, str(tmp_path / "a root+1"), folders).drop("region"),
        [
            (
                path,
                dataset,
                len(content),
                hashlib.sha256(content).hexdigest(),
                record_count,
            )
            for path, (dataset, record_count, content) in files.items()
        ],
    )
    entries = stores.landing_manifest(lake).read().collect()
    restored = {entry.file_path: BOM * entry.has_bom for entry in entries}
    for record in stores.read_committed_bronze(lake).orderBy("piece_no").collect():
        restored[record.file_path] += record.raw_bytes + record.line_end.encode()
    assert restored == {path: content for path, (_, _, content) in files.items()}


def test_gzip_file_is_stored_and_decompressed_only_once(lake, tmp_path):
    raw_dir = tmp_path / "raw"
    compressed = gzip.compress(b'id\r\n"a\r\nb"\r\n')
    write_raw_file(raw_dir, "trending_csv/a.csv.gz", compressed, EARLIER)
    bronze.ingest_files(lake, str(raw_dir))
    files_before = list_data_files(lake.path("bronze"))
    # Deliberately corrupted: reading this file would fail.
    write_raw_file(raw_dir, "trending_csv/a.csv.gz", compressed[:5])
    write_raw_file(raw_dir, "trending_csv/b.csv", "id\nb\n")
    bronze.ingest_files(lake, str(raw_dir))
    assert files_before.items() < list_data_files(lake.path("bronze")).items()
    assert_same_rows(
        bronze.inventory(lake),
        [
            ("csv", None, 2, 4, 11, LANDED_AT),
            ("packed", None, 1, 1, len(compressed), EARLIER),
        ],
    )


def test_ingestion_rejects_missing_root_and_accepts_empty_root(lake, tmp_path):
    with pytest.raises(FileNotFoundError):
        bronze.ingest_files(lake, str(tmp_path / "raw"))
    (tmp_path / "raw").mkdir()
    assert bronze.ingest_files(lake, str(tmp_path / "raw")).isEmpty()
