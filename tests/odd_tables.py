"""Input tables of edge-case values. All text, including corrupted text, is synthetic."""

import json
from collections.abc import Callable
from datetime import date, datetime
from random import Random

from chartlake import schemas
from tests.tables import (
    make_bronze_csv_rows,
    make_csv_record,
    make_bronze_document,
    make_bronze_json_rows,
)

_MAX_VIEWS = schemas.MAX_PLAUSIBLE_VIEWS
_TIMES = [
    datetime(2024, 1, 31, 23, 59),
    datetime(2024, 2, 20),
    datetime(2024, 3, 10, 2, 30),
]
_DAYS = [date(2024, *day) for day in [(1, 30), (1, 31), (2, 1), (2, 29), (3, 1)]]
_VIDEOS = ["aaaaaaaaaaa", "AAAAAAAAAAA", "b-b_b-b_b-b", "ccccccccccc"]
# These two sort in opposite orders by code point and by UTF-16 code unit.
_HIGH_CODE_POINT_CHARS = ["\uff5e", "\U0001f600"]
_FOLDERS = [
    "raw/region=us",
    "raw/region=DE/region=fr",
    "raw/region=",
    "raw",
    "subregion=in",
]

_SILVER_VALUES = {
    "video_id": [None, "", " aaaaaaaaaaa", "#NAME?", "aaaaaaaaaaa\n", *_VIDEOS],
    "title": [
        None,
        "",
        "  ",
        " padded ",
        "caf\u00e9",
        "cafe\u0301",
        "a\nb",
        *_HIGH_CODE_POINT_CHARS,
    ],
    "channel_title": [None, "", " ", "Ann", "ANN", "Ann ", *_HIGH_CODE_POINT_CHARS],
    "category_id": [None, -1, 0, 1, 10, 999],
    "view_count": [None, -7, 0, 1, 500, 500, _MAX_VIEWS, _MAX_VIEWS + 1],
    "like_count": [None, -1, 0, 30],
    "comment_count": [None, -1, 0, 4],
    "published_at": [None, datetime(1970, 1, 1), *_TIMES],
    "duration": [
        None,
        "",
        " PT5S",
        "4:13",
        "P0D",
        "PT",
        "pt1s",
        "PT1S\n",
        "PT4M13S",
        "P1DT2H5M",
    ],
    "region": [None, "", " ", "US", "us", "US ", "IN", "01", "a/b=c%", "null"],
    "source_format": [None, "csv", "CSV", " csv", "json", "api", "manual"],
    "trending_date": [None, *_DAYS],
    "loaded_at": _TIMES,
}
_HOT_KEY = {
    "video_id": _VIDEOS[0],
    "region": "US",
    "channel_title": "Ann",
    "source_format": "csv",
}

_NUMBER_TEXTS = ["", " 12 ", "+3", "007", "n/a", "12.5K", "1e3", "2147483648", "9" * 19]
_TIME_TEXTS = [
    "",
    "soon",
    "2024-03-10T02:30:00.000Z",
    "2024-02-30T00:00:00Z",
    "2024-01-01",
]
_CSV_FIELDS = {
    "video_id": ["", '""', " ccccccccccc ", *_VIDEOS],
    "trending_date": ["", "24.31.01", "24.29.02", "24.01.03", "23.29.02", "24.1.3"],
    "title": [
        "",
        '"a, b"',
        '"say ""hi"""',
        '"two\r\nlines"',
        "back\\",
        '" "',
        'stray"quote',
    ],
    "category_id": _NUMBER_TEXTS,
    "publish_time": [*_TIME_TEXTS, "2024-01-01T00:30:00+05:30"],
    "views": [*_NUMBER_TEXTS, '"1,234"', "1,234"],
    "description": ["", '"many\n\nlines"', "Words", '"cut off'],
}
_JSON_EDGE_CASES = [None, True, 12, 1.5, [], {"a": 1}, "", " ", "true", "[1]"]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic edge-case rows for every input table."""
    rng = Random(7)
    silver_tables = (*schemas.SILVER_TABLES.values(), schemas.DATED_TABLE)
    return {name: _random_observations(rng) for name in silver_tables} | {
        "bronze_csv_records": _random_csv_files(rng),
        "bronze_json_lines": _random_json_files(rng),
        "bronze_api_pages": _random_documents(rng, lambda: _random_api_item(rng)),
        "bronze_category_files": _random_documents(
            rng, lambda: _random_category_item(rng)
        ),
        "category_reference": _random_lookup_rows(rng),
    }


def _random_row(rng: Random, choices: dict[str, list]) -> dict:
    return {name: rng.choice(values) for name, values in choices.items()}


def _random_json_object(rng: Random, choices: dict[str, list]) -> dict:
    """Sample an object from `choices`, occasionally using an edge-case value or omitting a key."""
    return {
        key: rng.choice(values if rng.random() < 0.8 else _JSON_EDGE_CASES)
        for key, values in choices.items()
        if rng.random() < 0.9
    }


def _random_observations(rng: Random) -> list[dict]:
    rows = [
        _random_row(rng, _SILVER_VALUES) | (_HOT_KEY if n % 3 == 0 else {})
        for n in range(240)
    ]
    return rows + rng.sample(rows, 30)


def _random_csv_files(rng: Random) -> list[dict]:
    rows = make_bronze_csv_rows("raw/region=us/header_only.csv")
    for folder in _FOLDERS:
        for file_index, landed_at in enumerate(_TIMES):
            records = [
                make_csv_record(**_random_row(rng, _CSV_FIELDS)) for _ in range(20)
            ]
            path = f"{folder}/{file_index}.csv"
            rows += make_bronze_csv_rows(
                path, *records, records[0], "", "too,few", landed_at=landed_at
            )
    return rows


def _random_json_files(rng: Random) -> list[dict]:
    choices = {
        "video_id": _VIDEOS,
        "Video_ID": _VIDEOS,
        "title": _SILVER_VALUES["title"],
        "category_id": [10, "10", 2**31],
        "view_count": [0, 2**40, *_NUMBER_TEXTS],
        "published_at": [*_TIME_TEXTS, "2024-12-31T23:30:00-01:00"],
        "region": ["us", " De "],
        "trending_date": [
            "2024-02-29",
            "2023-02-29",
            "2024-3-1",
            "2024-03-01T00:00:00",
        ],
        "export": [{"video_id": "nested"}],
    }
    malformed_lines = [
        "",
        "null",
        "[{}]",
        "plain text",
        '{"title": "cut',
        "{} {}",
        "{'title': 1}",
    ]
    rows = []
    for file_index, landed_at in enumerate(_TIMES):
        lines = [
            json.dumps(_random_json_object(rng, choices), ensure_ascii=n % 2)
            for n in range(40)
        ]
        rows += make_bronze_json_rows(
            f"exports/{file_index}.jsonl",
            *lines,
            " {} ",
            *malformed_lines,
            landed_at=landed_at,
        )
    return rows


def _random_api_item(rng: Random) -> object:
    snippet = {
        "title": _SILVER_VALUES["title"],
        "categoryId": ["10"],
        "publishedAt": _TIME_TEXTS,
    }
    choices = {
        "id": [*_VIDEOS, " aaaaaaaaaaa"],
        "snippet": [_random_json_object(rng, snippet)],
        "statistics": [
            _random_json_object(rng, {"viewCount": _NUMBER_TEXTS, "likeCount": [3]})
        ],
        "contentDetails": [{"duration": "PT1M"}],
    }
    return (
        _random_json_object(rng, choices)
        if rng.random() < 0.9
        else rng.choice(_JSON_EDGE_CASES)
    )


def _random_category_item(rng: Random) -> object:
    snippet = {"title": ["Music", " Films ", ""], "assignable": [True, False]}
    choices = {
        "id": ["1", " 10", 10, "x", str(2**31)],
        "snippet": [_random_json_object(rng, snippet)],
    }
    return (
        _random_json_object(rng, choices)
        if rng.random() < 0.9
        else rng.choice(_JSON_EDGE_CASES)
    )


def _random_documents(rng: Random, item_factory: Callable[[], object]) -> list[dict]:
    invalid_bodies = [
        "",
        '{"error": {"code": 403}}',
        '{"items": {}}',
        '{"items": [{"id": "cut',
        "[]",
    ]
    bodies = [
        {"items": [item_factory() for _ in range(size % 9)]} for size in range(25)
    ] + invalid_bodies
    return [
        make_bronze_document(
            f"{rng.choice(_FOLDERS)}/{n}.json", body, *rng.choices(_TIMES, k=2)
        )
        for n, body in enumerate(bodies)
    ]


def _random_lookup_rows(rng: Random) -> list[dict]:
    choices = {
        "category_id": [0, 1, 10, 44],
        "region": [None, "US", "us", "DE"],
        "category_name": [None, "Music", "music", "Films"],
        "assignable": [None, True, False],
    }
    return [_random_row(rng, choices) for _ in range(24)]
