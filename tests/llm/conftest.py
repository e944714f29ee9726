"""Fixtures for edge-case and empty corpora, query plan inspection and forcing salted joins."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession

from chartlake.llm import frames
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, write_corpus

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "https://example.org",
    "https://EXAMPLE.org/en/1",
    "https://a.b.example.org/en/15?x=/es/#/es/",
    "https://notexample.org/es/",
    "https://example.org:8080/es/",
    "https://example.org/ES/",
    "https://org/",
    "x://É.com/de/\n",
    "http://a.com?next=http://b.com/de/",
    "http://.com/fr/",
    "://",
]


@pytest.fixture(scope="session")
def odd_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a corpus with nulls in every column, empty and long texts, and duplicate rows."""
    long_text = " ".join(generate_words("long", 3000))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper(),
        " ".join(generate_words("other", 80)),
    ]
    sources = [None, "a", "B", "é"]
    documents = [
        (i, text, [None, "en"][i % 2], sources[i % 4]) for i, text in enumerate(texts)
    ]
    pages = [
        (i, url, html)
        for i, (url, html) in enumerate(zip(EDGE_CASE_URLS, texts, strict=True))
    ]
    passage = " ".join(generate_words("long", 3000)[2985:])
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            *documents,
            documents[-1],
            (None, " ".join(generate_words("no id", 60))),
        ],
        pages=[*pages, pages[5], (None, EDGE_CASE_URLS[4], "one")],
        labels=[(0, 0, 0), (11, 1), (11, 0), (None, 1, 1), (12,), (99, 1, 0)],
        benchmark=[
            (1, passage),
            (10, passage),
            (2, "TWO, three"),
            (3,),
            (4, "?"),
            (None, "nul"),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a corpus of empty tables."""
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture
def plan_of(capsys: pytest.CaptureFixture) -> Callable[[DataFrame], str]:
    """Return a function that captures a physical plan, including each operator's input columns."""

    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffles_of(plan_of: Callable) -> Callable[[DataFrame], list[set[str]]]:
    """Return a function that lists the input column names of each shuffle in a DataFrame's plan."""

    def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
        exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_of(df))
        return [set(re.findall(r"(\w+)#", line)) for line in exchange_inputs]

    return get_shuffle_columns


@pytest.fixture
def salt_all_lookups(
    monkeypatch: pytest.MonkeyPatch, configure: Callable
) -> Callable[[int], None]:
    """Return a function that disables lookup broadcasts and lowers the hot-key threshold."""

    def force_salting(part_rows: int) -> None:
        monkeypatch.setattr(frames, "fits_broadcast", lambda df: False)
        monkeypatch.setattr(frames, "PART_ROWS", part_rows)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)

    return force_salting
