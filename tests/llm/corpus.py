"""Helpers for building small test corpora. All texts are synthetic, some deliberately malformed."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparison import assert_same_rows

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "One two THREE four",
    "one two three four",
    "É é İ ß \U0001f600 a\u00a0b \u2003 c\x1cd \x85",
    "nul\0byte nul\0byte\0 nul",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "x" * 70_000,
    "# * $ % & | < > a b c a b c a b",
]


def generate_words(seed: object, length: int) -> list[str]:
    """Generate deterministic random words, so that different seeds share no passages."""
    rng = random.Random(str(seed))
    letters = "aeioubdklmnprst"
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(length)]


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Tokenize text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def make_arrow_table(rows: Iterable[tuple], ddl: str) -> pa.Table:
    """Build an Arrow table from rows, filling missing trailing values with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a DDL string or the name of a corpus table."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables to a directory and return its path. Omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), ddl), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a corpus table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def assert_matches_corpus_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result matches a DuckDB query on the columns that the query returns."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'")
        expected = conn.sql(sql)
        assert_same_rows(result.select(*expected.columns), expected.fetchall())
