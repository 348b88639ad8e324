"""Helpers for building and checking small test corpora. All generated text is synthetic."""

import io
import random
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.specs import build_specification_sql
from tests.support import assert_rows, make_df, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with columns created by the operators.
CONFLICTING_COLUMNS = (
    "key _key words size count score kept label toxic offset file row start end leaf epoch domain"
    " n_words n_bytes n_tokens tokens node digest group point position template draw _salt _range"
).split()


def generate_text(
    seed: object, num_words: int, syllables: str = "ba de ki lo mu na pe ri so tu va we"
) -> str:
    """Generate synthetic sentences whose word n-grams are unlikely to repeat by chance."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the word at each of ``positions`` with a distinct placeholder."""
    words = text.split()
    for position in positions:
        words[position] = f"other{tag}x{position}"
    return " ".join(words)


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a document DataFrame with extra conflicting columns. Rows may omit lang and source."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    docs_df = make_df(spark, DOCUMENT_SCHEMA, padded_rows).coalesce(3)
    return docs_df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    )


def write_documents(output_dir: Path, texts: Iterable[str | None]) -> str:
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en", "source": "web"}
        for doc_id, text in enumerate(texts)
    ]
    pq.write_table(pa.Table.from_pylist(rows), output_dir / "documents.parquet")
    return str(output_dir)


def table(source: str, name: str) -> list[dict]:
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def count_shuffles(df: DataFrame) -> int:
    """Count the shuffle exchanges remaining in the physical plan of ``df``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return len(re.findall(r"\bExchange ", plan.getvalue()))


def assert_matches_sql(actual: DataFrame | pa.Table, source: str, name: str) -> None:
    """Assert that ``actual`` matches the named SQL specification on the columns the SQL returns."""
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{source}/documents.parquet'")
        expected = connection.sql(build_specification_sql(name)).to_arrow_table()
    assert_rows(actual.select(expected.column_names), collect_sorted_rows(expected))
