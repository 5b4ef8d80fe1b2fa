"""Small synthetic corpora and shared test helpers."""

import hashlib
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_arrow_table, frame
from tiermap.llm.tables import CORPUS_SCHEMAS

DOC_SCHEMA = {"doc_id": "bigint", "text": "string"}

_SYLLABLES = [
    "ka",
    "lo",
    "min",
    "tur",
    "es",
    "pra",
    "ven",
    "dol",
    "si",
    "wha",
    "ock",
    "ug",
]
_FUNCTION_WORDS = ["the", "of", "and", "to", "in", "is", "a", "for"]


def generate_text(seed: object, n_words: int) -> str:
    """Generate one line of sentence-like text. Texts from different seeds share no long passages."""
    rng = random.Random(str(seed))

    def generate_word(position: int) -> str:
        stem = (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        return stem + "." * (position % 12 == 11)

    return " ".join(map(generate_word, range(n_words)))


# Covers null, empty, blank and very long texts, null IDs, one ID with two texts, and a duplicate row.
EDGE_CASE_DOCS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "\n".join(generate_text(("long", line), 40) for line in range(1500))),
    (-5, "x" * 30_000),
    (-6, "Ünï\u0308cödé ΟΔΟΣ İstanbul\xa0中文 \U0001f600\x00 it's 42"),
    (None, generate_text("no id", 60)),
    (None, None),
    (-7, generate_text("one", 60)),
    (-7, generate_text("other", 60)),
    (-8, generate_text("twice", 60)),
    (-8, generate_text("twice", 60)),
]

# Temporary column names used internally by the operators.
_TEMP_COLUMN_NAMES = [
    "_record",
    "_Route",
    "_wanted",
    "_bitmap",
    "_verdict",
    "_rank",
    "key",
    "row",
    "line",
    "count",
    "a.b",
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from `(doc_id, text)` rows."""
    return frame(spark, DOC_SCHEMA, rows).repartition(3)


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with the temporary columns and `output_columns`, each set to its own name."""
    return df.withColumns(
        {name: F.lit(name) for name in (*_TEMP_COLUMN_NAMES, *output_columns)}
    )


def assert_conflicting_columns_preserved(row: dict) -> None:
    """Assert that the `_TEMP_COLUMN_NAMES` columns added by `add_conflicting_columns` are unchanged in `row`."""
    assert [row[name] for name in _TEMP_COLUMN_NAMES] == _TEMP_COLUMN_NAMES


def records(df: DataFrame) -> list[dict]:
    """Collect rows as plain dicts, asserting that column names are unique (case-insensitive)."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    return [row.asDict(recursive=True) for row in df.collect()]


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table as tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(content: str | bytes) -> str:
    """Return the SHA-256 hex digest of `content`, encoding strings as UTF-8."""
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
