"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "doc",
    "spans",
    "size",
    "copies",
    "score",
    "group",
    "each",
    "bytes",
    "draw",
    "_salt",
    "a.b",
)
WORDS = [
    prefix + suffix
    for prefix in ("ka", "lo", "mé", "ni", "Su", "ta", "ve")
    for suffix in ("", "n", "ra", "ß", "ki")
]

Rows = list[tuple[int | None, str | None]]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def make_edge_case_rows(long_text_words: int = 30_000) -> Rows:
    """Return edge-case documents.

    Covers null, empty, blank and very long texts; null, duplicate and negative IDs; a duplicate row; and mixed
    Unicode scripts.
    """
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (None, generate_text(1, 70)),
        (None, generate_text(2, 70)),
        (5, generate_text(3, 70)),
        (5, generate_text(4, 70)),
        (6, generate_text(5, 70)),
        (6, generate_text(5, 70)),
        (-7, "ÉCOLE École école 漢字かな 😀\x00 İi\x1c²"),
        (2**62, generate_text(6, long_text_words)),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from `rows`, with extra columns that collide with the operators' internal column names."""
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(2)
        .select("*", *(F.lit("x").alias(name) for name in CONFLICTING_COLUMNS))
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("EvalPython|InPandas|InArrow", get_physical_plan(df)))
