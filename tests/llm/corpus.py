"""Helpers for building small synthetic text corpora."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession

from tests.support import arrow_schema, frame

deterministic = settings(deadline=None, database=None, derandomize=True)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta ri mo ken sul va pe nor dis lu ga the in er".split(),
    "bb": "schö ü ein ver ung zu keit ge ach pf ter in er".split(),
    "cc": "ко ра ни ст ло ве да ми ть пр".split(),
}

SCHEMAS = {
    "documents": arrow_schema(
        "doc_id bigint, text string, lang string, source string, n_chars bigint"
    ),
    "labels": arrow_schema("doc_id bigint, quality int"),
    "benchmark": arrow_schema("item_id bigint, text string"),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "pages": arrow_schema("page_id bigint, url string"),
}


def generate_text(seed: object, num_words: int = 80, lang: str = "aa") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng, words = random.Random(str(seed)), []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        starts_sentence = not words or words[-1].endswith(".")
        punctuation = rng.choices(["", ",", "."], [16, 1, 2])[0]
        words.append((word.capitalize() if starts_sentence else word) + punctuation)
    return " ".join(words)


def documents(spark: SparkSession, texts: Mapping | Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, coalesced to two partitions."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return frame(spark, "doc_id bigint, text string", rows).coalesce(2)


def write_tables(
    folder: Path, extra_columns: Iterable[str] = (), **rows: list[dict]
) -> str:
    """Write every corpus table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(rows.get(name, []), schema)
        for column in extra_columns:
            table = table.append_column(column, pa.repeat("extra", len(table)))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
