"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi nu pe ra si to vu za bé ñi kö".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two Words",
    "a\x00b \x1c c\x85d\xa0e\u2003f\x0bg\x0ch",
    "İstanbul ΟΔΟΣ Straße e\u0301 日本語 😀😀",
    "same line\nsame line\r\nsame line\n\n \n \n",
    "x" * 3_000,
]


def generate_text(seed, num_words):
    """Generate seeded random text in which word n-grams are unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(num_words))


def create_documents_df(spark, texts, ids=None, id_column="doc_id"):
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df, *column_names):
    """Add columns whose names collide with an operator's columns, plus one that needs quoting."""
    return df.withColumns(
        {name: F.lit("clash") for name in (*column_names, "row", "a.b`c")}
    )


def collect_by_id(df, id_column="doc_id"):
    rows = df.collect()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_stored_texts(data_dir, table_name="documents"):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist()))
