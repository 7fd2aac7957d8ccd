import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df
from tests.support import get_executed_plan
from waybill.llm.batches import iter_slices
from waybill.llm.repetition import with_quality_metrics
from waybill.llm.words import NOT_SPACE, split

TEXTS = st.lists(st.text("ab é\n\x0b\x1c日", max_size=12), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_batch_split_matches_per_text_split(texts):
    words = split(pa.array(["cut off", *texts], pa.string())[1:], NOT_SPACE)
    values = words.values.to_pylist()
    actual = [values[start:end] for start, end in zip(words.bounds, words.bounds[1:])]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 30))
def test_slices_cover_all_rows_and_exceed_target_size_by_at_most_one_row(
    texts, target_bytes
):
    batches = [
        texts[row_slice]
        for row_slice in iter_slices(pa.array(texts, pa.string()), target_bytes)
    ]
    assert sum(batches, []) == texts
    assert all(
        batch and len("".join(batch[:-1]).encode()) <= target_bytes for batch in batches
    )


def test_filter_on_computed_column_does_not_reevaluate_udf(spark, small_tables):
    docs_df = spark.read.parquet(f"{small_tables}/documents.parquet")
    plan = get_executed_plan(
        with_quality_metrics(docs_df).filter("kept").select("doc_id", "n_words")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "struct<doc_id:bigint,text:string>" in plan


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Synthetic text with deliberately invalid UTF-8.
    malformed_df = create_documents_df(spark, [""]).withColumn(
        "text", F.unhex(F.lit("61ff20c3")).cast("string")
    )
    assert with_quality_metrics(malformed_df).select(
        "n_words", "word_chars"
    ).first() == (2, 3)
