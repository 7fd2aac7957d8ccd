import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from waybill.errors import DefinitionError
from waybill.llm.bpe import resolve_tokenizer_path
from waybill.llm.queries import WORD_VOCABULARY

BENCHMARK_ITEM = generate_text(1, 30)


def store(spark, data_dir, texts, ids):
    docs_df = create_documents_df(spark, texts, ids).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )
    docs_df = with_conflicting_columns(docs_df, "kept", "fingerprint", "key", "masked")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_documents_df(spark, [BENCHMARK_ITEM], id_column="item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return docs_df


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    long_text = generate_text(2, 20_000)
    rows = [
        (1, generate_text(3, 50)),
        (1, generate_text(3, 50)),
        (2, None),
        (3, ""),
        (4, "again and " * 40),
        (6, long_text),
        (7, f"{long_text} postscript"),
        (8, f"{generate_text(4, 40)} {BENCHMARK_ITEM}"),
        # Synthetic email address.
        (9, f"{generate_text(5, 40)} jo [at] example.org"),
        (None, generate_text(6, 40)),
    ]
    ids, texts = zip(*rows)
    store(spark, tmp_path, texts, ids)
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/tokens"])
    rows_by_id = collect_by_id(spark.read.parquet(f"{tmp_path}/tokens"))
    with pytest.raises(DefinitionError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/tokens")

    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(WORD_VOCABULARY))
    )
    expected_texts = {
        1: generate_text(3, 50),
        6: long_text,
        9: f"{generate_text(5, 40)} [EMAIL]",
        None: generate_text(6, 40),
    }
    assert {
        doc_id: (row.token_ids, row.n_chars, row.kept)
        for doc_id, row in rows_by_id.items()
    } == {
        doc_id: (reference_tokenizer.encode(text).ids, len(text), "clash")
        for doc_id, text in expected_texts.items()
    }


def test_stages_before_tokenization_preserve_schema_on_empty_input(spark, tmp_path):
    docs_df = store(spark, tmp_path, [], [])
    results = [
        stage(spark, docs_df, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    ]
    assert [result_df.dtypes for result_df in results[:-1]] == [docs_df.dtypes] * 4
    assert not any(result_df.collect() for result_df in results)
