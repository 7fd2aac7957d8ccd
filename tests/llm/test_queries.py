import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import collect_by_id, create_documents_df, read_stored_texts
from tests.llm.test_simhash import fingerprint_plainly
from tests.support import collect_sorted_rows, run_duckdb
from waybill.llm import queries, queries_sql
from waybill.llm.bpe import resolve_tokenizer_path

TABLES = ("documents", "benchmark", "conversations", "pages")


@pytest.fixture(scope="module")
def empty_corpus(small_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for filename in (f"{table}.parquet" for table in TABLES):
        pq.write_table(
            pq.read_schema(f"{small_tables}/{filename}").empty_table(),
            data_dir / filename,
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.repetition_quality, queries_sql.DOCUMENT_REPETITION),
        (queries.license_scan, queries_sql.LICENSE_PHRASE_POSITIONS),
        (queries.warc_round_trip, queries_sql.ARCHIVED_PAGES),
    ],
    ids=["repetition", "licences", "archive"],
)
def test_leading_columns_match_reference_sql(spark, small_tables, query, sql):
    columns, expected = run_duckdb(small_tables, sql)
    result_df = query(spark, small_tables)
    assert result_df.columns[: len(columns)] == columns
    assert collect_sorted_rows(result_df, *columns) == sorted(expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.benchmark_tiling,
        queries.cross_entropy_scores,
        queries.jump_shards,
        queries.packed_sequences,
        queries.license_scan,
        queries.warc_round_trip,
        queries.repetition_quality,
        queries.bpe_round_trip,
        queries.personal_data_spans,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_fingerprints_are_sixteen_hex_digits(spark, small_tables):
    texts = read_stored_texts(small_tables)
    expected = {
        doc_id: f"{fingerprint_plainly(text):016x}" for doc_id, text in texts.items()
    }
    result_df = queries.simhash_groups(spark, small_tables)
    assert dict(collect_sorted_rows(result_df, "doc_id", "fingerprint")) == expected


def test_adding_shard_only_moves_documents_to_new_shard(spark, small_tables):
    rows_by_id = collect_by_id(queries.jump_shards(spark, small_tables))
    for doc_id, text in read_stored_texts(small_tables).items():
        row = rows_by_id[doc_id]
        text_bytes = text.encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
        assert 0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)


def test_sharding_treats_null_text_as_empty(spark, tmp_path):
    create_documents_df(spark, [None]).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.jump_shards(spark, str(tmp_path))
    assert collect_sorted_rows(result_df, "size", "text_crc32", "law", "slot") == [
        (16, 0, "key", 0)
    ]


def test_token_digests_match_reference_tokenizer(spark, small_tables):
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.WORD_VOCABULARY))
    )
    rows_by_id = collect_by_id(queries.bpe_round_trip(spark, small_tables))
    for doc_id, text in read_stored_texts(small_tables).items():
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = (
            np.array(ids, "<u4"),
            reference_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        assert rows_by_id[doc_id][1:] == (
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in hash_inputs),
        )


def test_flags_only_documents_containing_benchmark_items(spark, small_tables):
    def normalise(text):
        return "".join(filter(str.isalnum, text.lower()))

    items = list(map(normalise, read_stored_texts(small_tables, "benchmark").values()))
    texts = {
        doc_id: normalise(text)
        for doc_id, text in read_stored_texts(small_tables).items()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    result_df = queries.benchmark_tiling(spark, small_tables)
    assert dict(
        collect_sorted_rows(result_df, "doc_id", "contaminated")
    ) == expected and any(expected.values())


def test_pii_spans_are_sorted_by_start_and_only_base_spans_are_counted(spark, tmp_path):
    # Synthetic email addresses.
    rows = [(1, "é 1.2.3.4@example.org, jo [at] example.org"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    base_spans = "email:2:21,ip:2:9"
    assert collect_sorted_rows(queries.personal_data_spans(spark, str(tmp_path))) == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},email:23:42",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
