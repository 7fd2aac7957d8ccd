from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows
from waybill.errors import DefinitionError
from waybill.llm.bpe import BpeTokenizer, resolve_tokenizer_path
from waybill.llm.packing import (
    PackingConfig,
    RankEncoder,
    best_fit_decreasing,
    pack_documents,
    unpack_segments,
    write_sequences,
)

EOS_TOKEN_ID = 50_256


@pytest.fixture(scope="module")
def encoder():
    return RankEncoder(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(1, 33), st.data())
def test_best_fit_assigns_each_item_to_fullest_bin_that_fits(capacity, data):
    sizes = data.draw(st.lists(st.integers(1, capacity), max_size=40))
    bin_ids = best_fit_decreasing(np.array(sizes, np.int64), capacity)
    free_space = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        if candidates := [
            remaining for remaining in free_space if remaining >= sizes[item]
        ]:
            assert free_space[bin_ids[item]] == min(candidates)
        else:
            assert bin_ids[item] == len(free_space)
            free_space.append(capacity)
        free_space[bin_ids[item]] -= sizes[item]


@pytest.mark.parametrize(
    "packing", [PackingConfig(64, pool_tokens=3_000), PackingConfig(70_000)]
)
def test_documents_round_trip_through_stored_sequences(
    spark, encoder, tmp_path, packing
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        " a" * 63,
        " a" * 64,
        generate_text(1, 30_000),
    ]
    texts += [generate_text(seed, seed % 40) for seed in range(150)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "input_ids", "n_tokens"
    )
    sequences_df = write_sequences(
        pack_documents(docs_df, encoder, packing), str(tmp_path / "sequences")
    )

    tokens_by_doc = defaultdict(list)
    for doc_id, offset, ids in collect_sorted_rows(
        unpack_segments(sequences_df, encoder)
    ):
        assert offset == len(tokens_by_doc[doc_id]) and offset % packing.length == 0
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u2").tolist()
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path("byte_bpe_50k.json"))
    )
    for doc_id, text in enumerate(texts):
        assert (
            tokens_by_doc[doc_id].index(EOS_TOKEN_ID) == len(tokens_by_doc[doc_id]) - 1
        )
        assert reference_tokenizer.decode(tokens_by_doc[doc_id]) == (text or "")

    sequences = sequences_df.collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        ids = np.frombuffer(row.input_ids, "<u2")
        positions = np.frombuffer(
            row.position_ids, "<u2" if packing.length <= 2**16 else "<u4"
        )
        expected_positions = [
            pos for start, end in pairwise(row.cu_seqlens) for pos in range(end - start)
        ]
        assert positions.tolist() == expected_positions + [0] * (
            packing.length - row.n_tokens
        )
        assert len(ids) == packing.length and set(ids[row.n_tokens :]) <= {EOS_TOKEN_ID}


def test_encodes_long_whitespace_run_losslessly(encoder):
    text = "a" + "\n" * 1_200_000 + " b"
    (ids,) = encoder.encode(pa.array([text])).to_pylist()
    assert (
        Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json"))).decode(
            ids
        )
        == text
    )


def test_packing_has_low_padding_and_no_shuffle(spark, encoder, small_tables):
    packed_df = pack_documents(
        spark.read.parquet(f"{small_tables}/documents.parquet"), encoder
    )
    assert packed_df.agg({"n_tokens": "avg"}).first()[0] > 0.97 * 2_048
    assert "Exchange" not in get_executed_plan(packed_df)


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, encoder):
    tokenizer = BpeTokenizer(resolve_tokenizer_path("word_bpe_49k.json"))
    packed_df = pack_documents(
        create_documents_df(spark, ["a b", "a b", None], [1, 1, None]), tokenizer
    )
    segments = collect_sorted_rows(unpack_segments(packed_df, tokenizer))
    segment_counts = Counter((doc_id, len(ids)) for doc_id, _, ids in segments)
    assert segment_counts == {(1, 6): 2, (None, 2): 1}
    assert pack_documents(create_documents_df(spark, []), encoder).count() == 0
    with pytest.raises(DefinitionError):
        pack_documents(
            create_documents_df(spark, []), encoder, PackingConfig(end_token="</s>")
        )
