import json
import random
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
from tests.support import collect_sorted_rows
from waybill.errors import DefinitionError
from waybill.llm import bpe
from waybill.llm.bpe import (
    BpeTokenizer,
    resolve_tokenizer_path,
    with_decoded_text,
    with_token_ids,
)
from waybill.llm.bpe_trie import MergeTable

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    "\u2003",
    "'s",
    "'LL",
    "the",
    "ing",
    "aa",
    "Σ",
    "İ",
    "\u0301",
]
TEXT_FRAGMENTS += [
    "9",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|EndOfText|>",
    "</w>",
    "...",
    "\x1c",
    "\x85",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = resolve_tokenizer_path(request.param)
    return BpeTokenizer(path), Tokenizer.from_file(str(path))


def assert_matches_reference(tokenizer_pair, texts):
    tokenizer, reference_tokenizer = tokenizer_pair
    expected_ids = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected_ids
    expected_texts = [
        reference_tokenizer.decode(row, skip_special_tokens=False)
        for row in expected_ids
    ]
    assert tokenizer.decode(ids).to_pylist() == expected_texts


def reference_bpe_merge(word, merges):
    tokens = list(word)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        pos = min(candidates)[1]
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoding_matches_reference_bpe(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 25:
        pair = tuple(
            rng.choices(tokens, [1 / len(token) ** 2 for token in tokens], k=2)
        )
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    words = {"".join(rng.choices("aabc", k=rng.randrange(1, 14))) for _ in range(400)}
    actual = dict(MergeTable("abc", merges).encode(words))
    assert actual == {word: reference_bpe_merge(word, merges) for word in words}


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(TEXTS, max_size=4))
def test_matches_reference_tokenizer_on_arbitrary_text(both, texts):
    assert_matches_reference(both, texts)


def test_matches_reference_tokenizer_on_latin_characters_and_full_vocabulary(both):
    assert_matches_reference(
        both, [f"a{c}b {c} {c}{c}  1{c}. '{c}" for c in map(chr, range(0x300))]
    )
    assert_matches_reference(
        both, [" ".join(both[1].get_vocab()).replace("</w>", "").replace("Ġ", "")]
    )


def test_cache_eviction_does_not_change_output(both, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 500)
    for seed in (1, 2, 1):
        assert_matches_reference(both, [generate_text(seed, 50)])


@pytest.mark.parametrize("packed", [False, True])
def test_encodes_and_decodes_edge_cases_without_truncation(spark, both, packed):
    tokenizer, reference_tokenizer = both
    texts = [*EDGE_CASE_TEXTS, "one", generate_text(1, 20_000) + "ab" * 20_000]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [None] * len(texts)),
        "token_ids",
        "decoded_text",
    )
    rows = with_decoded_text(
        with_token_ids(docs_df, tokenizer, packed=packed), tokenizer
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        assert (
            ids
            == reference_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.n_tokens == len(ids)
        assert row.decoded_text == reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )
    assert with_token_ids(create_documents_df(spark, []), tokenizer).count() == 0


def test_decode_skips_null_and_unknown_ids(spark, both):
    tokens_df = spark.createDataFrame(
        [(None,), ([0, None, -1, 10**6],)], "token_ids array<int>"
    )
    assert collect_sorted_rows(
        with_decoded_text(tokens_df, both[0]), "decoded_text"
    ) == [("",), ("!",)]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(resolve_tokenizer_path("word_bpe_49k.json").read_text())
    (path := tmp_path / "stripping.json").write_text(
        json.dumps(config | {"normalizer": {"type": "Strip"}})
    )
    with pytest.raises(DefinitionError, match="normalizer"):
        BpeTokenizer(path)
    with pytest.raises(DefinitionError, match="ranked before"):
        MergeTable("ab", [("ab", "a"), ("a", "b")])
