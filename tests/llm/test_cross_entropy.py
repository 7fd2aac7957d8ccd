import math
import re
from collections import Counter
from copy import copy
from itertools import chain, pairwise

import pytest

from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from waybill.llm import bloom
from waybill.llm.cross_entropy import ModelSettings, cross_entropy_difference
from waybill.session import scoped_settings
from waybill.sources import folders


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


class ReferenceBigramModel:
    def __init__(self, texts, vocabulary):
        self.symbols = {*vocabulary, "unknown word", "text boundary"}
        self.fit(Counter(chain.from_iterable(map(self.pairs_of, texts))))

    def fit(self, bigram_counts):
        self.pairs, self.words = bigram_counts, Counter()
        for (_, word), count in bigram_counts.items():
            self.words[word] += count
        self.own = Counter(
            {bigram: count - 1 for bigram, count in bigram_counts.items()}
        )
        self.spare = Counter(prev_word for prev_word, _ in bigram_counts)
        self.total = self.words.total()
        return self

    def without(self, text):
        return copy(self).fit(self.pairs - Counter(self.pairs_of(text)))

    def pairs_of(self, text):
        tokens = [
            word if word in self.symbols else "unknown word" for word in words_of(text)
        ]
        return list(pairwise(["text boundary", *tokens, "text boundary"]))

    def probability(self, prev_word, word):
        unigram_prob = (self.words[word] + 1) / (self.total + len(self.symbols))
        if not self.words[prev_word]:
            return unigram_prob
        return (
            self.own[prev_word, word] + self.spare[prev_word] * unigram_prob
        ) / self.words[prev_word]

    def loss(self, text):
        bigrams = self.pairs_of(text)
        return -sum(math.log2(self.probability(*bigram)) for bigram in bigrams) / len(
            bigrams
        )


def generate_short_words(seed, num_words):
    return " ".join(word[:3] for word in generate_text(seed, num_words).split())


@pytest.mark.parametrize(
    "settings, filter_cells",
    [
        (ModelSettings(min_count=15, broadcast_pairs=0), 2**21),
        (ModelSettings(min_count=15, broadcast_pairs=300), 60),
        (ModelSettings(), 1),
        (ModelSettings(min_count=15, broadcast_words=0), 1),
    ],
    ids=["pairs joined", "pairs shared out", "pairs broadcast", "words joined"],
)
def test_losses_match_reference_bigram_models(
    spark, monkeypatch, settings, filter_cells
):
    monkeypatch.setattr(bloom, "MAX_CELLS", filter_cells)
    target_texts = [
        None,
        "",
        "Once",
        *(generate_short_words(seed, 40) for seed in range(60)),
    ]
    texts = [
        None,
        "",
        " \n",
        "ONCE 日本",
        *(generate_short_words(seed, seed) for seed in range(50, 120)),
    ]
    texts += [
        texts[-1],
        generate_short_words(1, 300_000 if settings.broadcast_pairs == 300 else 9),
    ]
    word_counts = Counter(chain.from_iterable(map(words_of, target_texts)))
    vocabulary = [
        word for word in word_counts if word_counts[word] >= settings.min_count
    ]
    models = [
        ReferenceBigramModel(corpus, vocabulary) for corpus in (target_texts, texts)
    ]
    for model in models:
        assert sum(
            model.probability(vocabulary[0], w) for w in model.symbols
        ) == pytest.approx(1)

    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "score", "target", "pair"
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        rows_by_id = collect_by_id(
            cross_entropy_difference(
                docs_df, create_documents_df(spark, target_texts), settings
            )
        )
    for doc_id, text in enumerate(texts):
        losses = [models[0].loss(text), models[1].without(text).loss(text)]
        expected = (doc_id, len(words_of(text)) + 1, *losses, losses[0] - losses[1])
        assert tuple(rows_by_id[doc_id]) == pytest.approx(expected)


def test_background_model_learns_bigrams_missing_from_target(spark):
    docs_df = create_documents_df(spark, ["a c b d", *["a d c b"] * 9, "b d a c"])
    rows_by_id = collect_by_id(
        cross_entropy_difference(
            docs_df, create_documents_df(spark, ["x a x b x c x d x"] * 2)
        )
    )
    assert rows_by_id[1].target_loss == pytest.approx(rows_by_id[10].target_loss)
    assert rows_by_id[1].background_loss < 1 < 4 < rows_by_id[10].background_loss


def test_held_out_documents_in_target_language_score_lowest(spark, small_tables):
    docs_df = spark.read.parquet(f"{small_tables}/../sf0.01/documents.parquet")
    target_df = docs_df.filter("lang = 'en' AND doc_id < 500")
    held_out_df = docs_df.filter("doc_id >= 500")
    scored_df = (
        cross_entropy_difference(held_out_df, target_df)
        .join(held_out_df, "doc_id")
        .filter("n_tokens > 100")
    )
    labelled_df = scored_df.join(
        spark.read.parquet(f"{small_tables}/../sf0.01/labels.parquet"), "doc_id"
    )
    is_english = [
        lang == "en"
        for _, lang in collect_sorted_rows(
            labelled_df.filter("quality = 1"), "score", "lang"
        )
    ]
    assert sum(is_english[: sum(is_english)]) >= 0.95 * sum(is_english) > 20


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs_df = create_documents_df(spark, ["a b", "a b", "c", None], [1, 1, None, None])
    empty_df = create_documents_df(spark, [])
    rows = collect_sorted_rows(
        cross_entropy_difference(docs_df, empty_df), "doc_id", "n_tokens", "target_loss"
    )
    assert [row[:2] for row in rows] == [(None, 1), (None, 2), (1, 3), (1, 3)]
    assert rows[2] == rows[3] and all(math.isfinite(loss) for *_, loss in rows)
    assert cross_entropy_difference(empty_df, docs_df).count() == 0


def test_vocabulary_join_uses_less_scratch_space_than_input_size(spark, monkeypatch):
    original_save, written_sizes = folders.save, []

    def save_and_record_size(df, path):
        saved_df = original_save(df, path)
        written_sizes.append(folders.get_path_size_bytes(spark, path))
        return saved_df

    monkeypatch.setattr(folders, "save", save_and_record_size)
    texts = [generate_text(seed, 3_000) for seed in range(100)]
    docs_df = create_documents_df(spark, texts)
    target_df = create_documents_df(spark, [generate_text(100, 10_000)])
    assert (
        cross_entropy_difference(
            docs_df, target_df, ModelSettings(broadcast_words=9)
        ).count()
        == 100
    )
    assert 0 < sum(written_sizes) < len("".join(texts).encode())
