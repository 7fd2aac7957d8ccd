import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from waybill.errors import DefinitionError
from waybill.llm.repetition import QualityRules, drop_low_quality, with_quality_metrics

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    word_chars = sum(map(len, words))

    def ngrams(n):
        return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]

    def get_covered_indices(starts, n):
        return {start + offset for start in starts for offset in range(n)}

    def find_duplicate_indices(items):
        first_seen = {}
        return [i for i, item in enumerate(items) if first_seen.setdefault(item, i) < i]

    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    duplicate_lines = [lines[i] for i in find_duplicate_indices(lines)]
    ngram_counts = Counter(ngrams(8))
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(
            get_covered_indices(
                [i for i, ngram in enumerate(ngrams(8)) if ngram_counts[ngram] > 1], 8
            )
        ),
        "dup_line_share": len("".join(WORD_PATTERN.findall(" ".join(duplicate_lines))))
        / max(word_chars, 1),
    }
    for n in QualityRules().max_ngram_share:
        covered = get_covered_indices(find_duplicate_indices(ngrams(n)), n)
        metrics[f"dup_{n}gram_share"] = sum(len(words[i]) for i in covered) / max(
            word_chars, 1
        )
    return metrics


def test_quality_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "bé ", "a\n", "#\r\n", " ", "日本\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[0],
        generate_text(1, 90_000) + "\n" + generate_text(1, 70_000),
    ]
    for doc_id, row in collect_by_id(
        with_quality_metrics(create_documents_df(spark, texts)).drop("text")
    ).items():
        expected = reference_quality_metrics(texts[doc_id] or "")
        assert {name: row[name] for name in expected} == expected


def test_failed_rules_lists_each_violated_rule(spark):
    line = generate_text(2, 7)
    expected_failures = {
        generate_text(1, 20): set(),
        generate_text(1, 19): {"n_words"},
        f"{generate_text(3, 9)} {generate_text(4, 42)} {generate_text(3, 9)}": set(),
        f"{generate_text(3, 9)} {generate_text(4, 41)} {generate_text(3, 9)}": {
            "n_repeat_words"
        },
        generate_text(5, 30).replace(" ", " | "): {"n_symbols"},
        "\n".join(f"{line}\n{generate_text(n + 9, 7)}" for n in range(3)): {
            "dup_line_share",
            "dup_5gram_share",
            "dup_6gram_share",
        },
    }
    for row in with_quality_metrics(
        create_documents_df(spark, list(expected_failures))
    ).collect():
        assert set(row.failed_rules) == expected_failures[row.text]
        assert row.kept == (not expected_failures[row.text])
        assert row.base_failed == bool(
            expected_failures[row.text] & {"n_words", "n_repeat_words"}
        )


def test_rules_match_quality_labels(spark, small_tables):
    metrics_df = with_quality_metrics(
        spark.read.parquet(f"{small_tables}/documents.parquet")
    )
    labelled_df = metrics_df.join(
        spark.read.parquet(f"{small_tables}/labels.parquet"), "doc_id"
    )
    assert set(
        collect_sorted_rows(labelled_df.filter("NOT base_failed"), "quality", "kept")
    ) == {(0, 0), (1, 1)}


def test_drop_low_quality_preserves_columns_null_ids_and_duplicate_rows(spark):
    valid_text = generate_text(1, 30)
    docs_df = create_documents_df(
        spark, [valid_text, valid_text, valid_text, None, "short"], [1, 1, None, 2, 3]
    )
    docs_df = with_conflicting_columns(docs_df, "kept", "N_WORDS")
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "kept") == [
        (None, "clash"),
        (1, "clash"),
        (1, "clash"),
    ]
    assert collect_sorted_rows(
        with_quality_metrics(docs_df).filter("doc_id = 2"), "n_words", "kept"
    ) == [(0, False)]
    assert drop_low_quality(create_documents_df(spark, [])).count() == 0


def test_quality_rules_reject_unigrams():
    with pytest.raises(DefinitionError):
        QualityRules(max_ngram_share={1: 0.5})
