import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from waybill.llm.license_texts import TEMPLATES
from waybill.llm.licenses import LicenseCatalogue, with_licenses
from waybill.llm.suffix_automaton import SuffixAutomaton

TEMPLATE_BY_LABEL = {label: text for text, label in TEMPLATES.items()}


@pytest.fixture(scope="module")
def catalogue():
    return LicenseCatalogue()


def find_notices(catalogue, text):
    return catalogue.scan(pa.array([text]))["notices"][0]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.text("abc", min_size=1, max_size=9), max_size=4),
    st.text("abcd", max_size=20),
)
def test_matching_statistics_match_brute_force_search(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        suffixes = [text[start:end] for start in range(end)]
        longest_match = next(
            (s for s in suffixes if any(s in sequence for sequence in sequences)), ""
        )
        assert length == len(longest_match)
        assert sorted(automaton.ends[state]) == [
            (sequence_id, match_end)
            for sequence_id, sequence in enumerate(sequences)
            for match_end in range(1, len(sequence) + 1)
            if longest_match and sequence[:match_end].endswith(longest_match)
        ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sets(st.text("abc", min_size=1, max_size=4)),
    st.lists(st.text("abcd"), max_size=3),
)
def test_finds_all_phrase_occurrences(phrases, texts):
    catalogue = LicenseCatalogue(
        {" ".join(phrase): phrase for phrase in phrases}, {"a b c a b c": "long"}
    )
    result = catalogue.scan(
        pa.array(["-".join(text).upper() for text in texts], pa.string())
    )
    for text, mentions in zip(texts, result["mentions"], strict=True):
        expected = [
            (phrase, pos)
            for phrase in phrases
            for pos in range(len(text))
            if text.startswith(phrase, pos)
        ]
        assert sorted((label, start) for label, _, start in mentions) == sorted(
            expected
        )


@pytest.mark.parametrize("label", TEMPLATE_BY_LABEL)
def test_distinguishes_similar_license_notices(catalogue, label):
    commented_text = generate_text(1, 5) + TEMPLATE_BY_LABEL[label].replace(
        "\n", "\n// "
    )
    ((actual_label, start, end, template_start, template_end, coverage),) = (
        find_notices(catalogue, commented_text)
    )
    assert (actual_label, start, template_start, coverage) == (
        label,
        5,
        0,
        1.0,
    ) and end - start == template_end


def test_matches_are_chained_across_changed_words(catalogue):
    edited_text = TEMPLATE_BY_LABEL["bsd-3-clause"].replace(
        "the copyright holder", "Example Works Limited"
    )
    edited_text = edited_text.replace("and/or other materials", "").replace(
        "2. ", generate_text(1, 12) + " "
    )
    ((label, *_, coverage),) = find_notices(catalogue, edited_text)
    assert label == "bsd-3-clause" and 0.9 < coverage < 1


def test_ignores_incomplete_scattered_or_reordered_fragments(catalogue):
    lines = TEMPLATE_BY_LABEL["mit"].strip().split("\n")
    for text in (
        " ".join(lines[:3]),
        f" {generate_text(1, 40)} ".join(lines),
        " ".join(lines[::-1]),
    ):
        assert find_notices(catalogue, text) == []


def test_handles_edge_cases_and_long_documents(spark):
    multi_license_text = f"{generate_text(1, 200_000)} {TEMPLATE_BY_LABEL['mit']} CC BY-NC {TEMPLATE_BY_LABEL['gpl-3']} {TEMPLATE_BY_LABEL['mit']}"
    texts = [
        multi_license_text,
        multi_license_text,
        TEMPLATE_BY_LABEL["isc"][:-70],
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [None] * len(texts)),
        "labels",
        "mentions",
        "score",
    )
    rows = collect_sorted_rows(
        with_licenses(docs_df), "score", "labels", "notices.label", "mentions.start"
    )
    assert rows[:-3] == [(0.0, [], [], [])] * len(EDGE_CASE_TEXTS)
    assert 0.5 < rows[-3][0] < 1 and rows[-3][1] == ["isc"]
    assert rows[-2] == rows[-1] and rows[-1][3][0] > 200_000
    assert rows[-1][:3] == (1.0, ["cc-by-nc", "gpl-3", "mit"], ["mit", "gpl-3", "mit"])
    assert with_licenses(create_documents_df(spark, [])).count() == 0


def test_labels_all_conditions_of_mentioned_license(spark):
    expected_labels = {
        "Photo: CC BY-NC-ND 4.0": ["cc-by-nc", "cc-by-nc-nd"],
        "Creative Commons Attribution-NoDerivatives 4.0": ["cc-by-nd"],
        "// SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl"],
        "Text is under the GNU Free Documentation License.": ["gfdl"],
        "Send the cc by Monday, with the database license.": [],
    }
    result_df = with_licenses(create_documents_df(spark, list(expected_labels))).select(
        "text", "labels"
    )
    assert dict(result_df.collect()) == expected_labels
