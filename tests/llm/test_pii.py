"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from waybill.llm import pii
from waybill.llm.deobfuscation import normalise, standard_cascade
from waybill.llm.pii import find_personal_data, mask_personal_data, with_personal_data

CARD_NUMBER = "4111111111111111"
TEXT_FRAGMENTS = [
    "a",
    "@",
    ".",
    " ",
    "-",
    "+",
    "(",
    ")",
    "1",
    "0",
    "255",
    "256",
    "0007",
    "1.2.3",
    "x.y",
]
TEXT_FRAGMENTS += [CARD_NUMBER, "+1 555 010", "\n", " at ", " dot ", "com"]
TEXT_FRAGMENTS += ["é", "[at]", "one ", "un", "\u200b", "７", "о"]
TEXT_FRAGMENTS += [
    "&#64;",
    "%2E",
    " AT ",
    "_at_",
    "_dot_",
    "double ",
    "oh ",
    " punto ",
    "(ät)",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def passes_luhn(digits):
    weighted = (
        d if i % 2 == 0 else 2 * d % 10 + d // 5 for i, d in enumerate(digits[::-1])
    )
    return sum(weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_pii_spans(text):
    return pii._list_spans(standard_cascade(), pa.array([text]))["personal_data"][0]


@settings(deadline=None, database=None, max_examples=600)
@given(TEXTS)
def test_base_spans_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    spans = find_pii_spans(text)
    assert [span[:3] for span in spans if span[3]] == sorted(
        expected, key=lambda span: span[1]
    )
    assert spans == find_personal_data(text, standard_cascade())


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_normalised_offsets_map_to_source_offsets_in_order(text):
    normalised_text, to_source_span = normalise(text, standard_cascade())
    spans = [
        to_source_span(offset, offset + 1) for offset in range(len(normalised_text))
    ]
    assert spans == sorted(spans) and all(
        0 <= start < end <= len(text) for start, end in spans
    )
    assert all(
        text[slice(*span)] == "é"
        for span, char in zip(spans, normalised_text)
        if char == "é"
    )


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "jo.doe [at] example [dot] com"),
        ("email", "jo(AT)example(DOT)org"),
        ("email", "jo dot doe at mail dot example dot co dot uk"),
        ("email", "jo@example dot com"),
        ("email", "jo @ example.com"),
        ("email", "jо＠еxa\u200bmple．cоm"),
        ("email", "jo [аt] example.com"),
        ("email", "jo  [at]\nexample  [dot]  org"),
        ("email", "&#106;o&#x40;example&period;org"),
        ("email", "jo%40example%2Eorg"),
        ("email", "jo&#65312;example.org"),
        ("email", "jo_at_mail_dot_example_dot_org"),
        ("email", "stay-at-home-at-example-dot-nl"),
        ("email", "jo AT example.org"),
        ("email", "jo (arobase) example (point) fr"),
        ("email", "jo arroba example punto es"),
        ("email", "jo punkt doe ät example punkt de"),
        ("ip", "192[.]0[.]2[.]7"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("ip", "１９２。０。２。７"),
        ("card", "four one one one " + "one " * 11 + "one"),
        ("card", "4111–1111–1111–111\u00ad1"),
        ("card", "4111.1111.1111.1111"),
        ("card", "4111 - 1111 - 1111 - 1111"),
        ("card", "3782  822463  10005"),
        ("phone", "plus one triple five oh one double oh one double nine"),
        ("phone", "plus one five five five, zero one zero 0199"),
        ("phone", "+vier neun null eins fünf 5550 1999"),
        ("phone", "＋٣٣ 1 55 50 10 deux un"),
    ],
)
def test_detects_obfuscated_pii_at_source_offsets(kind, disguised):
    prefix = "😀 ｗrite\u200b two [at] once, "
    spans = find_pii_spans(f"{prefix}{disguised}; thanks")
    assert spans == [(kind, len(prefix), len(prefix) + len(disguised), False)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com, or meet at noon.Then dot the i.",
        "One or two of the nine came at three point five.",
        "Un chat, un chien et un oiseau. Привет, это обычный текст.",
        "It was at one point net positive. LOOK AT EXAMPLE.COM for stay-at-home polka-dot hats.",
        "Oh, oh, a double one! It rose 12%40 times &#8212; from 2021.2022.2023.2025 on.",
        "Version 1.2.3 of 2024-06-01 cost 4111111111111112 or 300.1.1.1.",
    ],
)
def test_no_false_positives_on_ordinary_text(text):
    assert find_pii_spans(text) == []


def test_detects_adjacent_numbers_as_separate_spans():
    text = f"+1 (555) 010-0199 {CARD_NUMBER} 192.0.2.7"
    actual = [(kind, text[start:end]) for kind, start, end, _ in find_pii_spans(text)]
    assert actual == [
        ("phone", "+1 (555) 010-0199"),
        ("card", CARD_NUMBER),
        ("ip", "192.0.2.7"),
    ]


def test_handles_edge_cases_and_long_documents(spark):
    fillers = ["a", "1", "a.", "@a", "one ", "+1", "a dot ", "a at ", "( ", "\u200b"]
    fillers += ["&#64;", "a_at_a_dot_", "a AT ", "double oh "]
    texts = [f"{filler * 100_000}; jo@example.org" for filler in fillers]
    rows_by_id = collect_by_id(
        with_personal_data(create_documents_df(spark, texts + EDGE_CASE_TEXTS)).drop(
            "text"
        )
    )
    expected = [[("email", len(text) - 14, len(text), True)] for text in texts]
    assert [
        rows_by_id[doc_id].personal_data for doc_id in sorted(rows_by_id)
    ] == expected + [[]] * len(EDGE_CASE_TEXTS)


def test_masking_replaces_only_pii(spark):
    text = f"é jоhn@example.org, 192.0.2.7 and {CARD_NUMBER}!"
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [text, text, None, "", "7"], [1, 1, None, 2, 3]),
        "masked",
    )
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    assert collect_sorted_rows(masked_df, "doc_id", "text", "masked") == [
        (None, None, "clash"),
        *[(1, "é [EMAIL], [IP] and [CARD]!", "clash")] * 2,
        (2, "", "clash"),
        (3, "7", "clash"),
    ]
    assert mask_personal_data(create_documents_df(spark, [])).count() == 0
