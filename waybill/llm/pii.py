"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Each text is scanned in its original form and again after deobfuscation. All patterns run in linear
time. No shuffle is needed, and matched values never leave the task that finds them.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.batches import to_valid_utf8, with_arrow_columns
from waybill.llm.deobfuscation import Transducer, normalise, standard_cascade

PII_TYPES = ("email", "ip", "card", "phone")

type Span = tuple[str, int, int, bool]
type Finder = Callable[[str], Iterator[tuple[int, int]]]

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")


def with_personal_data(
    docs: DataFrame, text: str = "text", cascade: Sequence[Transducer] | None = None
) -> DataFrame:
    """Add ``personal_data``, an array of PII spans: ``kind``, ``start``, ``end`` and ``is_base``.

    Offsets are 0-based code point positions in the source text, with an exclusive end. Base spans
    are the leftmost matches of each type's base pattern that pass validation. Other spans were
    obfuscated, or so close to another number that the base pattern matched both as one. Spans may
    overlap and are sorted by start, then by ``PII_TYPES`` order, then by end. A null text has no
    spans.
    """
    detect_fn = partial(_list_spans, standard_cascade() if cascade is None else cascade)
    schema = "personal_data array<struct<kind: string, start: int, end: int, is_base: boolean>>"
    return with_arrow_columns(docs, to_valid_utf8(text), detect_fn, schema)


def mask_personal_data(
    docs: DataFrame, text: str = "text", cascade: Sequence[Transducer] | None = None
) -> DataFrame:
    """Replace the spans found by ``with_personal_data`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. All rows and columns are preserved, and null
    texts stay null.
    """
    mask_fn = partial(_mask_spans, standard_cascade() if cascade is None else cascade)
    wrapped_df = docs.select(
        F.struct("*").alias("row"), to_valid_utf8(text).alias("masked")
    )
    masked_df = with_arrow_columns(
        wrapped_df, F.col("masked"), mask_fn, "masked string"
    )
    output_cols = {name: F.col("row")[name] for name in docs.columns}
    output_cols[text] = F.coalesce("masked", output_cols[text])
    return masked_df.select(*(value.alias(name) for name, value in output_cols.items()))


def find_personal_data(text: str, cascade: Sequence[Transducer]) -> list[Span]:
    """Return the PII spans in a single text, as described in ``with_personal_data``."""
    normalised, to_source_span = normalise(text, cascade)
    spans = []
    for pii_type in PII_TYPES:
        base_spans = set(_BASE_FINDERS[pii_type](text))
        finders = [_BASE_FINDERS[pii_type], *_ADJACENT_VALUE_FINDERS[pii_type]]
        extended_spans = {
            to_source_span(*span) for finder in finders for span in finder(normalised)
        }
        max_end = 0
        for start, end in sorted(
            base_spans | extended_spans, key=lambda span: (span[0], -span[1])
        ):
            if end > max_end or (start, end) in base_spans:
                spans.append((pii_type, start, end, (start, end) in base_spans))
            max_end = max(max_end, end)
    return sorted(spans, key=lambda span: (span[1], PII_TYPES.index(span[0]), span[2]))


def _scan_candidate_texts(
    cascade: Sequence[Transducer], texts: pa.Array
) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield (index, text, spans) for each text with a digit, an ``@`` or possible obfuscation."""
    triggers = [transducer.trigger for transducer in cascade]
    indices = np.flatnonzero(
        pc.match_substring_regex(texts, "|".join(["[0-9@]", *triggers]))
    )
    candidates = texts.take(indices)
    obfuscation_flags = pc.match_substring_regex(
        candidates, "|".join(triggers)
    ).to_pylist()
    for idx, text, is_obfuscated in zip(
        indices, candidates.to_pylist(), obfuscation_flags
    ):
        yield idx, text, find_personal_data(text, cascade if is_obfuscated else ())


def _list_spans(cascade: Sequence[Transducer], texts: pa.Array) -> dict[str, list]:
    spans_per_text: list[list] = [[] for _ in range(len(texts))]
    for idx, _, spans in _scan_candidate_texts(cascade, texts):
        spans_per_text[idx] = spans
    return {"personal_data": spans_per_text}


def _mask_spans(cascade: Sequence[Transducer], texts: pa.Array) -> dict[str, list]:
    """Mask PII in a batch, returning null for unchanged texts to avoid sending them back."""
    masked: list[str | None] = [None] * len(texts)
    for idx, text, spans in _scan_candidate_texts(cascade, texts):
        parts, max_end = [], 0
        for pii_type, start, end, _ in spans:
            if start >= max_end:
                parts += [text[max_end:start], f"[{pii_type.upper()}]"]
            max_end = max(max_end, end)
        if parts:
            masked[idx] = "".join([*parts, text[max_end:]])
    return {"masked": masked}


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching each domain and scanning backwards for the local part.

    A forward search would retry at every character of a long word.
    """
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else start


def _make_regex_finder(pattern: str, is_valid: Callable[[str], bool]) -> Finder:
    compiled = re.compile(pattern)
    return lambda text: (
        match.span() for match in compiled.finditer(text) if is_valid(match[0])
    )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card(text: str) -> bool:
    """Return whether the text has 14 to 19 digits with a valid Luhn checksum."""
    digits = _extract_digits(text)
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


_BASE_FINDERS: dict[str, Finder] = {
    "email": _find_emails,
    "ip": _make_regex_finder(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    "card": _make_regex_finder(r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
# Common formats that can be recognised even when adjacent to other numbers.
_ADJACENT_VALUE_FINDERS: dict[str, list[Finder]] = {
    "email": [],
    "ip": [],
    "card": [
        _make_regex_finder(r"[0-9]++", _is_card),
        _make_regex_finder(
            r"[0-9](?<![0-9].)[0-9]{3}( - | {1,3}|[.-])"
            r"(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})(?![0-9])",
            _is_card,
        ),
    ],
    "phone": [
        _make_regex_finder(
            r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{3,4}){2}(?![0-9])",
            _is_phone,
        )
    ],
}
