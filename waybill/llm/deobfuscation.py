"""Deobfuscate addresses and numbers while tracking character offsets in the source text.

Each transducer rewrites a text from left to right and records how output spans map to input spans.
Transducers run in a cascade so that nested obfuscation is also decoded.
"""

from __future__ import annotations

import html
import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise
from operator import itemgetter
from urllib.parse import unquote

# Cyrillic, then Greek homoglyphs of Latin letters, followed by their ASCII equivalents in order.
_HOMOGLYPHS = "аеіјорсѕухАВЕІЈКМНОРСЅТХ" "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ"
_ASCII_EQUIVALENTS = "aeijopcsyxABEIJKMHOPCSTX" "aikvopuABEZHIKMNOPTYX"
# The soft hyphen, zero-width spaces and joiners, and direction marks.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff"
# Hyphens, dashes and the minus sign; then the ideographic full stops.
_DASHES = "‐‑‒–—−"
_FULL_STOPS = "。｡"

# The digits from zero to nine in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# Digit names that are also common words, so they are only converted alongside an unambiguous one.
_AMBIGUOUS_DIGIT_NAMES = {"un", "uno", "null", "oh"}
_MULTIPLES = {"double": 2, "triple": 3}
_SYMBOL_NAMES = {"plus": "+", "dash": "-", "dot": ".", "point": "."}
# Spelled-out email symbols in the same four languages.
_AT_NAMES = ("at", "ät", "arobase", "arroba")
_DOT_NAMES = ("dot", "punkt", "point", "punto")
_EMAIL_SYMBOLS = dict.fromkeys(_AT_NAMES, "@") | dict.fromkeys(_DOT_NAMES, ".")
# TLDs that identify "x at y dot z" as an address rather than prose: generic, then country-code.
_TOP_LEVEL_DOMAINS = (
    "biz com dev edu gov info mil net org xyz "
    "ai ar au br ca ch cn co cz de dk es eu fi fr ie io jp kr mx nl nz pl pt ru se uk za"
).split()


@dataclass(frozen=True)
class Alignment:
    """The ordered edits to a text, as (output start, output end, input start, input end)."""

    edits: list[tuple[int, int, int, int]]

    def to_input(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty output span to the corresponding input span."""
        return self._behind(start)[0], self._behind(end - 1)[1]

    def _behind(self, offset: int) -> tuple[int, int]:
        if not (next_edit_index := bisect_right(self.edits, offset, key=itemgetter(0))):
            return offset, offset + 1
        _, out_end, in_start, in_end = self.edits[next_edit_index - 1]
        in_offset = in_end + offset - out_end
        return (in_start, in_end) if offset < out_end else (in_offset, in_offset + 1)


@dataclass(frozen=True)
class Transducer:
    """Applies ``rewrite`` to each match of ``pattern``, leaving the rest of the text unchanged.

    ``trigger`` is a simple regex that matches every text the transducer would change. It serves as
    a prefilter so that other texts can be skipped in bulk.
    """

    pattern: re.Pattern[str]
    rewrite: Callable[[str], str]
    trigger: str

    def apply(self, text: str) -> tuple[str, Alignment]:
        edits, length_delta = [], 0

        def replace(match: re.Match[str]) -> str:
            nonlocal length_delta
            output, out_start = self.rewrite(match[0]), match.start() + length_delta
            if output != match[0]:
                edits.append((out_start, out_start + len(output), *match.span()))
                length_delta += len(output) - len(match[0])
            return output

        return self.pattern.sub(replace, text), Alignment(edits)


def normalise(
    text: str, cascade: Sequence[Transducer]
) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
    """Return the deobfuscated text and a function that maps its spans back to the source."""
    alignments = []
    for transducer in cascade:
        text, alignment = transducer.apply(text)
        alignments.append(alignment)

    def to_source_span(start: int, end: int) -> tuple[int, int]:
        for step in reversed(alignments):
            start, end = step.to_input(start, end)
        return start, end

    return text, to_source_span


@cache
def standard_cascade() -> tuple[Transducer, ...]:
    """Build transducers for escapes, homoglyphs, spelled-out digits and common "at"/"dot" forms."""
    escape = r"&(?:#[0-9]{2,5}|#x[0-9a-f]{2,4}|commat|period);|%(?:40|2e)"
    bracketed = rf"[\[({{<] ?(?:{'|'.join(_EMAIL_SYMBOLS)}|@|\.) ?[\])}}>]"
    between_digits = r"\bplus (?=[0-9])|(?<=[0-9]) (?:dash|dot|point|\.) (?=[0-9])"
    return (
        Transducer(re.compile(escape, re.I), _unescape, f"(?i:{escape})"),
        _build_homoglyph_transducer(),
        _build_spelled_digit_transducer(),
        _build_word_transducer(
            rf"\s{{0,3}}{bracketed}\s{{0,3}}", _EMAIL_SYMBOLS, trigger=bracketed
        ),
        _build_word_transducer(
            between_digits, _SYMBOL_NAMES, trigger=r"(?:plus|dash|dot|point| \.) [0-9]"
        ),
        *_build_unbracketed_symbol_transducers(),
    )


def _build_unbracketed_symbol_transducers() -> tuple[Transducer, ...]:
    """Match unbracketed "at" and "dot" only in a full email address, as both are common words."""
    # Exclude "point", or "it was at one point net positive" would match as an address.
    dot_name = rf" (?:{'|'.join(name for name in _DOT_NAMES if name != 'point')}) "
    at = rf"(?: (?:{'|'.join(_AT_NAMES)}) |@)"
    dot = rf"(?:{dot_name}|\.)"
    label = r"[a-z0-9_%+-]++"
    tld = rf"(?:{'|'.join(_TOP_LEVEL_DOMAINS)})\b"
    domain = rf"(?:[a-z0-9-]{{1,63}}+{dot}){{0,4}}[a-z0-9-]{{1,63}}+"
    spelled_out = (
        rf"(?<![\w%+-])(?:{label}{dot}){{0,4}}{label}{at}{domain}{dot_name}{tld}"
    )
    hyphenated = rf"([_-])at\1(?:[a-z0-9.]{{1,63}}+\1dot\1){{1,4}}{tld}"
    uppercase_at = rf"(?-i:(?<=[a-z0-9]) AT (?={domain}\.{tld}))"
    return (
        Transducer(
            re.compile(spelled_out, re.I),
            partial(_reconstruct_email, " "),
            f"(?i:{dot_name})",
        ),
        Transducer(
            re.compile(hyphenated, re.I),
            partial(_reconstruct_email, "[_-]"),
            "(?i:[_-]dot)",
        ),
        _build_word_transducer(uppercase_at, _EMAIL_SYMBOLS, trigger="(?-i: AT )"),
        _build_word_transducer(
            rf"(?<=\w) @ (?={domain}\.[a-z]{{2}})", {}, trigger=" @ "
        ),
    )


def _unescape(escape: str) -> str:
    return html.unescape(unquote(escape))


def _build_homoglyph_transducer() -> Transducer:
    """Build a transducer that maps homoglyphs to ASCII and removes invisible characters."""
    table = {}
    for character in map(chr, range(0x80, sys.maxunicode + 1)):
        if character.isdecimal():
            table[character] = str(int(character))
        elif unicodedata.decomposition(character):
            normalised = unicodedata.normalize("NFKC", character)
            if len(normalised) == 1 and normalised.isascii():
                table[character] = normalised
    table |= dict(zip(_HOMOGLYPHS, _ASCII_EQUIVALENTS, strict=True)) | dict.fromkeys(
        _INVISIBLE_CHARS, ""
    )
    table |= dict.fromkeys(_DASHES, "-") | dict.fromkeys(_FULL_STOPS, ".")
    range_starts = sorted(
        character for character in table if chr(ord(character) - 1) not in table
    )
    range_ends = sorted(
        character for character in table if chr(ord(character) + 1) not in table
    )
    char_class = (
        f"[{''.join(f'{start}-{end}' for start, end in zip(range_starts, range_ends))}]"
    )
    # The cheap non-ASCII check rejects most characters before the large character class is tried.
    return Transducer(
        re.compile(rf"[^\x00-\x7f](?<={char_class})"), table.__getitem__, char_class
    )


def _build_spelled_digit_transducer() -> Transducer:
    """Build a transducer that converts spelled-out digits, like "five double oh", to a number."""
    digits = {
        name: str(n) for names in DIGIT_NAMES for n, name in enumerate(names.split())
    }
    digits["oh"] = "0"
    digit_pattern = rf"(?:(?:{'|'.join(_MULTIPLES)})[ -])?(?:{'|'.join(digits)})\b"
    number_pattern = re.compile(
        rf"\b{digit_pattern}(?:(?:,? |-){digit_pattern})*+", re.I
    )
    trigger_words = "|".join(
        word for word in [*digits, *_MULTIPLES] if word not in _AMBIGUOUS_DIGIT_NAMES
    )
    return Transducer(
        number_pattern,
        partial(_parse_spelled_number, digits),
        trigger=rf"(?i:\b(?:{trigger_words})\b)",
    )


def _parse_spelled_number(digits: Mapping[str, str], text: str) -> str:
    names = re.findall(r"\w+", text.lower())
    if _AMBIGUOUS_DIGIT_NAMES.issuperset(names):
        return text
    return "".join(
        digits.get(name, name) * _MULTIPLES.get(previous, 1)
        for previous, name in pairwise(["", *names])
        if name not in _MULTIPLES
    )


def _build_word_transducer(
    pattern: str, replacements: Mapping[str, str], trigger: str
) -> Transducer:
    return Transducer(
        re.compile(pattern, re.I),
        partial(_lookup_replacement, replacements),
        f"(?i:{trigger})",
    )


def _lookup_replacement(replacements: Mapping[str, str], text: str) -> str:
    word = text.strip().strip(" [](){}<>")
    return replacements.get(word.lower(), word)


def _reconstruct_email(separator: str, text: str) -> str:
    """Convert the first "at" and every "dot" surrounded by ``separator`` to email symbols."""
    at, dot = (
        rf"(?i){separator}(?:{'|'.join(names)}){separator}"
        for names in (_AT_NAMES, _DOT_NAMES)
    )
    return re.sub(dot, ".", re.sub(at, "@", text, count=1))
