"""Detect licenses that are mentioned or quoted in documents.

All phrases and templates are compiled into one word-level suffix automaton. Scanning a document
yields the longest match ending at each word. Long matches that occur in the same order in the
document and a template are chained into a span, which is reported if it meets the template coverage
threshold. No shuffle is needed, and the automaton's size depends only on the catalogue.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.errors import DefinitionError
from waybill.llm.batches import to_valid_utf8, with_arrow_columns
from waybill.llm.license_texts import PHRASES, TEMPLATES
from waybill.llm.suffix_automaton import START_STATE, SuffixAutomaton
from waybill.llm.words import NOT_PUNCTUATION, TokenizedTexts, split

_SCHEMA = (
    "n_words long, mentions array<struct<label: string, phrase: string, start: long>>, "
    "notices array<struct<label: string, start: long, end: long, "
    "template_start: long, template_end: long, coverage: double>>"
)


class _MatchChain(NamedTuple):
    """An ordered chain of matches: its document span, template span and covered word count."""

    start: int
    end: int
    template_start: int
    template_end: int
    covered: int


class LicenseCatalogue:
    """The license phrases and templates to detect, each mapped to a label.

    Phrases require an exact word-for-word match. A template is detected if matches of at least
    ``min_match`` words cover ``min_coverage`` of it, with gaps of at most ``max_gap`` words in both
    the document and the template.
    """

    def __init__(
        self,
        phrases: Mapping[str, str] = PHRASES,
        templates: Mapping[str, str] = TEMPLATES,
        min_match: int = 4,
        max_gap: int = 25,
        min_coverage: float = 0.5,
    ) -> None:
        self._entries = [*phrases.items(), *templates.items()]
        self._phrases = len(phrases)
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        words = _split_words(pa.array([text for text, _ in self._entries], pa.string()))
        if min_match < 1 or not words.counts.all():
            raise DefinitionError(
                "phrases, templates and matches must have a word or more"
            )
        self._sizes = words.counts.tolist()
        self._shortest = min([min_match, *self._sizes[: self._phrases]])
        self._vocabulary = words.values.unique()
        tokens = words.places_in(self._vocabulary, -1)
        self._neighbours = np.unique(tokens[:-1] << 32 | tokens[1:])
        self._automaton = SuffixAutomaton(
            [tokens[start:end].tolist() for start, end in pairwise(words.bounds)]
        )

    def scan(self, texts: pa.Array) -> dict[str, object]:
        """Return ``n_words``, ``mentions`` and ``notices`` for each text."""
        words = _split_words(texts)
        mentions, notices = ([[] for _ in range(len(texts))] for _ in range(2))
        for text_index, spans in groupby(self._stretches(words), key=itemgetter(0)):
            matches: dict[int, list[_MatchChain]] = defaultdict(list)
            for _, start, tokens in spans:
                statistics = list(self._automaton.matching_statistics(tokens))
                mentions[text_index] += self._mentions(statistics, start)
                for template_index, match in self._long_matches(statistics, start):
                    matches[template_index].append(match)
            notices[text_index] = self._notices(matches)
        return {"n_words": words.counts, "mentions": mentions, "notices": notices}

    def _stretches(self, words: TokenizedTexts) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the text index, start offset and tokens of each candidate span.

        No match can cross a bigram that is absent from the catalogue, so most of a text can be
        skipped with vectorized filtering.
        """
        vocab_indices = pc.index_in(words.values, self._vocabulary).fill_null(-1)
        tokens = vocab_indices.to_numpy().astype(np.int64)
        known_positions = np.flatnonzero(tokens >= 0)
        text_indices = words.owners[known_positions]
        bigram_mask = (np.diff(known_positions) == 1) & (np.diff(text_indices) == 0)
        bigram_starts = known_positions[:-1][bigram_mask]
        bigram_mask[bigram_mask] = np.isin(
            tokens[bigram_starts] << 32 | tokens[bigram_starts + 1], self._neighbours
        )
        bounds = np.flatnonzero(~np.concatenate([[False], bigram_mask, [False]])).clip(
            max=len(known_positions)
        )
        for span_index in np.flatnonzero(np.diff(bounds) >= self._shortest):
            text_index = text_indices[bounds[span_index]]
            start = known_positions[bounds[span_index]]
            span_tokens = tokens[
                start : start + bounds[span_index + 1] - bounds[span_index]
            ]
            yield text_index, int(
                start - words.bounds[text_index]
            ), span_tokens.tolist()

    def _mentions(
        self, statistics: list[tuple[int, int]], start: int
    ) -> Iterator[tuple]:
        for end, (state, length) in enumerate(statistics, start + 1):
            for entry_index in self._automaton.complete[state]:
                if entry_index < self._phrases and self._sizes[entry_index] <= length:
                    phrase, label = self._entries[entry_index]
                    yield label, phrase, end - self._sizes[entry_index]

    def _long_matches(
        self, statistics: list[tuple[int, int]], start: int
    ) -> Iterator[tuple[int, _MatchChain]]:
        """Yield every template occurrence of each long match that the next word doesn't extend."""
        steps = enumerate(pairwise([*statistics, (START_STATE, 0)]), start + 1)
        for end, ((state, length), (_, next_length)) in steps:
            if length >= max(self._min_match, next_length):
                for entry_index, template_end in self._automaton.ends[state]:
                    if entry_index >= self._phrases:
                        yield entry_index, _MatchChain(
                            end - length,
                            end,
                            template_end - length,
                            template_end,
                            length,
                        )

    def _notices(self, matches: Mapping[int, list[_MatchChain]]) -> list[tuple]:
        """Return chains meeting the coverage threshold, resolving overlaps by most words covered."""
        candidates = [
            (
                chain,
                chain.covered / self._sizes[template_index],
                self._entries[template_index][1],
            )
            for template_index, template_matches in matches.items()
            for chain in _find_best_chains(template_matches, self._max_gap)
            if chain.covered >= self._min_coverage * self._sizes[template_index]
        ]
        selected: list[tuple] = []
        for chain, coverage, label in sorted(
            candidates, key=lambda c: (-c[0].covered, -c[1], c)
        ):
            index = bisect_left(selected, chain.end, key=itemgetter(1))
            if not index or selected[index - 1][2] <= chain.start:
                selected.insert(index, (label, *chain[:-1], coverage))
        return selected


def with_licenses(
    docs: DataFrame, catalogue: LicenseCatalogue | None = None, text_col: str = "text"
) -> DataFrame:
    """Add license detection columns to each document.

    Text is split on non-alphanumeric ASCII characters, and ASCII letters are lowercased. Positions
    are zero-based word offsets, and end offsets are exclusive.

    - ``n_words``: the word count.
    - ``mentions``: the label, phrase and start offset of each phrase occurrence.
    - ``notices``: the label, text span, template span and coverage of each template match.
    - ``labels``: the sorted, distinct labels from mentions and notices.
    - ``score``: the highest coverage, with a phrase match scoring 1; 0 if nothing matches.

    Rows are scanned independently. A null or empty text has no words and no matches.
    """
    broadcast_catalogue = docs.sparkSession.sparkContext.broadcast(
        catalogue or LicenseCatalogue()
    )
    scanned_df = with_arrow_columns(
        docs,
        to_valid_utf8(text_col),
        lambda texts: broadcast_catalogue.value.scan(texts),
        _SCHEMA,
    )
    mention_score = (F.size("mentions") > 0).cast("double")
    return scanned_df.withColumns(
        {
            "labels": F.sort_array(F.array_union("mentions.label", "notices.label")),
            "score": F.greatest(mention_score, F.array_max("notices.coverage")),
        }
    )


def _split_words(texts: pa.Array) -> TokenizedTexts:
    return split(pc.ascii_lower(texts), NOT_PUNCTUATION)


def _find_best_chains(matches: list[_MatchChain], max_gap: int) -> list[_MatchChain]:
    """Return the highest-coverage chain ending at each match. Matches must be sorted by end."""
    chains: list[_MatchChain] = []
    for match in matches:
        best = match
        for previous in reversed(chains):
            if match.start - previous.end > max_gap:
                break
            extension = min(
                match.end - previous.end, match.template_end - previous.template_end
            )
            covered = previous.covered + min(match.covered, extension)
            within_max_gap = match.template_start - previous.template_end <= max_gap
            if extension > 0 and within_max_gap and covered > best.covered:
                best = previous._replace(
                    end=match.end, template_end=match.template_end, covered=covered
                )
        chains.append(best)
    return chains
