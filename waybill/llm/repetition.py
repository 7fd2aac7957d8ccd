"""Text quality filters based on repetition within a document.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A. Each is a fraction of
the text's word characters. Texts are evaluated within their input partition, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.errors import DefinitionError
from waybill.llm.batches import lengths_to_offsets, to_valid_utf8, with_arrow_columns
from waybill.llm.words import (
    HASH_BASE,
    NOT_LINE_FEED,
    NOT_SPACE,
    TokenizedTexts,
    build_byte_mask,
    window_coverage_mask,
    mix64,
    split,
    encode_utf8,
)

_SYMBOLS = build_byte_mask(rb"[#*$%&|<>]")
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. A text exactly at a threshold passes.

    ``max_repeat_percent`` caps the percentage of words in windows of ``window`` words that occur
    more than once. ``max_ngram_share`` caps, per n-gram length, the fraction of characters in
    n-grams that duplicate an earlier one; ``max_line_share`` does the same for lines. The default
    fractions allow for a short page that repeats its heading in the footer.
    """

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    max_ngram_share: Mapping[int, float] = field(
        default_factory=lambda: {
            2: 0.7,
            3: 0.5,
            4: 0.4,
            5: 0.3,
            6: 0.28,
            8: 0.25,
            10: 0.22,
        }
    )
    max_line_share: float = 0.3
    max_symbols_per_word: float = 0.3

    def __post_init__(self) -> None:
        if min([self.window, *self.max_ngram_share]) < 2:
            raise DefinitionError("n-grams and windows must have two words or more")


def with_quality_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add quality metrics and rule results for each text. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars``, and ``n_symbols`` (characters in ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line; ``dup_line_share``.
    - ``n_repeat_words``: words in repeated windows, including the first occurrence.
    - ``dup_<n>gram_share`` for each configured n-gram length.
    - ``base_failed``: the text has too few words, or too many in repeated windows.
    - ``failed_rules``: the names of all violated rules; ``kept``: true if there are none.

    Rows are evaluated independently, including duplicates. A null or empty text scores 0 on every
    metric and so fails the minimum word count. Other columns pass through unchanged, including
    nulls, unless they share a name with an output column.
    """
    thresholds = {
        f"dup_{n}gram_share": limit
        for n, limit in sorted(rules.max_ngram_share.items())
    }
    thresholds["dup_line_share"] = rules.max_line_share
    schema = ", ".join(
        [
            *(f"{name} long" for name in _COUNT_COLUMNS),
            *(f"{n} double" for n in thresholds),
        ]
    )
    metrics_df = with_arrow_columns(
        docs, to_valid_utf8(text_col), partial(_measure, rules), schema
    )

    n_words = F.col("n_words")
    violations: dict[str, Column] = {
        "n_words": n_words < rules.min_words,
        "n_repeat_words": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        "n_symbols": F.col("n_symbols") > rules.max_symbols_per_word * n_words,
        **{name: F.col(name) > limit for name, limit in thresholds.items()},
    }
    failed_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in violations.items()))
    )
    return metrics_df.withColumns(
        {
            "base_failed": violations["n_words"] | violations["n_repeat_words"],
            "kept": F.size(failed_rules) == 0,
            "failed_rules": failed_rules,
        }
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass the ``with_quality_metrics`` rules, with only the input columns."""
    wrapped_df = docs.select(
        F.struct("*").alias("row"), to_valid_utf8(text_col).alias("text")
    )
    return with_quality_metrics(wrapped_df, rules).filter("kept").select("row.*")


def _measure(rules: QualityRules, texts: pa.Array) -> dict[str, np.ndarray]:
    words = split(texts, NOT_SPACE)
    word_lengths = pc.utf8_length(words.values).to_numpy()
    text_bytes, text_bounds = encode_utf8(texts)
    metrics = {
        "n_words": words.counts,
        "word_chars": words.total(word_lengths),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_SYMBOLS.take(text_bytes)), text_bounds)
        ),
    }
    total_chars = np.maximum(metrics["word_chars"], 1)
    metrics["n_dup_lines"], dup_line_chars = _count_duplicate_lines(
        texts, words, word_lengths
    )
    metrics["dup_line_share"] = dup_line_chars / total_chars
    for n, starts, is_first in _find_repeated_ngrams(
        words, max([rules.window, *rules.max_ngram_share])
    ):
        if n == rules.window:
            metrics["n_repeat_words"] = words.total(
                window_coverage_mask(starts, n, len(word_lengths))
            )
        if n in rules.max_ngram_share:
            in_dup_ngram = window_coverage_mask(starts[~is_first], n, len(word_lengths))
            metrics[f"dup_{n}gram_share"] = (
                words.total(word_lengths * in_dup_ngram) / total_chars
            )
    return metrics


def _find_repeated_ngrams(
    words: TokenizedTexts, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (n, start positions, first-occurrence mask) for n-grams repeated within a text, n >= 2.

    Each n-gram's rolling hash extends the hash of its first n - 1 words. Only a repeated n-gram can
    be the prefix of a longer repeated one, so the candidate set shrinks as n grows.
    """
    text_idx = words.owners
    # Include the text index in each word's hash so that n-grams don't match across texts.
    word_hashes = mix64((text_idx << 32 | words.numbers()).astype(np.uint64))
    text_ends = words.bounds[1:][text_idx]
    starts = np.arange(len(word_hashes))
    hashes = word_hashes
    for n in range(2, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * HASH_BASE + word_hashes[starts + n - 1]
        codes, is_first = _factorize(hashes)
        is_repeated = np.bincount(codes)[codes] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts, is_first[is_repeated]


def _count_duplicate_lines(
    texts: pa.Array, words: TokenizedTexts, word_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the non-blank lines that repeat an earlier line and their word characters."""
    lines = split(texts, NOT_LINE_FEED)
    first_word_idx = np.append(
        np.searchsorted(words.byte_starts, lines.byte_starts), len(word_lengths)
    )
    line_chars = np.diff(lengths_to_offsets(word_lengths)[first_word_idx])
    _, is_first = _factorize(lines.owners << 32 | lines.numbers())
    is_duplicate = ~is_first & (line_chars > 0)
    return lines.total(is_duplicate), lines.total(line_chars * is_duplicate)


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes for the keys, in order of appearance, and a first-occurrence mask."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return codes, np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
