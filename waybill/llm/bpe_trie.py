"""Batch byte-pair encoding that reuses work across words with a common prefix.

Removing the last token from a word's encoding leaves the encoding of a prefix, so it is enough to
track the last token of each prefix. That is the unique token that ends there and is compatible with
the preceding token (van Antwerpen and Neubeck, "So many tokens, so little time", 2024). This state
doesn't depend on the rest of the word, so a depth-first traversal of a trie of the words computes
it once for all words that share the prefix.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Iterator

from waybill.errors import DefinitionError

PAIR_CACHE_SIZE = 2**18

_BASE_TOKEN_RANK = -1

# A trie node's branches, keyed by first symbol. Each value is the prefix at which the branch ends
# or splits, plus its children. Paths are compressed: a non-branching run of symbols is one branch.
type Branches = dict[str, tuple[str, Branches]]


class MergeTable:
    """Ranked BPE merge rules. Tokens are strings with one character per symbol."""

    def __init__(
        self, alphabet: Iterable[str], merges: Iterable[tuple[str, str]]
    ) -> None:
        self._rank = dict.fromkeys(alphabet, _BASE_TOKEN_RANK)
        self._cut: dict[str, int] = {}
        forward_refs = set()
        for rank, (left, right) in enumerate(merges):
            if missing := {part for part in (left, right) if part not in self._rank}:
                forward_refs |= missing
            # A merge is unreachable if earlier merges prevent its two parts from being adjacent.
            elif self._stay_apart(left, right):
                if left + right in forward_refs:
                    raise DefinitionError(
                        "a merge is ranked before the one that makes its part"
                    )
                self._rank[left + right] = rank
                self._cut[left + right] = len(left)
        self._longest_ending = {
            token[-1]: len(token) for token in sorted(self._rank, key=len)
        }
        self._apart: dict[tuple[str, str], bool] = {}
        self._guesses: dict[str, str] = {}

    def encode(self, words: Collection[str]) -> Iterator[tuple[str, list[str]]]:
        """Yield ``(word, tokens)`` for each distinct word. Words must use only alphabet symbols."""
        if len(self._apart) + len(self._guesses) > PAIR_CACHE_SIZE:
            self._apart, self._guesses = {}, {}
        is_compatible = self._apart.get
        transition_cache = self._guesses
        # Last token of each prefix on the path to the current node, indexed by prefix length.
        last_tokens = [""]
        stack = [(0, iter(_build_trie(words).values()))]
        while stack:
            depth, siblings = stack.pop()
            for prefix, children in siblings:
                del last_tokens[depth + 1 :]
                token = last_tokens[depth]
                for end, symbol in enumerate(prefix[depth:], depth + 1):
                    # Only one token is valid here, so a cached one that passes the checks is correct.
                    transition = token + symbol
                    token = transition_cache.get(transition, symbol)
                    start = end - len(token)
                    if prefix[start:end] != token or not is_compatible(
                        (last_tokens[start], token)
                    ):
                        token = transition_cache[transition] = self._last_token(
                            prefix, end, last_tokens
                        )
                    last_tokens.append(token)
                if prefix in words:
                    yield prefix, _backtrack_tokens(last_tokens)
                if children:
                    stack += (depth, siblings), (len(prefix), iter(children.values()))
                    break

    def _last_token(self, word: str, end: int, last_tokens: list[str]) -> str:
        """Return the last token of ``word[:end]``, given the last token of each shorter prefix."""
        for start in range(max(0, end - self._longest_ending[word[end - 1]]), end - 1):
            if (token := word[start:end]) in self._rank:
                if (pair := (last_tokens[start], token)) not in self._apart:
                    self._apart[pair] = not start or self._stay_apart(*pair)
                if self._apart[pair]:
                    return token
        self._apart[last_tokens[end - 1], word[end - 1]] = True
        return word[end - 1]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether two tokens are compatible: ``left + right`` encodes to the same pair.

        Undoes their merges in reverse order, looking for an earlier merge across the boundary.
        """
        ranks, split_points = self._rank, self._cut
        rank_limit = math.inf
        while True:
            merged = left + right
            if (
                merged in split_points
                and split_points[merged] == len(left)
                and ranks[merged] < rank_limit
            ):
                return False
            left_rank, right_rank = ranks[left], ranks[right]
            if left_rank > right_rank:
                rank_limit = left_rank
                left = left[split_points[left] :]
            elif right_rank > _BASE_TOKEN_RANK:
                # When the same merge matches at two positions, the leftmost is applied first.
                rank_limit = right_rank + 1
                right = right[: split_points[right]]
            else:
                return True


def _build_trie(words: Iterable[str]) -> Branches:
    root: Branches = {}
    for word in words:
        branches, depth = root, 0
        while depth < len(word):
            symbol = word[depth]
            if symbol not in branches:
                branches[symbol] = word, {}
                break
            prefix, children = branches[symbol]
            if not word.startswith(prefix):
                while depth < len(word) and word[depth] == prefix[depth]:
                    depth += 1
                prefix, children = word[:depth], {prefix[depth]: (prefix, children)}
                branches[symbol] = prefix, children
            branches, depth = children, len(prefix)
    return root


def _backtrack_tokens(last_tokens: list[str]) -> list[str]:
    tokens, end = [], len(last_tokens) - 1
    while end:
        tokens.append(token := last_tokens[end])
        end -= len(token)
    return tokens[::-1]
