"""BPE encoding and decoding using the vocabulary from a ``tokenizers`` file.

``bpe_trie`` applies the merges, only to the distinct words in each batch that the task hasn't
already cached. No shuffle is required.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from waybill.errors import DefinitionError
from waybill.llm.batches import column, to_list_array, to_valid_utf8, with_arrow_columns
from waybill.llm.bpe_trie import MergeTable
from waybill.llm.words import decode_utf8, encode_utf8

TOKEN_ID_DTYPE = np.dtype("<u4")
REMEMBERED_BYTES = 24 * 2**20

# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = {byte: byte for byte in _PRINTABLE} | {
    0x100 + index: byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}
# Internally, a symbol is chr(byte), or chr(256 + byte) at the end of a word.
_END_OF_WORD_SYMBOLS = {chr(byte): chr(256 + byte) for byte in range(256)}

# Normalizers and word patterns known to process the text on each side of a space independently.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to a tokenizer file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class BpeTokenizer:
    """Byte-level BPE tokenizer with an optional end-of-word suffix.

    The tokenizer file is read once on the driver, so executors don't need access to it. Files with
    unsupported settings are rejected because correct output can't be guaranteed.
    """

    def __init__(self, path: str | Path) -> None:
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(settings)
        model = settings["model"]
        self._suffix = model.get("end_of_word_suffix") or ""
        self._decodes_bytes = settings["decoder"] is not None
        self.special_ids = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        self._splitter = _PreTokenizer(settings, self.special_ids)
        self._id_bytes = {
            self._symbols(t): _pack_token_id(token_id)
            for t, token_id in model["vocab"].items()
        }

        alphabet = [
            *_END_OF_WORD_SYMBOLS,
            *(_END_OF_WORD_SYMBOLS.values() if self._suffix else ()),
        ]
        if not all(symbol in self._id_bytes for symbol in alphabet):
            raise DefinitionError("the vocabulary must have a token for every byte")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            alphabet, (tuple(map(self._symbols, pair)) for pair in pairs)
        )

        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self.special_ids).items()
        }
        self.size = max(id_to_token) + 1
        self._spellings = pa.array(
            [
                self._spelling(id_to_token[i]) if i in id_to_token else None
                for i in range(self.size + 1)
            ]
        )
        self._memory = _EncodingCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special tokens are recognized but never added."""
        pieces, piece_offsets = _pieces(texts)
        pieces = pieces.dictionary_encode()
        encodings = self._memory.recall(
            pieces.dictionary.cast(pa.string()), self._encode_pieces
        )
        data, byte_offsets = encode_utf8(encodings.take(pieces.indices))
        return to_list_array(
            byte_offsets[piece_offsets] // TOKEN_ID_DTYPE.itemsize, data.view("<i4")
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping unknown ids."""
        flat_ids = pc.list_flatten(ids).fill_null(self.size).to_numpy()
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > self.size), self.size, flat_ids)
        )
        offsets = np.append(0, np.cumsum(pc.list_value_length(ids).fill_null(0)))
        if tokens.null_count:
            offsets = np.append(0, np.cumsum(tokens.is_valid()))[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            to_list_array(offsets, tokens), b"" if self._decodes_bytes else b" "
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids for each piece."""
        words_per_piece = list(
            map(self._splitter.words, pieces.to_numpy(zero_copy_only=False))
        )
        get_id_bytes = self._id_bytes.__getitem__
        packed = {
            token_id: _pack_token_id(token_id) for token_id in self.special_ids.values()
        }
        words = set(chain.from_iterable(words_per_piece)) - packed.keys()
        symbols_to_word = {
            self._with_end(word.encode().decode("latin-1")): word for word in words
        }
        for symbols, tokens in self._merges.encode(symbols_to_word):
            packed[symbols_to_word[symbols]] = b"".join(map(get_id_bytes, tokens))
        joined = [
            b"".join(map(packed.__getitem__, piece_words))
            for piece_words in words_per_piece
        ]
        return pa.array(joined, pa.binary())

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_memory": _EncodingCache()}

    def _with_end(self, symbols: str) -> str:
        return (
            symbols[:-1] + _END_OF_WORD_SYMBOLS[symbols[-1]]
            if self._suffix
            else symbols
        )

    def _symbols(self, token: str) -> str:
        stem = token.removesuffix(self._suffix) or token
        symbols = stem.translate(_UNICODE_TO_BYTE)
        return symbols if stem == token else self._with_end(symbols)

    def _spelling(self, token: str) -> bytes:
        if self._decodes_bytes and all(ord(char) in _UNICODE_TO_BYTE for char in token):
            return token.translate(_UNICODE_TO_BYTE).encode("latin-1")
        return token.encode()


class _EncodingCache:
    """Per-process, size-bounded LFU cache of piece encodings, backed by Arrow arrays."""

    def __init__(self) -> None:
        self._pieces = pa.array([], pa.string())
        self._encodings = pa.array([], pa.binary())
        self._times_met = np.zeros(0, np.int32)

    def recall(
        self, pieces: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the encodings of distinct ``pieces``, calling ``encode`` for cache misses."""
        while self._pieces.nbytes + self._encodings.nbytes > REMEMBERED_BYTES:
            self._forget_the_rarest()
        # Look up cached pieces in the input so the hash table is built on the smaller side.
        input_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[hits]] = hits
        new_pieces = pieces.filter(is_miss := cache_indices < 0)
        cache_indices[is_miss] = len(self._pieces) + np.arange(len(new_pieces))
        self._encodings = pa.concat_arrays([self._encodings, encode(new_pieces)])
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._times_met = np.pad(self._times_met, (0, len(new_pieces)))
        self._times_met[cache_indices] += 1
        # Each call reallocates the arrays, and Arrow's pool would otherwise retain the old memory.
        pa.default_memory_pool().release_unused()
        return self._encodings.take(cache_indices)

    def _forget_the_rarest(self) -> None:
        keep_indices = np.argsort(self._times_met, kind="stable")[
            len(self._pieces) // 4 + 1 :
        ]
        self._pieces, self._encodings = self._pieces.take(
            keep_indices
        ), self._encodings.take(keep_indices)
        self._times_met = self._times_met[keep_indices]


class _PreTokenizer:
    """Splits text into special token ids and words that are BPE-encoded independently.

    Latin text behaves the same in every Unicode version, so it takes a regex fast path. Other text
    uses the file's normalizer and pre-tokenizer, which are slower but have their own Unicode tables.
    """

    def __init__(self, settings: dict, special_ids: dict[str, int]) -> None:
        self._special_ids = special_ids
        special_pattern = (
            "|".join(map(re.escape, sorted(special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        self._special = re.compile(f"({special_pattern})")
        self._unusual = re.compile(rf"[^\x00-\u024f]|{special_pattern}")
        self._lowers = {"type": "Lowercase"} in _get_stage_steps(
            settings["normalizer"], "normalizers"
        )
        has_split_step = (
            len(_get_stage_steps(settings["pre_tokenizer"], "pretokenizers")) > 1
        )
        self._pattern = regex.compile(
            _WORD_PATTERN if has_split_step else BYTE_LEVEL_PATTERN
        )
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._settings = json.dumps(
            settings | {"added_tokens": [], "model": empty_model}
        )

    def words(self, piece: str) -> list[str | int]:
        if not self._unusual.search(piece):
            return self._pattern.findall(piece.lower() if self._lowers else piece)
        words: list[str | int] = []
        for part in self._special.split(piece):
            words += (
                [self._special_ids[part]]
                if part in self._special_ids
                else self._cut(part)
            )
        return words

    def _cut(self, text: str) -> list[str]:
        if self._file_steps.normalizer:
            text = self._file_steps.normalizer.normalize_str(text)
        pre_tokens = self._file_steps.pre_tokenizer.pre_tokenize_str(text)
        return [
            word.translate(_UNICODE_TO_BYTE).encode("latin-1").decode()
            for word, _ in pre_tokens
        ]

    @cached_property
    def _file_steps(self) -> Tokenizer:
        return Tokenizer.from_str(self._settings)


def with_token_ids(
    docs: DataFrame, tokenizer: BpeTokenizer, text: str = "text", packed: bool = False
) -> DataFrame:
    """Tokenize each row independently, adding ``token_ids`` and ``n_tokens`` columns.

    Null or empty text yields no tokens. ``token_ids`` is an array, or a binary column of
    little-endian uint32 values if ``packed`` is set.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> dict[str, object]:
        ids = tokenizer_bc.value.encode(texts)
        return {
            "token_ids": _ids_to_bytes(ids) if packed else ids,
            "n_tokens": np.diff(ids.offsets),
        }

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return with_arrow_columns(docs, to_valid_utf8(text), encode, schema)


def with_decoded_text(
    rows: DataFrame, tokenizer: BpeTokenizer, token_ids: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded_text`` column from array or packed token ids. Null ids decode to ''.

    If the tokenizer has no decoder, the raw vocabulary tokens are joined with spaces.
    """
    tokenizer_bc = rows.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(ids: pa.Array) -> dict[str, object]:
        id_lists = ids if pa.types.is_nested(ids.type) else _ids_from_bytes(ids)
        return {"decoded_text": tokenizer_bc.value.decode(id_lists)}

    return with_arrow_columns(rows, column(token_ids), decode, "decoded_text string")


def _pack_token_id(token_id: int) -> bytes:
    return token_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")


def _ids_to_bytes(ids: pa.ListArray) -> pa.Array:
    offsets = ids.offsets.to_numpy().astype(np.int64) * TOKEN_ID_DTYPE.itemsize
    return decode_utf8(ids.values.to_numpy().view(np.uint8), offsets).view(
        pa.large_binary()
    )


def _ids_from_bytes(packed: pa.Array) -> pa.ListArray:
    data, offsets = encode_utf8(packed.fill_null(b""))
    return to_list_array(offsets // TOKEN_ID_DTYPE.itemsize, data.view(TOKEN_ID_DTYPE))


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently encodable pieces; return the pieces and per-text offsets.

    Splits fall between a visible character and a following space, a boundary no word can span.
    """
    data, text_offsets = encode_utf8(texts)
    spaces = np.flatnonzero(data == ord(" "))
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    follows_visible = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[spaces[follows_visible]] = is_split[text_offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return decode_utf8(data, split_offsets), np.searchsorted(
        split_offsets, text_offsets
    )


def _get_stage_steps(stage: dict | None, key: str) -> list[dict]:
    """Return a tokenizer stage's steps. It may be absent, a single step, or a list under ``key``."""
    return stage.get(key, [stage]) if stage else []


def _check_supported(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizers = [
        {name: value for name, value in step.items() if name != "trim_offsets"}
        for step in _get_stage_steps(settings["pre_tokenizer"], "pretokenizers")
    ]
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
    }
    byte_level = {"type": "ByteLevel", "add_prefix_space": False}
    supported_pre_tokenizers = (
        [byte_level | {"use_regex": True}],
        [word_split | {"invert": True}, byte_level | {"use_regex": False}],
    )
    normalizers = _get_stage_steps(settings["normalizer"], "normalizers")
    unsupported = {
        "model": model.get("type") != "BPE"
        or any(
            model.get(x)
            for x in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        "normalizer": any(step not in _NORMALIZERS for step in normalizers),
        "pre_tokenizer": pre_tokenizers not in supported_pre_tokenizers
        or (
            len(pre_tokenizers) == 1
            and any(step["type"] == "Replace" for step in normalizers)
        ),
        "decoder": settings["decoder"] and settings["decoder"]["type"] != "ByteLevel",
        "added_tokens": any(
            " " in token["content"]
            or any(token[flag] for flag in ("single_word", "lstrip", "rstrip"))
            or (token["normalized"] and settings["normalizer"])
            for token in settings["added_tokens"]
        ),
    }
    if sections := [
        name for name, is_unsupported in unsupported.items() if is_unsupported
    ]:
        raise DefinitionError(
            f"the tokenizer file has unsupported settings in {', '.join(sections)}"
        )
