"""Encode text with the tokenizers library, caching token ids per distinct word."""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from settlebook.llm.common.vocabulary import Memo, encode_by_word, kept_while_in_use

# Normalizer and pre-tokenizer settings for a tokenizer that lowercases text, drops whitespace,
# and encodes each run of letters or punctuation independently.
_WORDWISE_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Latin-1 letters, which the settings above transform one character at a time.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


class WordEncoder:
    """Encoder that matches the library's full-text token ids, without adding special tokens.

    If the tokenizer is known not to merge across whitespace, text is encoded word by word and the
    results are cached. Other tokenizers fall back to encoding the full text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._is_by_word = all(
            config[step] == _WORDWISE_TOKENIZER_CONFIG[step]
            for step in _WORDWISE_TOKENIZER_CONFIG
        ) and all(
            re.fullmatch(r"<[|\w]+>", token["content"])
            for token in config["added_tokens"]
        )
        self._tokenize = self._tokenizer.model.tokenize
        self._words = Memo(self._encode_word, 96 << 20)
        self._letters = Memo(self._prepare_letter, 1 << 20)

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can hold every token id in the vocabulary."""
        return np.min_scalar_type(max(self._tokenizer.get_vocab().values()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts into a flat array of token ids and per-text offsets."""
        if self._is_by_word:
            return encode_by_word(texts, self._words.__getitem__)
        return encode_by_word(texts, self._encode_whole, cut=False)

    def _encode_whole(self, text: bytes) -> bytes:
        ids = self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _encode_word(self, word: bytes) -> bytes:
        if _PLAIN_WORD.fullmatch(text := word.strip().decode()):
            normalized = (
                text.lower() if text.isascii() else text.translate(self._letters)
            )
            return array(
                "I", [token.id for token in self._tokenize(normalized)]
            ).tobytes()
        if word.endswith((b".", b",")) and _PLAIN_WORD.fullmatch(text[:-1]):
            return self._words[word[:-1]] + self._words[word[-1:]]
        if len(parts := word.split()) > 1:
            return b"".join(self._words[b" " + part] for part in parts)
        return self._encode_whole(word)

    def _prepare_letter(self, code_point: int) -> str:
        normalized = self._tokenizer.normalizer.normalize_str(chr(code_point))
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]


@kept_while_in_use
def load_word_encoder(definition: bytes) -> WordEncoder:
    """Load an encoder from the contents of a tokenizer JSON file."""
    return WordEncoder(definition.decode())
