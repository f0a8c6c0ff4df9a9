"""Run two tokenizers in the same task: a byte-level BPE (A) and a SentencePiece model (B)."""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from settlebook.llm.common.arrays import (
    binary_array,
    chunks,
    flatten_binary,
    flatten_lists,
    lengths_to_offsets,
)
from settlebook.llm.common.vocabulary import kept_while_in_use

_WORDS_PER_CALL = 2048
_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32


def _byte_mask(members: bytes | range) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_BLANK = _byte_mask(b" \t\r\n")
_IS_MARK = _byte_mask(b".,;:!?")
_IS_GRAPHIC = _byte_mask(range(0x21, 0x7F))
_IS_LETTER = _byte_mask(range(ord("a"), ord("z") + 1))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_WHITESPACE_MASK = _byte_mask(b"\x80\x81\x9a\xc2")


class TokenIds(NamedTuple):
    """Concatenated token ids for a batch of texts, with the offset of each text."""

    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Vocabularies:
    """Token bytes for A and B, and a map from each A id to the B id with the same bytes, or -1."""

    a_tokens: pa.Array
    b_tokens: pa.Array
    identity: np.ndarray

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(max(len(self.a_tokens), len(self.b_tokens)) - 1)

    def pack(self, ids: TokenIds) -> pa.Array:
        """Pack each text's token ids into one binary value."""
        data = ids.values.astype(self.id_type, copy=False).view(np.uint8)
        return binary_array(data, ids.offsets * self.id_type.itemsize)

    def unpack(self, packed: pa.Array) -> TokenIds:
        """Unpack binary values produced by ``pack`` into token ids."""
        data, offsets = flatten_binary(packed)
        return TokenIds(data.view(self.id_type), offsets // self.id_type.itemsize)


def _byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """Return the raw bytes of each token, indexed by id.

    The vocabulary stores printable bytes as is and maps the rest to code points from U+0100 up.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    byte_decoder = dict(enumerate(sorted({*range(256)} - {*printable}), 256))
    vocab = tokenizer.get_vocab()
    tokens = [b""] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        tokens[token_id] = token.translate(byte_decoder).encode("latin-1", "replace")
    return tokens


def _sentencepiece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    def id_to_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        is_text = not (model.is_control(token_id) or model.is_unknown(token_id))
        return piece.replace("\u2581", " ").encode() if is_text else b""

    return [id_to_bytes(token_id) for token_id in range(model.vocab_size())]


class TokenizerPair:
    """Encodes texts with both tokenizers, tokenizing each distinct word only once.

    Texts are split into words only where the split cannot change either tokenizer's output. If
    their definitions do not guarantee such boundaries, both receive whole texts.
    """

    def __init__(self, a_definition: bytes, b_model: bytes):
        self._a = Tokenizer.from_str(a_definition.decode())
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_proto=b_model)
        self._known: dict[bytes, bytes] = {}

        a_tokens = _byte_level_tokens(self._a)
        b_tokens = _sentencepiece_tokens(self._b)
        # B uses byte fallback only when it has no regular piece, so regular pieces take precedence.
        sorted_ids = sorted(range(len(b_tokens)), key=self._b.is_byte, reverse=True)
        b_ids = {
            b_tokens[token_id]: token_id
            for token_id in sorted_ids
            if b_tokens[token_id]
        }
        a_to_b = np.array([b_ids.get(token, -1) for token in a_tokens], np.int32)
        self.vocabularies = Vocabularies(pa.array(a_tokens), pa.array(b_tokens), a_to_b)

        self._in_one_piece = np.zeros((256, 256), bool)
        for bigram in {pair for token in b_tokens for pair in zip(token, token[1:])}:
            self._in_one_piece[bigram] = True
        self.by_word = (
            _uses_byte_level_split(json.loads(a_definition)) and self._b_is_local()
        )

    def _b_is_local(self) -> bool:
        sample = " A  \ufb01 e\u0301\t\n "
        preserves_text = self._b.normalize(sample) == f" {sample}".replace(
            " ", "\u2581"
        )
        return preserves_text and not self._in_one_piece[ord("\n")].any()

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Encode each UTF-8 text with a prefix space and return the packed A ids and B ids.

        A text gets no ids if it is empty or fails to round-trip through either tokenizer.
        """
        data, offsets = flatten_binary(texts)
        lengths = np.diff(offsets)
        data = np.insert(data, offsets[:-1][lengths > 0], ord(" "))
        offsets = lengths_to_offsets(lengths + (lengths > 0))
        word_offsets = self._cuts(data, offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        entries = self._entries(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )

        # Entry layout: byte length of the word's A ids, then the A ids, then the B ids.
        entry_data, ends = flatten_binary(pa.array(entries, pa.large_binary()))
        a_sizes = entry_data[ends[:-1, None] + np.arange(4)].view("<i4").ravel()
        field_starts = np.stack(
            [ends[:-1], ends[:-1] + 4, ends[:-1] + 4 + a_sizes], axis=1
        )
        fields = binary_array(entry_data, np.append(field_starts, ends[-1]))

        word_idx, text_offsets = words.indices.to_numpy(), np.searchsorted(
            word_offsets, offsets
        )
        is_lossless = (
            np.diff(lengths_to_offsets(a_sizes[word_idx] == 0)[text_offsets]) == 0
        )
        word_idx = word_idx[np.repeat(is_lossless, np.diff(text_offsets))]
        text_offsets = lengths_to_offsets(np.diff(text_offsets) * is_lossless)
        encodings = (
            flatten_binary(fields.take(3 * word_idx + field)) for field in (1, 2)
        )
        return [binary_array(ids, starts[text_offsets]) for ids, starts in encodings]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of word boundaries.

        Splits where whitespace begins or punctuation follows a letter, unless the bytes on either
        side are adjacent in one of B's pieces.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.by_word:
            candidates = np.flatnonzero((_IS_BLANK | _IS_MARK).take(data[2:])) + 2
            prev2 = data[candidates - 2]
            prev = data[candidates - 1]
            curr = data[candidates]
            is_non_space = (
                _IS_GRAPHIC[prev] | (prev > 0x7F) & ~_MULTIBYTE_WHITESPACE_MASK[prev2]
            )
            a_splits = np.where(_IS_BLANK[curr], is_non_space, _IS_LETTER[prev])
            is_boundary[candidates] = a_splits & ~self._in_one_piece[prev, curr]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _entries(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > _REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._known = dict(islice(self._known.items(), _REMEMBERED_WORDS * 3 // 4))
        entries = list(map(self._known.get, words))
        cache_misses = [i for i, entry in enumerate(entries) if entry is None]
        for chunk in chunks(len(cache_misses), _WORDS_PER_CALL):
            uncached = [words[i] for i in cache_misses[chunk]]
            for i, word, entry in zip(
                cache_misses[chunk], uncached, self._ask(uncached)
            ):
                entries[i] = entry
                if len(word) <= _MAX_CACHED_WORD_BYTES:
                    self._known[word] = entry
        return entries

    def _ask(self, words: list[bytes]) -> list[bytes]:
        """Tokenize words into cache entries. A word that does not round-trip gets no ids."""
        texts = [word.decode(errors="replace") for word in words]
        vocab = self.vocabularies
        a = self._a_ids(texts)
        b = self._b_ids(texts)
        expected = pa.array(words)
        is_lossless = pc.and_(
            _decodes_to_texts(vocab.a_tokens, a, expected),
            _decodes_to_texts(vocab.b_tokens, b, expected),
        )
        a_sizes = (np.diff(a.offsets) * vocab.id_type.itemsize).astype("<i4")
        headers = binary_array(a_sizes.view(np.uint8), 4 * np.arange(len(words) + 1))
        entries = pc.binary_join_element_wise(
            headers, vocab.pack(a), vocab.pack(b), b""
        )
        return (
            pc.if_else(is_lossless, entries, bytes(4))
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _a_ids(self, words: list[str]) -> TokenIds:
        encoded = self._a.encode(words, is_pretokenized=True, add_special_tokens=False)
        starts = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
        return TokenIds(np.array(encoded.ids, np.int32), starts)

    def _b_ids(self, words: list[str]) -> TokenIds:
        """Encode words with B, compensating for the prefix space it adds.

        For a word with no leading space, a newline isolates the prefix so its ids can be dropped.
        """
        has_space = [word[0] == " " != word for word in words]
        inputs = [
            word[1:] if spaced else f"\n{word}"
            for word, spaced in zip(words, has_space)
        ]
        prefix_len = len(self._b.encode("\n"))
        encoded = self._b.encode(inputs, num_threads=1)
        trimmed = [
            ids if spaced else ids[prefix_len:]
            for ids, spaced in zip(encoded, has_space)
        ]
        return TokenIds(*flatten_lists(pa.array(trimmed, pa.list_(pa.int32()))))


def _uses_byte_level_split(definition: dict) -> bool:
    """Return whether A applies the standard byte-level split pattern to unmodified text."""
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    return (
        expected.items() <= (definition["pre_tokenizer"] or {}).items()
        and not definition["normalizer"]
        and all(token["special"] for token in definition["added_tokens"])
    )


def _decodes_to_texts(tokens: pa.Array, ids: TokenIds, texts: pa.Array) -> pa.Array:
    data, starts = flatten_binary(tokens.take(ids.values))
    return pc.equal(binary_array(data, starts[ids.offsets]), texts)


@kept_while_in_use
def load_pair(a_definition: bytes, b_model: bytes) -> TokenizerPair:
    """Load a tokenizer pair from the contents of two files, cached on the worker across tasks."""
    return TokenizerPair(a_definition, b_model)
