"""Byte-pair encoding (BPE) by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). So among the
tokens matching the end of a prefix, exactly one can follow the last token of the preceding prefix.
The prefix table stores this last token for each byte, representing the encodings of all prefixes
at once. No entry depends on later bytes of the same piece.
"""

from __future__ import annotations

from array import array
from collections.abc import Mapping, Sequence
from itertools import accumulate
from os.path import commonprefix

import ahocorasick
import numpy as np
import pyarrow as pa

from settlebook.llm.common.splitting import compile_split_pattern
from settlebook.llm.common.vocabulary import (
    SPLIT_PATTERN,
    Memo,
    encode_by_word,
    kept_while_in_use,
    parse_ranks,
)

_ID_BITS = 32


class PrefixEncoder:
    """A rank-based BPE encoder that encodes each match of ``pattern`` (a piece) independently.

    The pattern's letter and digit classes depend on the Unicode version used by ``regex``.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for each byte")
        self._ranks = ranks
        self._split = compile_split_pattern(pattern).findall
        # Reserve the id after the highest rank as a zero-length start-of-piece sentinel.
        self._start = max(ranks.values()) + 1
        self.tokens = [b""] * (self._start + 1)
        self._endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.tokens[rank] = token
            self._endings.add_word(
                token.decode("latin-1"), (rank, len(token), rank << _ID_BITS)
            )
        self._endings.make_automaton()
        self._sizes = list(map(len, self.tokens))
        self._may_follow = Memo(self._is_valid_pair, 48 << 20)
        self._encoded = Memo(self._encode_word, 96 << 20)
        # The default pattern splits at every word boundary and never re-splits its own matches.
        self._is_by_word = pattern == SPLIT_PATTERN

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the concatenated token ids and per-text offsets."""
        if self._is_by_word:
            return encode_by_word(texts, self._encoded.__getitem__)
        return encode_by_word(
            texts, lambda text: self._joined(self._split(text.decode())), False
        )

    def table(self, text: str) -> list[int]:
        """Build the prefix table: for each byte, the last token of the piece prefix ending there."""
        return [
            token
            for piece in self._split(text)
            for token in self.extend(piece.encode())
        ]

    def extend(self, piece: bytes, prefix_table: Sequence[int] = ()) -> list[int]:
        """Build the table for ``piece``, resuming from the table of one of its prefixes."""
        table = [self._start, *prefix_table]
        valid_pairs = self._may_follow
        pos = len(prefix_table)
        for end, (token, size, shifted_id) in self._endings.iter(
            piece.decode("latin-1")
        ):
            if end == pos and valid_pairs[shifted_id | table[-size]]:
                table.append(token)
                pos += 1
        # A piece in the vocabulary encodes as a single token, even if no merges produce it.
        table[-1] = self._ranks.get(piece, table[-1])
        return table[1:]

    def ids(self, table: Sequence[int]) -> list[int]:
        """Recover the token ids by backtracking from the end of a prefix table."""
        ids, sizes, end = [], self._sizes, len(table) - 1
        while end >= 0:
            ids.append(token := table[end])
            end -= sizes[token]
        return ids[::-1]

    def update(self, old: str, table: Sequence[int], new: str) -> tuple[list[int], int]:
        """Derive the table for ``new`` from the table for ``old``.

        Returns the new table and the number of recomputed entries. Entries are reused for pieces
        before and after the edit, and for the unchanged prefix of the first edited piece.
        """
        old_pieces, new_pieces = (
            [piece.encode() for piece in self._split(text)] for text in (old, new)
        )
        prefix_len = len(commonprefix([old_pieces, new_pieces]))
        suffix_len = len(
            commonprefix([old_pieces[prefix_len:][::-1], new_pieces[prefix_len:][::-1]])
        )
        offsets = [0, *accumulate(map(len, old_pieces))]
        result = list(table[: offsets[prefix_len]])
        num_computed = 0
        old_piece = b"".join(old_pieces[prefix_len : prefix_len + 1])
        for piece in new_pieces[prefix_len : len(new_pieces) - suffix_len]:
            num_reused = len(commonprefix([old_piece[:-1], piece]))
            result += self.extend(piece, table[len(result) : len(result) + num_reused])
            num_computed += len(piece) - num_reused
            old_piece = b""
        return [*result, *table[offsets[len(old_pieces) - suffix_len] :]], num_computed

    def _joined(self, pieces: Sequence[str]) -> bytes:
        return b"".join([self._encoded[piece.encode()] for piece in pieces])

    def _encode_word(self, word: bytes) -> bytes:
        if self._is_by_word and len(pieces := self._split(word.decode())) > 1:
            return self._joined(pieces)
        return array("i", self.ids(self.extend(word))).tobytes()

    def _is_valid_pair(self, pair: int) -> bool:
        """Check whether merging a token pair's bytes, lowest rank first, yields the same pair."""
        right, left = (self.tokens[token] for token in divmod(pair, 1 << _ID_BITS))
        data = left + right
        get_rank = self._ranks.get
        no_rank = self._start
        bounds = list(range(len(data) + 1))
        while len(left) in bounds:
            ranks = [
                get_rank(data[start:end], no_rank)
                for start, end in zip(bounds, bounds[2:])
            ]
            if (min_rank := min(ranks, default=no_rank)) == no_rank:
                return len(bounds) == (3 if left else 2)
            del bounds[ranks.index(min_rank) + 1]
        return False


@kept_while_in_use
def load_encoder(rank_file: bytes, pattern: str) -> PrefixEncoder:
    """Load an encoder from the contents of a rank file."""
    return PrefixEncoder(parse_ranks(rank_file), pattern)
