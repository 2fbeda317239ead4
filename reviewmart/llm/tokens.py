"""Token ids of many texts at once, as one flat array.

Tokenizers spend most of their time on words that they have seen before. Here a
text is cut into parts that no token crosses, each a word with the white space
before it. Every part is tokenised once and then looked up by its fingerprint,
for a whole batch of texts in a few array operations.
"""

from __future__ import annotations

import functools
import os
import re
from itertools import chain

import numpy as np

from reviewmart.llm.arrays import WHITESPACE, Fingerprints, Texts, byte_codes

_SPACE = 0x20
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: A word that a byte-level tokenizer never splits before it merges.
_WORD = re.compile(rb" ?[A-Za-z]+")
#: Parts and token ids that a table keeps at most; it starts anew beyond them.
_TABLE_PARTS, _TABLE_IDS = 500_000, 4_000_000
#: Longer parts are rarely words, and are tokenised wherever they occur.
_LONGEST_KEPT = 64


def _after_visible(data: np.ndarray) -> np.ndarray:
    """For each byte, whether a character other than white space ends before it.
    False where that is in doubt, as some white space is beyond ASCII."""
    after = np.zeros(len(data) + 4, bool)
    after[1 : len(data) + 1] = (data > 0x20) & (data < 0x7F)
    for length, low, high in ((2, 0xC3, 0xDF), (3, 0xE4, 0xEF), (4, 0xF0, 0xF4)):
        after[np.flatnonzero((data >= low) & (data <= high)) + length] = True
    return after[: len(data)]


def ragged(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...`` for ``count[i]`` numbers, one i after the other."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + count, count)


class TokenTable:
    """Token ids by part, looked up by fingerprint. Memory stays bounded."""

    def __init__(self) -> None:
        self._clear()

    def _clear(self) -> None:
        self._keys, self._first = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._count, self._ids, self._used = np.empty(0, np.int64), np.empty(1 << 16, np.uint32), 0

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """For each byte, whether no token holds both it and the byte before."""
        raise NotImplementedError

    def encode(self, parts: list[bytes]) -> list[list[int]]:
        """The ids of each part."""
        raise NotImplementedError

    def _store(self, found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Append ids to the flat array; where those of each part begin, and how many they are."""
        count = np.fromiter(map(len, found), np.int64, len(found))
        total = int(count.sum())
        if self._used + total > len(self._ids):
            self._ids = np.concatenate([self._ids[: self._used], np.empty(max(total, self._used), np.uint32)])
        self._ids[self._used : self._used + total] = np.fromiter(chain.from_iterable(found), np.uint32, total)
        first = self._used + np.cumsum(count) - count
        self._used += total
        return first, count

    def ids(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where those of each text begin, with their total at the end."""
        cuts = self.cuts(texts.data)
        cuts[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
        start = np.flatnonzero(cuts)
        end = np.append(start[1:], len(texts.data))
        keys = Fingerprints(byte_codes(texts.data)).spans(start, end)
        if len(self._keys) > _TABLE_PARTS or self._used > _TABLE_IDS:
            self._clear()
        new = np.flatnonzero(self._missing(keys))
        if len(new):
            fresh, at = np.unique(keys[new], return_index=True)
            at = new[at]
            data = texts.data.tobytes()
            first, count = self._store(self.encode([data[a:b] for a, b in zip(start[at].tolist(), end[at].tolist(), strict=True)]))
            place = np.searchsorted(self._keys, fresh)
            self._keys = np.insert(self._keys, place, fresh)
            self._first = np.insert(self._first, place, first)
            self._count = np.insert(self._count, place, count)
        at = np.searchsorted(self._keys, keys)
        count = self._count[at]
        ids = self._ids[ragged(self._first[at], count)]
        sums = np.concatenate([[0], np.cumsum(count)])
        offsets = sums[np.searchsorted(start, texts.offsets)]
        if len(new) and (long := end[new] - start[new] > _LONGEST_KEPT).any():
            keep = ~np.isin(self._keys, keys[new[long]])
            self._keys, self._first, self._count = self._keys[keep], self._first[keep], self._count[keep]
        return ids, offsets

    def _missing(self, keys: np.ndarray) -> np.ndarray:
        if not len(self._keys):
            return np.ones(len(keys), bool)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return self._keys[at] != keys


class ByteTokens(TokenTable):
    """Ids of a byte-level tokenizer file. With ``plain``, the strings of special
    tokens inside texts are ordinary text."""

    def __init__(self, path: str, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain
        self._model, self.size = self._tokenizer.model, self._tokenizer.get_vocab_size()
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._special = [] if plain else [token.content.encode() for token in added]

    def spellings(self) -> list[bytes]:
        """The bytes that each id stands for. The vocabulary writes every byte as a
        visible character: itself if it is one in Latin-1, else the next free one from 256 on."""
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        letters = visible + [b for b in range(256) if b not in visible]
        byte = {chr(b if i < len(visible) else 256 + i - len(visible)): b for i, b in enumerate(letters)}
        tokens = [self._tokenizer.id_to_token(i) or "" for i in range(self.size)]
        return [bytes(map(byte.__getitem__, t)) if all(c in byte for c in t) else t.encode() for t in tokens]

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """White space after other text, and whatever follows a letter without being one."""
        letter = _LETTER[data]
        cuts = ~WHITESPACE[data] & _after_visible(data)
        cuts[1:] |= letter[:-1] & ~letter[1:] & (data[1:] < 0x80)
        raw = data.tobytes() if self._special else b""
        for content in self._special:
            at = raw.find(content)
            while at >= 0:
                cuts[at + 1 : at + len(content)] = False
                at = raw.find(content, at + len(content))
        return cuts

    def encode(self, parts: list[bytes]) -> list[list[int]]:
        """Single words skip the search for special tokens and word borders,
        which takes most of the time."""
        found: list[list[int]] = [[]] * len(parts)
        rest = []
        for i, part in enumerate(parts):
            if _WORD.fullmatch(part):
                found[i] = [token.id for token in self._model.tokenize(part.decode().replace(" ", "\u0120"))]
            else:
                rest.append(i)
        encoded = self._tokenizer.encode_batch_fast([parts[i].decode() for i in rest], add_special_tokens=False)
        for i, some in zip(rest, encoded, strict=True):
            found[i] = some.ids
        return found


class PieceTokens(TokenTable):
    """Ids of a piece tokenizer file, which puts a space before each text. The
    texts given here start with that space already."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.pieces = SentencePieceProcessor(model_file=path)
        self._space = self.pieces.piece_to_id("\u2581")

    def spellings(self) -> list[bytes]:
        """The bytes that each id stands for."""
        tokens = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        return [bytes([int(t[1:-1], 16)]) if self.pieces.is_byte(i) else t.replace("\u2581", " ").encode()
                for i, t in enumerate(tokens)]

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Spaces after other text: pieces hold a space only in front."""
        return (data == _SPACE) & _after_visible(data)

    def encode(self, parts: list[bytes]) -> list[list[int]]:
        found = self.pieces.encode([part[1:].decode() for part in parts], num_threads=1)
        return [ids or [self._space] for ids in found]


@functools.cache
def byte_tokens(path: str, plain: bool = False) -> ByteTokens:
    """One table for all tasks of a Python worker, with the parts it has kept."""
    return ByteTokens(path, plain)


@functools.cache
def piece_tokens(path: str) -> PieceTokens:
    return PieceTokens(path)
