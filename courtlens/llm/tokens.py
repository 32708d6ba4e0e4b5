"""Token ids of whole texts, word by word.

Running a tokenizer over every occurrence of every word is the dearest part of preparing training
data.  The vocabularies used here never merge symbols across a space, so a text's ids are those of
its words, one after another.  ``WordIds`` cuts a block of texts into words with array operations,
looks the words up by a 64-bit hash, and asks the tokenizer only for words it has not met.  Tests
compare the result with the tokenizer library's own.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np

from courtlens.llm.shingles import place_weights

# Characters of text handled at once, and words remembered by a Python worker (about 30 bytes each).
BLOCK_CHARS = 2_000_000
WORDS_KEPT = 6_000_000

_START = 0xFF  # stands before each text of a block; UTF-8 never uses this byte
_BREAKS = np.isin(np.arange(256), [0x20, 0x0A, _START])
_POINTS = np.isin(np.arange(256), [ord(c) for c in ".,!?;:"])
_ALPHA = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_MIX = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 257, dtype=np.uint64) * 2 + 1
_BYTE_MIX, _STEP = _MIX[:256], _MIX[256]

# Unions of the byte-level tokenizer's own pre-tokens, and characters only Python's \s covers.
_PIECES = re.compile(r" ?\S+|\s+(?!\S)|\s")
_SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies: printable Latin-1
    characters stand for themselves, the others take the code points from 256 on, in order."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(own)]
    return {**{b: chr(b) for b in own}, **{b: chr(256 + i) for i, b in enumerate(rest)}}


_LETTERS = byte_letters()
_SPACE = _LETTERS[0x20]
_SIGNS = "!#$%&()*,-./:;<=>?@[]^_{|}~"  # white space, letters, digits and quotes are none


def in_byte_letters(text: str) -> str:
    """``text`` in the alphabet of byte-level vocabularies."""
    return text if text.isascii() and text.isalpha() else text.encode().decode("latin-1").translate(_LETTERS)


def plain_word(word: str) -> bool:
    """Letters of Latin-1 only: one pre-token, whatever stands around it."""
    return word.isalpha() and (word.isascii() or max(word) < "Ā")


class WordIds:
    """Ids of texts by way of the ids of their words.

    ``piece`` encodes any string, ``letters`` one run of letters written in byte letters.  With
    ``spaced``, a leading space belongs to its word and runs of white space have ids of their own;
    else the vocabulary lower-cases and drops white space.
    """

    def __init__(self, piece: Callable[[str], list[int]], letters: Callable[[str], list[int]],
                 spaced: bool = True, kept: int = WORDS_KEPT):
        self.piece, self.letters, self.spaced, self.kept = piece, letters, spaced, kept
        self._forget()

    def _forget(self) -> None:
        self.bits, self.words, self.used = 16, 0, 0
        self.signs: dict[str, list[int]] = {}
        self.keys = np.zeros(1 << self.bits, np.uint64)  # open addressing; 0: free
        self.at = np.zeros(1 << self.bits, np.int32)
        self.first = np.zeros(1 << 14, np.int64)  # of each word: its first id in ids, and how many
        self.count = np.zeros(1 << 14, np.int32)  # -1: the text must be cut another way
        self.ids = np.zeros(1 << 16, np.uint32)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        block, size = [], 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size >= BLOCK_CHARS:
                yield from self._block(block)
                block, size = [], 0
        yield from self._block(block)

    def _block(self, texts: list[str]) -> Iterator[np.ndarray]:
        if not texts:
            return
        raw = b"\xff" + b"\xff".join(t.encode("utf-8", "replace") for t in texts)
        data = np.frombuffer(raw, np.uint8)
        breaks = _BREAKS[data]
        # A point between a letter and a break is a word of its own.
        breaks[1:-1] |= _POINTS[data[1:-1]] & _ALPHA[data[:-2]] & breaks[2:]
        starts = np.flatnonzero(breaks)
        hashes = self._hashes(data, starts)
        word = self._find(hashes)
        new = np.flatnonzero(word < 0)
        if len(new):
            if self.words + len(new) > self.kept:
                self._forget()
                new = np.arange(len(hashes))
            ends = np.append(starts[1:], len(data))
            _, once = np.unique(hashes[new], return_index=True)
            once = new[np.sort(once)]
            self._add(hashes[once], [self._word(raw[s:e]) for s, e in zip(starts[once].tolist(), ends[once].tolist())])
            word[new] = self._find(hashes[new])
        count = self.count[word]
        odd = count < 0
        count = np.where(odd, 0, count)
        end = np.cumsum(count, dtype=np.int64)
        ids = self.ids[np.repeat(self.first[word] - end + count, count) + np.arange(end[-1])]
        text_at = np.flatnonzero(data[starts] == _START)
        from_id = np.append((end - count)[text_at], end[-1]).tolist()
        cut_anew = np.logical_or.reduceat(odd, text_at).tolist() if odd.any() else [False] * len(texts)
        for i, text in enumerate(texts):
            yield self._by_pieces(text) if cut_anew[i] else ids[from_id[i]:from_id[i + 1]]

    def _hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        length = np.diff(np.append(starts, len(data)))
        place = np.arange(len(data), dtype=np.int32) - np.repeat(starts.astype(np.int32), length)
        mixed = _BYTE_MIX[data] * place_weights(int(length.max()))[place]
        hashes = np.add.reduceat(mixed, starts)
        hashes ^= hashes >> np.uint64(32)
        return np.maximum(hashes * _STEP, np.uint64(1))

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, -1 where it is new."""
        slot = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        found = np.full(len(hashes), -1, np.int32)
        todo = np.arange(len(hashes))
        while len(todo):
            here = self.keys[slot]
            hit = here == hashes[todo]
            found[todo[hit]] = self.at[slot[hit]]
            more = ~hit & (here != 0)
            todo, slot = todo[more], (slot[more] + 1) & ((1 << self.bits) - 1)
        return found

    def _place(self, hashes: np.ndarray, words: np.ndarray) -> None:
        slot = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        while len(hashes):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = hashes[free]
            placed = free & (self.keys[slot] == hashes)
            self.at[slot[placed]] = words[placed]
            hashes, words, slot = hashes[~placed], words[~placed], (slot[~placed] + 1) & ((1 << self.bits) - 1)

    def _add(self, hashes: np.ndarray, ids: list[list[int] | None]) -> None:
        words = np.arange(self.words, self.words + len(hashes), dtype=np.int32)
        count = np.array([-1 if x is None else len(x) for x in ids], np.int32)
        flat = np.array([i for x in ids if x for i in x], np.uint32)
        self.words += len(hashes)
        self.ids = _room(self.ids, self.used + len(flat))
        self.first, self.count = _room(self.first, self.words), _room(self.count, self.words)
        own = np.maximum(count, 0)
        self.first[words], self.count[words] = self.used + np.cumsum(own) - own, count
        self.ids[self.used:self.used + len(flat)] = flat
        self.used += len(flat)
        if self.words * 2 > len(self.keys):
            full = self.keys != 0
            keys, at = self.keys[full], self.at[full]
            self.bits = int(self.words * 3).bit_length()
            self.keys, self.at = np.zeros(1 << self.bits, np.uint64), np.zeros(1 << self.bits, np.int32)
            self._place(keys, at)
        self._place(hashes, words)

    def _word(self, raw: bytes) -> list[int] | None:
        """Ids of one word with what stands before it; None if they depend on what follows."""
        text = raw.removeprefix(b"\xff").decode()
        before, word = (text[0], text[1:]) if text[:1] in (" ", "\n") else ("", text)
        if text[-1:].isspace() and self.spaced:
            return None
        core = word.rstrip(_SIGNS)
        if not plain_word(core):
            return self.piece(text) if self.spaced or word else []
        # A run of letters and the signs after it are encoded apart.
        if self.spaced:
            ids = self.letters((_SPACE if before == " " else "") + in_byte_letters(core))
            ids = ids if before != "\n" else [*self._sign_ids("\n"), *ids]
        else:
            ids = self.letters(in_byte_letters(core.lower()))
        return ids if core == word else [*ids, *self._sign_ids(word[len(core):])]

    def _sign_ids(self, signs: str) -> list[int]:
        if signs not in self.signs:
            if len(self.signs) > 100_000:
                self.signs.clear()
            self.signs[signs] = self.piece(signs)
        return self.signs[signs]

    def _by_pieces(self, text: str) -> np.ndarray:
        """Ids of a text with runs of white space, some of which are one id."""
        pieces = [text] if _SEPARATORS.search(text) else _PIECES.findall(text)
        return np.array([i for piece in pieces for i in self._piece_ids(piece)], np.uint32)

    def _piece_ids(self, piece: str) -> list[int]:
        if not piece.isspace():
            word = piece[1:] if piece[0] == " " else piece
            if plain_word(word):
                return self.letters(in_byte_letters(piece))
        return self.piece(piece)


def _room(array: np.ndarray, size: int) -> np.ndarray:
    """``array``, longer by half or more where ``size`` does not fit."""
    return array if size <= len(array) else np.concatenate([array, np.zeros(max(size - len(array), len(array) // 2), array.dtype)])


def library_words(path: str, spaced: bool) -> WordIds:
    """Words encoded by the ``tokenizers`` library with the vocabulary file at ``path``."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model
    return WordIds(lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
                   lambda word: [token.id for token in model.tokenize(word)], spaced)


_KEPT: dict[tuple, WordIds] = {}


def worker_words(make: Callable[..., WordIds], *args) -> WordIds:
    """What ``make(*args)`` returned first in this Python worker, so that its tasks share words."""
    if (make, args) not in _KEPT:
        _KEPT.clear()
        _KEPT[make, args] = make(*args)
    return _KEPT[make, args]
