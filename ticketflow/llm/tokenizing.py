"""Fast use of a public tokenizer inside Spark tasks.

The vocabularies used here never merge across a space that stands between two
other characters, nor between a word and the full stop or comma after it. So a
text can be cut there and each distinct piece encoded once. Words repeat far
more often than texts, which saves most of the encoding work. The cache of
pieces is bounded and lives as long as the Python worker.
"""

from __future__ import annotations

import functools
import os
import unicodedata

import numpy as np

#: A cache holds about so many pieces at most and is emptied beyond that.
CACHED_PIECES = 600_000
#: A piece longer than this sends its text to the tokenizer as a whole.
LONGEST_PIECE = 200
#: Stands between pieces that are encoded together; no merge contains it.
MARK = "\x01"
PIECES_PER_CALL = 400


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _load(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per Spark task
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class _Pieces:
    """Cached token ids of pieces, as little-endian 32-bit integers."""

    joint = MARK

    def __init__(self, path: str):
        self.tokenizer = _load(path)
        self.cache: dict[str, bytes | None] = {}
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        assert len(self.mark) == 1, "the mark must be one token"

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def spelled(self, piece: str) -> str:
        """A piece as it stands in a text after its first word."""
        return piece

    def regular(self, piece: str) -> bool:
        return len(piece) <= LONGEST_PIECE and MARK not in piece

    def learn(self, pieces: set[str]) -> None:
        """Encode new pieces in a few calls; those that need their text get None."""
        cache = self.cache
        cut = {p: p[:-1] for p in pieces if p[-1:] in (".", ",") and p[:-1].isalpha()}
        plain = [p for p in {cut.get(p, p) for p in pieces} if p not in cache]
        odd = {p for p in plain if not (p.isalnum() and len(p) <= LONGEST_PIECE or self.regular(p))}
        if odd:
            cache.update(dict.fromkeys(odd))
            plain = [p for p in plain if p not in odd]
        groups = [plain[i : i + PIECES_PER_CALL] for i in range(0, len(plain), PIECES_PER_CALL)]
        texts = [self.joint.join(map(self.spelled, g)) for g in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = [*(np.flatnonzero(ids == self.mark[0]) * 4).tolist(), 4 * len(ids)]
            data, start = ids.tobytes(), 0
            for piece, end in zip(group, ends, strict=True):
                cache[piece] = data[start:end]
                start = end + 4
        for piece, stem in cut.items():
            ids = cache[stem]
            cache[piece] = None if ids is None else ids + self.ends[piece[-1]]

    @functools.cached_property
    def ends(self) -> dict[str, bytes]:
        return {x: self.whole(x) for x in ".,"}

    def ids_of(self, pieces: list[str]) -> list[bytes | None]:
        found = list(map(self.cache.get, pieces))
        if None in found:
            self.learn({p for p, ids in zip(pieces, found) if ids is None})
            cache = self.cache
            found = [cache[p] if ids is None else ids for p, ids in zip(pieces, found)]
            if len(cache) > CACHED_PIECES:
                self.cache = {}
        return found


class SpacedTokens(_Pieces):
    """Token ids under a byte-level vocabulary whose words begin with their space."""

    def spelled(self, piece: str) -> str:
        return " " + piece

    def regular(self, piece: str) -> bool:
        # Next to a space, white space of any kind may join it in one token.
        return super().regular(piece) and bool(piece) and not (piece[0].isspace() or piece[-1].isspace())

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit token ids of a whole text."""
        first, _, rest = text.partition(" ")
        if not rest or first[-1:].isspace() or not first:
            return self.whole(text)
        found = self.ids_of(rest.split(" "))
        return self.whole(text) if None in found else self.whole(first) + b"".join(found)


class WordTokens(_Pieces):
    """Token ids under a lower-case vocabulary that drops white space."""

    joint = f" {MARK} "

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit token ids of a whole text."""
        lower = text.lower()
        # Special tokens are told by their case, and accents join their letter before it is lower-cased.
        if "<|" in text or not unicodedata.is_normalized("NFC", lower):
            return self.whole(text)
        if "Σ" not in text:  # the one letter whose lower case depends on its neighbours
            text = lower
        found = self.ids_of(text.replace("\n", " ").split(" "))
        return self.whole(text) if None in found else b"".join(found)


@functools.lru_cache(maxsize=2)
def spaced_tokens(path: str) -> SpacedTokens:
    """One encoder per Python worker and vocabulary, kept between tasks."""
    return SpacedTokens(path)


@functools.lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """One encoder per Python worker and vocabulary, kept between tasks."""
    return WordTokens(path)
