"""Token ids of many texts at once, each different word tokenized only once.

Words repeat far more often than they are new.  A worker process remembers the ids of
the words that it has seen and puts the ids of whole texts together from them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np

#: Different words that a worker process remembers before it starts afresh, and room for ids per word.
MEMORY, IDS_PER_WORD = 120_000, 16
#: New words that are tokenized together.
BLOCK = 200

#: How the byte-level tokenizers cut a text before they merge bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: What a SentencePiece model has in place of a space.
MARK = "▁"

# A space with white space on both sides, or at an end, belongs to a longer token; any other starts one.
_JOINED = re.compile(r"^ | $| (?= )| (?<=\s )(?=\s)")
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")


class Encoder:
    """Ids of words as they are behind a space.

    ``encode`` gives the ids of a text behind a space, ``names`` the bytes of every id.  No
    token may hold a space behind other characters.
    """

    def __init__(self, encode: Callable[[str], list[int]], names: list[bytes]):
        self.encode, self.names = encode, names
        self.starts_word = np.fromiter((n[:1] == b" " for n in names), bool, len(names))

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` end to end, and how many each has."""
        ids, sizes = [], []
        for low in range(0, len(words), BLOCK):
            block = words[low : low + BLOCK]
            # Words without white space at their ends don't change each other's tokens.
            found = np.array(self.encode(" ".join(block)) if all(w and w.strip() == w for w in block) else [], np.int32)
            starts = np.flatnonzero(self.starts_word[found])
            if len(starts) == len(block):
                ids.append(found)
                sizes.append(np.diff(starts, append=len(found)))
            else:
                each = [self.encode(w) for w in block]
                ids.append(np.fromiter(chain.from_iterable(each), np.int32))
                sizes.append(np.fromiter(map(len, each), np.int64))
        return np.concatenate(ids), np.concatenate(sizes)


class Ids:
    """Ids of words in the order in which they were learnt."""

    def __init__(self):
        self.flat, self.bounds, self.n = np.zeros(1 << 16, np.int32), np.zeros(1 << 12, np.int64), 0

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        first, last = self.bounds[self.n], self.n + len(sizes)
        while len(self.bounds) <= last:
            self.bounds = np.concatenate((self.bounds, np.zeros_like(self.bounds)))
        while len(self.flat) < first + len(ids):
            self.flat = np.concatenate((self.flat, np.zeros_like(self.flat)))
        self.flat[first : first + len(ids)] = ids
        self.bounds[self.n + 1 : last + 1] = first + np.cumsum(sizes)
        self.n = last

    def of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words at ``places`` end to end, and the bounds of each word."""
        starts, lengths = self.bounds[places], self.bounds[places + 1] - self.bounds[places]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        return self.flat[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])], ends


def _split(text: str) -> list[str]:
    if not text:
        return []
    if MARK in text:
        return [text]
    return _BETWEEN.split(text) if _JOINED.search(text) else text.split(" ")


class WordIds:
    """One or more tokenizers behind a common memory of words."""

    def __init__(self, *encoders: Encoder, memory: int = MEMORY):
        self.encoders, self.memory = encoders, memory
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = [Ids() for _ in self.encoders]

    def __call__(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """By encoder, the ids of all ``texts`` (each behind a space) end to end and the bounds of each text; an empty text has none."""
        if len(self.places) > self.memory or any(len(ids.flat) > IDS_PER_WORD * self.memory for ids in self.ids):
            self.forget()
        words = [_split(text) for text in texts]
        new = list(set(chain.from_iterable(words)).difference(self.places))
        if new:
            for encoder, ids in zip(self.encoders, self.ids):
                ids.add(*encoder(new))
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        places = np.fromiter(map(self.places.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        return [(flat, ends[bounds]) for flat, ends in (ids.of(places) for ids in self.ids)]


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def byte_level(file: str) -> Encoder:
    """The encoder of a byte-level tokenizer, from the text of its file.

    Strings of special tokens inside a text are plain text.
    """
    import tiktoken

    tokenizer = json.loads(file)
    vocabulary, byte_of = tokenizer["model"]["vocab"], _byte_of()
    special = {token["content"] for token in tokenizer["added_tokens"]}
    plain = {token: i for token, i in vocabulary.items() if token not in special}
    merges = (m if isinstance(m, str) else " ".join(m) for m in tokenizer["model"]["merges"])
    order = [plain[m.replace(" ", "")] for m in merges]
    if order != sorted(order):
        raise ValueError("the ids are not in the order of the merges")
    ranks = {bytes(byte_of[c] for c in token): i for token, i in plain.items()}
    names = [b""] * (max(vocabulary.values()) + 1)
    for token, i in ranks.items():
        names[i] = token
    encoding = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Encoder(lambda text: encoding.encode_ordinary(" " + text), names)


@lru_cache(maxsize=1)
def piece_level(model: bytes) -> Encoder:
    """The encoder of a SentencePiece model, from the bytes of its file."""
    from sentencepiece import SentencePieceProcessor

    own = SentencePieceProcessor(model_proto=model)

    def name(i: int) -> bytes:
        piece = own.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if own.is_byte(i) else piece.replace(MARK, " ").encode()

    return Encoder(own.encode, [name(i) for i in range(own.get_piece_size())])
