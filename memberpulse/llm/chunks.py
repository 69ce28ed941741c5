"""Byte-level BPE encoding in pieces that can be encoded apart and remembered."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from memberpulse.llm.common import make_room

# White space as the tokenizer's own splitting pattern sees it: Python's \s without U+001C to U+001F.
_SPACE, _SOLID = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
#: White space and the solid text after it. No token reaches from solid text into white space.
CHUNK = re.compile(f"{_SPACE}*{_SOLID}+|{_SPACE}+")
_BOUNDARY = re.compile(f"(?<={_SOLID})(?={_SPACE})")

#: Chunks remembered by a worker, 100 to 250 bytes each. Longer ones than LONGEST characters, as in
#: languages without spaces, are encoded each time.
REMEMBERED, LONGEST = 600_000, 48
#: Bytes of text that one step looks at.
STEP = 1_000_000


@lru_cache(maxsize=1)
def load_tokenizer(definition: bytes) -> Tokenizer:
    return Tokenizer.from_buffer(definition)


def segments(text: str, size: int) -> Iterator[str]:
    """Cut a text at safe boundaries into parts of about `size` characters."""
    start = 0
    while len(text) - start > size:
        cut = _BOUNDARY.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def n_bytes(text: str) -> int:
    return len(text) if text.isascii() else len(text.encode())


def byte_balanced(chunks: Iterable[str], size: int = 200_000) -> Iterator[list[str]]:
    """Lists of chunks with about `size` bytes each."""
    batch, held = [], 0
    for chunk in chunks:
        batch.append(chunk)
        held += n_bytes(chunk)
        if held >= size:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


class TokenCounter:
    """Counts the tokens of texts. Each distinct chunk is encoded once and its length remembered."""

    def __init__(self, definition: bytes):
        self.tokenizer, self.lengths = load_tokenizer(definition), {}

    @staticmethod
    @lru_cache(maxsize=1)
    def of(definition: bytes) -> TokenCounter:
        """The counter of this worker."""
        return TokenCounter(definition)

    def count(self, texts: list[str]) -> list[int]:
        totals, held, size = [0] * len(texts), [], 0
        for i, text in enumerate(texts):
            for part in segments(text, STEP):
                held.append((i, CHUNK.findall(part)))
                size += n_bytes(part)
                if size >= STEP:
                    self._add(held, totals)
                    held, size = [], 0
        self._add(held, totals)
        return totals

    def _add(self, parts: list[tuple[int, list[str]]], totals: list[int]) -> None:
        lengths = self.lengths
        distinct = set().union(*(chunks for _, chunks in parts))
        make_room(lengths, len(distinct), REMEMBERED)
        new = distinct.difference(lengths)
        for some in byte_balanced(new):
            lengths.update(zip(some, map(len, self.tokenizer.encode_batch(some, add_special_tokens=False))))
        for i, chunks in parts:
            totals[i] += sum(map(lengths.__getitem__, chunks))
        for chunk in new:
            if len(chunk) > LONGEST:
                del lengths[chunk]


#: ASCII bytes that are white space, and those that print.
_BLANK_BYTE, _SOLID_BYTE = np.zeros(256, bool), np.zeros(256, bool)
_BLANK_BYTE[[9, 10, 11, 12, 13, 32]] = True
_SOLID_BYTE[33:127] = True


class TokenEncoder:
    """Token ids of texts by a byte-level tokenizer. Each distinct piece is encoded once and its ids remembered.

    Pieces start at ASCII white space after a printing ASCII character, where no
    token reaches across. New pieces are encoded joined, as one text; the bytes
    behind each token tell where a piece's ids end.
    """

    #: Bytes of pieces that a worker remembers, and pieces that are looked up at once.
    MEMORY, PIECES = 24_000_000, 1_000_000

    def __init__(self, definition: bytes):
        self.tokenizer = load_tokenizer(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():  # one character for each byte
            self.token_bytes[i] = len(token)
        for i, token in self.tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[i] = len(token.content.encode())
        self._forget()

    @staticmethod
    @lru_cache(maxsize=1)
    def of(definition: bytes) -> TokenEncoder:
        """The encoder of this worker."""
        return TokenEncoder(definition)

    def _forget(self) -> None:
        self.pieces, self.ids, self.ends = pa.array([], pa.binary()), np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's ids end."""
        data, offsets = _bytes_of(texts)
        start = np.zeros(len(data) + 1, bool)
        start[1:-1] = _BLANK_BYTE[data[1:]] & _SOLID_BYTE[data[:-1]]
        start[offsets] = True
        starts = np.flatnonzero(start)
        ids, ends = [np.empty(0, np.uint32)], [np.zeros(1, np.int64)]
        for low in range(0, len(starts) - 1, self.PIECES):
            some, sizes = self._encode_pieces(data, starts[low:low + self.PIECES + 1])
            ids.append(some)
            ends.append(ends[-1][-1] + np.cumsum(sizes))
        return np.concatenate(ids), np.concatenate(ends)[np.searchsorted(starts, offsets[1:])]

    def _encode_pieces(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.pieces.nbytes > self.MEMORY:
            self._forget()
        coded = _binary(data, starts).dictionary_encode()
        place = pc.index_in(coded.dictionary, value_set=self.pieces)
        new = coded.dictionary.filter(place.is_null())
        place = place.fill_null(-1).to_numpy().astype(np.int64)
        place[place < 0] = len(self.pieces) + np.arange(len(new))
        if len(new):
            self._learn(new)
        piece = place[coded.indices.to_numpy()]
        sizes = np.diff(self.ends)[piece]
        shift = self.ends[piece] - (np.cumsum(sizes) - sizes)
        return self.ids[np.arange(sizes.sum()) + np.repeat(shift, sizes)], sizes

    def _learn(self, new: pa.Array) -> None:
        data, offsets = _bytes_of(new)
        inner = offsets[1:-1]
        apart = ~(_SOLID_BYTE[data[inner - 1]] & _BLANK_BYTE[data[inner]]) | (np.diff(inner // 8_000, prepend=0) > 0)
        cuts = [0, *inner[apart].tolist(), len(data)]
        texts = (data[a:b].tobytes().decode() for a, b in zip(cuts, cuts[1:]))
        ids = np.concatenate([np.array(x.ids, np.uint32) for some in byte_balanced(texts)
                              for x in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)])
        reached = np.cumsum(self.token_bytes[ids])
        ends = np.searchsorted(reached, offsets[1:]) + 1
        if reached[-1] != len(data) or (reached[ends - 1] != offsets[1:]).any():
            raise ValueError("The tokenizer does not keep every byte of a text, or joins words across white space.")
        self.pieces = pa.concat_arrays([self.pieces, new])
        self.ends = np.r_[self.ends, len(self.ids) + ends]
        self.ids = np.r_[self.ids, ids]


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (none missing) and the offsets of their starts and of the last end."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[at[0]:at[-1]], at - at[0]


def _binary(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    part = data[starts[0]:starts[-1]]
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1,
                                 [None, pa.py_buffer((starts - starts[0]).astype(np.int32)), pa.py_buffer(part)])
