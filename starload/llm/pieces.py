"""Texts cut into pieces that a tokenizer encodes on their own, each distinct one once.

A text is cut before ASCII white space that follows anything else, and where asked also
before a punctuation mark that follows an ASCII letter. No token of a tokenizer that splits
words there reaches over such a place, so the ids of a text are those of its pieces, one
after the other. Strings of special tokens hold neither and stay whole.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

SPACE = b" "
WHITE_SPACE = b"\t\n\v\f\r "
MARKS = b"!\"&'()*,.:;?"
#: Bytes of text cut at once.
BLOCK_BYTES = 8 << 20
#: Distinct pieces that a Python worker remembers; beyond that it starts anew.
REMEMBERED = 1 << 19
_AT_ONCE = 1 << 13


def _ends_wide_space(data: np.ndarray) -> np.ndarray:
    """Whether a white-space character outside ASCII may end at each byte."""
    last, before = data, np.concatenate([np.zeros(1, np.uint8), data[:-1]])
    return (((before == 0xC2) & ((last == 0x85) | (last == 0xA0))) | ((before == 0x9A) & (last == 0x80))
            | (((before == 0x80) | (before == 0x81)) & (last >= 0x80) & (last <= 0xAF)))


def cut_pieces(data: np.ndarray, offsets: np.ndarray, before: bytes = WHITE_SPACE,
               marks: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """``starts, first piece of each row`` (one entry more than rows) of a block of texts.

    Texts are cut before the bytes in ``before`` that follow anything but white space, and
    before those in ``marks`` that follow an ASCII letter.
    """
    kinds = np.zeros(256, np.uint8)
    kinds[list(WHITE_SPACE)] = 1
    kinds[list(before)] |= 2
    kinds[list(marks)] |= 4
    kinds[65:91] = kinds[97:123] = 8
    kind = kinds[data]
    cut = (kind & 2) > 0
    cut[1:] &= ((kind[:-1] & 1) == 0) & ~_ends_wide_space(data)[:-1]
    cut[1:] |= ((kind[1:] & 4) > 0) & (kind[:-1] == 8)
    cut[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
    starts = np.flatnonzero(cut)
    return starts, np.searchsorted(starts, offsets)


def as_pieces(data: np.ndarray, starts: np.ndarray, wanted: np.ndarray | None = None) -> pa.DictionaryArray:
    """The pieces, or the ``wanted`` ones, as codes of the distinct ones."""
    ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    whole = pa.py_buffer(np.ascontiguousarray(data))
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, ends, whole])
    return (pieces if wanted is None else pieces.filter(pa.array(wanted))).dictionary_encode()


def byte_strings(values: pa.LargeBinaryArray) -> list[bytes]:
    """The values of an array, faster than its own way to a list."""
    _, ends, data = values.buffers()
    ends = np.frombuffer(ends, np.int64)[values.offset : values.offset + len(values) + 1].tolist()
    whole = data.to_pybytes() if data is not None else b""
    return [whole[a:b] for a, b in zip(ends, ends[1:])]


def gather(values: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The runs of ``count`` values from ``first`` on, one after the other."""
    ends = np.cumsum(count)
    return values[np.repeat(first - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)]


def joined_encoder(tokenizer) -> Callable[[list[bytes]], tuple]:
    """For `PieceMemory`: the ids of pieces, which a byte-level ``tokenizer`` encodes many at once.

    Pieces are joined wherever a text would be cut between them. As tokens spell out the
    bytes of a text, their lengths tell which piece each is from. Where they don't,
    and for tokenizers of other kinds, every piece is encoded on its own.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    def encode(texts: list[str]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    width = np.zeros(0, np.int64)
    if tokenizer.normalizer is None and isinstance(tokenizer.pre_tokenizer, ByteLevel):
        entries = {i: len(token) for token, i in tokenizer.get_vocab(with_added_tokens=False).items()}  # a character for each byte
        entries |= {i: len(token.content.encode()) for i, token in tokenizer.get_added_tokens_decoder().items()}
        width = np.zeros(max(entries, default=-1) + 1, np.int64)
        width[list(entries)] = list(entries.values())

    def work_out(pieces: list[bytes]) -> tuple:
        if len(width):
            whole = b"".join(pieces)
            ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
            cuts, _ = cut_pieces(np.frombuffer(whole, np.uint8), np.array([0, len(whole)]), marks=MARKS)
            joins = np.zeros(len(whole) + 1, bool)
            joins[cuts] = True
            bounds = [0, *ends[~joins[ends]].tolist()]  # the last end is never a cut
            texts = [whole[a:b].decode() for a, b in zip(bounds, bounds[1:])]
            ids = np.fromiter(chain.from_iterable(encode(texts)), np.int64)
            at = np.append(0, np.cumsum(width[ids]))
            last = np.searchsorted(at, ends)
            if at[-1] == len(whole) and (at[last] == ends).all():
                return ((ids, np.diff(last, prepend=0)),)
        return (encode([p.decode() for p in pieces]),)
    return work_out


class PieceMemory:
    """Runs of numbers that ``work_out(pieces)`` gives for each distinct piece, remembered.

    ``work_out`` returns for each field ``values, counts``, the runs one after the other and
    how long each is, or a list of runs; the numbers have the types ``kinds``. Memory is bounded by the number of pieces remembered and those of one block.
    """

    def __init__(self, work_out: Callable[[list[bytes]], tuple[list, ...]], kinds: tuple = (np.int64,), limit: int = REMEMBERED):
        self._work_out, self._kinds, self._limit = work_out, kinds, limit
        self.forget()

    def forget(self) -> None:
        """Free the memory of all pieces."""
        self._places: dict[bytes, int] = {}
        self._values = [np.zeros(0, kind) for kind in self._kinds]
        self._counts = [np.zeros(0, np.int64) for _ in self._kinds]

    def find(self, pieces: pa.DictionaryArray) -> np.ndarray:
        """The place in memory of every piece of a block."""
        if len(self._places) > self._limit:
            self.forget()
        distinct, places = byte_strings(pieces.dictionary), self._places
        new = [p for p in distinct if p not in places]
        if new:
            places.update(zip(new, range(len(places), len(places) + len(new))))
            counts, values = [[n] for n in self._counts], [[v] for v in self._values]
            for at in range(0, len(new), _AT_ONCE):
                for k, runs in enumerate(self._work_out(new[at : at + _AT_ONCE])):
                    if isinstance(runs, list):
                        runs = np.fromiter(chain.from_iterable(runs), self._kinds[k]), np.fromiter(map(len, runs), np.int64, len(runs))
                    values[k].append(runs[0])
                    counts[k].append(runs[1])
            self._counts, self._values = [np.concatenate(n) for n in counts], [np.concatenate(v) for v in values]
        at = np.fromiter(map(places.__getitem__, distinct), np.int64, len(distinct))
        return at[pieces.indices.to_numpy()] if len(distinct) else at

    def runs(self, places: np.ndarray, field: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """``values, counts``: the runs of a field at the given places, one after the other."""
        count = self._counts[field]
        first = np.cumsum(count) - count
        return gather(self._values[field], first[places], count[places]), count[places]


_memories: dict[str, PieceMemory] = {}


def shared_memory(name: str, make: Callable[[], PieceMemory]) -> PieceMemory:
    """The memory of that name in this Python worker, which outlives a task."""
    if name not in _memories:
        _memories.clear()
        _memories[name] = make()
    return _memories[name]
