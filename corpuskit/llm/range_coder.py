"""A range coder for token ids whose model adapts as it reads.

An id is predicted from the two ids before it (order 2), from the one before it
(order 1) and from how often it came so far (order 0). How far each prediction is
trusted follows from how often predictions as well proven as this one were right,
and the mixed distribution drives an arithmetic coder. Every block starts with an
empty model and ends with a checksum, so blocks can be read alone and damage is found.

A block is cut into lanes, stretches that are coded side by side with one shared
model. That turns the work into array operations; the model learns from all lanes
after every few steps.
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np

MAX_LANES, LEAST_STEPS, STEPS_AT_ONCE = 4096, 128, 16
#: Bits of the order-0 part of the range, which grow with larger alphabets, and how many more the whole has.
BASE_BITS, MORE_BITS = 18, 4
#: Most ids that can be told apart; decoding keeps some 16 bytes for each.
MAX_ALPHABET = 1 << 22
CONTEXT_BITS, PROVEN = 18, 8
#: Longest trust in a single prediction, so that the order-0 part never gets too narrow.
MOST_TRUST = 0.7
WORD, TOP, BOTTOM = np.uint64(16), np.uint64(1 << 48), np.uint64(1 << 32)
HEADER = struct.Struct("<4sIII")
MAGIC = b"TRC1"


class Predictor:
    """The last id that followed each context, and how often it was right in a row."""

    def __init__(self, contexts: int):
        self.next, self.proven = np.zeros(contexts, np.int32), np.zeros(contexts, np.int8)
        self.right, self.asked = np.full(PROVEN, 0.1), np.full(PROVEN, 1.0)

    def trust(self) -> np.ndarray:
        return np.minimum(self.right / self.asked, MOST_TRUST)

    def learn(self, context: np.ndarray, ids: np.ndarray) -> None:
        proven, hit = self.proven[context], self.next[context] == ids
        wrong, right = np.bincount(proven + PROVEN * hit.view(np.int8), minlength=2 * PROVEN).reshape(2, PROVEN)
        self.asked += wrong + right
        self.right += right
        self.proven[context] = np.where(hit, np.minimum(proven + 1, PROVEN - 1), proven >> 1)
        weak = np.flatnonzero(~hit & (proven < 2))
        self.next[context[weak]] = ids[weak]


class Model:
    """Ids below ``alphabet``, predicted from the ids that all lanes have seen."""

    def __init__(self, alphabet: int):
        if not 0 < alphabet <= MAX_ALPHABET:
            raise ValueError(f"an alphabet of {alphabet} ids can't be coded")
        self.base_bits = BASE_BITS if alphabet <= 1 << BASE_BITS else alphabet.bit_length() + 1
        self.total_bits = self.base_bits + MORE_BITS
        self.base, self.total = 1 << self.base_bits, 1 << self.total_bits
        self.counts, self.first, self.second = np.zeros(alphabet, np.int64), Predictor(alphabet), Predictor(1 << CONTEXT_BITS)
        self.refresh()

    def refresh(self) -> None:
        spare = self.base - len(self.counts)
        share = 1 + self.counts * spare // max(1, int(self.counts.sum()))
        share[0] += self.base - share.sum()
        self.starts = np.concatenate([[0], np.cumsum(share)])
        self.share = share
        self.by_second = (self.second.trust() * self.total).astype(np.int64)
        self.by_first = self.first.trust()

    @staticmethod
    def context(before: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (before * 0x9E3779B1 + last * 0x85EBCA77 & 0xFFFFFFFF) >> 32 - CONTEXT_BITS

    def guesses(self, context: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """The order-2 and order-1 ids, each with its part of the range."""
        two, one = self.second.next[context], self.first.next[last]
        part_two = self.by_second[self.second.proven[context]]
        part_one = ((self.total - part_two) * self.by_first[self.first.proven[last]]).astype(np.int64)
        return two, part_two, one, np.where(one == two, 0, part_one)

    def place(self, ids: np.ndarray, guesses: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the ids in the range."""
        two, part_two, one, part_one = guesses
        front = part_two + part_one
        rest = self.total - front
        start = self.starts[ids] * rest >> self.base_bits
        width = (self.starts[ids + 1] * rest >> self.base_bits) - start
        by_two = (ids == two) & (part_two > 0)
        by_one = (ids == one) & (part_one > 0) & ~by_two
        start = np.where(by_two, 0, np.where(by_one, part_two, start + front))
        return start, np.where(by_two, part_two, np.where(by_one, part_one, width))

    def find(self, at: np.ndarray, guesses: tuple[np.ndarray, ...], slots: np.ndarray) -> np.ndarray:
        """The ids that hold the places ``at`` of the range."""
        two, part_two, one, part_one = guesses
        front = part_two + part_one
        base = ((np.maximum(at - front, 0) + 1 << self.base_bits) - 1) // (self.total - front)
        return np.where(at < part_two, two, np.where(at < front, one, slots[base]))

    def learn(self, before: np.ndarray, last: np.ndarray, ids: np.ndarray) -> None:
        self.counts += np.bincount(ids, minlength=len(self.counts))
        self.first.learn(last, ids)
        self.second.learn(self.context(before, last), ids)
        self.refresh()


def lanes_of(n: int) -> tuple[int, int]:
    """Number of lanes and steps for ``n`` ids."""
    lanes = max(1, min(MAX_LANES, n // LEAST_STEPS))
    return lanes, -(-n // lanes)


def settled(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Lanes whose leading word can't change any more or whose range got too narrow;
    the latter are cut to end at the next boundary."""
    fixed = (low ^ (low + width)) < TOP
    narrow = ~fixed & (width < BOTTOM)
    if narrow.any():
        width[narrow] = (~low[narrow] + np.uint64(1)) & (BOTTOM - np.uint64(1))
    return np.flatnonzero(fixed | narrow)


def encode_block(ids: np.ndarray, alphabet: int) -> bytes:
    """Ids below ``alphabet``, which is MAX_ALPHABET at most, as one block."""
    n = len(ids)
    if n and int(ids.max()) >= alphabet:
        raise ValueError("an id lies outside the alphabet")
    lanes, steps = lanes_of(n)
    grid = np.zeros(lanes * steps, np.int64)
    grid[:n] = ids
    grid = np.concatenate([np.zeros((2, lanes), np.int64), grid.reshape(lanes, steps).T])
    model, low, width = Model(alphabet), np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    who, words = [], []
    for at in range(0, steps, STEPS_AT_ONCE):
        before, last, now = (grid[at + k : min(at + STEPS_AT_ONCE, steps) + k] for k in range(3))
        starts, widths = (x.astype(np.uint64) for x in model.place(now, model.guesses(model.context(before, last), last)))
        for start, share in zip(starts, widths, strict=True):
            unit = width >> np.uint64(model.total_bits)
            low += unit * start
            width = unit * share
            while len(done := settled(low, width)):
                who.append(done)
                words.append((low[done] >> np.uint64(48)).astype(np.uint16))
                low[done] <<= WORD
                width[done] <<= WORD
        model.learn(before.ravel(), last.ravel(), now.ravel())
    end = low + (BOTTOM - np.uint64(1)) & ~(BOTTOM - np.uint64(1))
    who += [np.arange(lanes)] * 2
    words += [(end >> np.uint64(s)).astype(np.uint16) for s in (48, 32)]
    who, words = np.concatenate(who), np.concatenate(words)
    sizes = np.bincount(who, minlength=lanes).astype("<u4")
    body = sizes.tobytes() + words[np.argsort(who.astype(np.uint16), kind="stable")].astype("<u2").tobytes()
    return HEADER.pack(MAGIC, n, alphabet, crc32(ids.astype("<u4").tobytes())) + body


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block, as little-endian 32-bit integers. Raises ValueError if it is damaged."""
    magic, n, alphabet, check = HEADER.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a block of token ids")
    lanes, steps = lanes_of(n)
    sizes = np.frombuffer(block, "<u4", lanes, HEADER.size).astype(np.int64)
    words = np.concatenate([np.frombuffer(block, "<u2", offset=HEADER.size + 4 * lanes), np.zeros(1, np.uint16)]).astype(np.uint64)
    ends = np.cumsum(sizes)
    if ends[-1] + 1 != len(words):
        raise ValueError("a block of token ids is cut short")
    at, blank = ends - sizes, len(words) - 1

    def take(lane: np.ndarray) -> np.ndarray:
        own = at[lane]
        at[lane] = own + 1
        return words[np.where(own < ends[lane], own, blank)]

    model, low, width = Model(alphabet), np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    every, code = np.arange(lanes), np.zeros(lanes, np.uint64)
    for _ in range(4):
        code = code << WORD | take(every)
    grid = np.zeros((steps + 2, lanes), np.int64)
    for first in range(0, steps, STEPS_AT_ONCE):
        stop = min(first + STEPS_AT_ONCE, steps)
        slots = np.repeat(np.arange(alphabet), model.share)
        for k in range(first, stop):
            last = grid[k + 1]
            guesses = model.guesses(model.context(grid[k], last), last)
            unit = width >> np.uint64(model.total_bits)
            place = np.minimum((code - low) // unit, np.uint64(model.total - 1)).astype(np.int64)
            ids = grid[k + 2] = model.find(place, guesses, slots)
            start, share = model.place(ids, guesses)
            low += unit * start.astype(np.uint64)
            width = unit * share.astype(np.uint64)
            while len(done := settled(low, width)):
                code[done] = code[done] << WORD | take(done)
                low[done] <<= WORD
                width[done] <<= WORD
        model.learn(*(grid[first + k : stop + k].ravel() for k in range(3)))
    ids = grid[2:].T.ravel()[:n].astype("<u4")
    if crc32(ids.tobytes()) != check:
        raise ValueError("the checksum of a block of token ids is wrong")
    return ids
