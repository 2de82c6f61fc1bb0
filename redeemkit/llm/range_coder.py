"""Adaptive context-mixing range coder for token ids.

Every block of ids is coded on its own, from a fresh model, and carries its
length and checksum.  A block's model predicts the next id from the last one
seen after the same two ids (order 2) and after the same id (order 1).  What
neither predicts is coded by its magnitude and leading bits, whose
frequencies adapt (order 0).  Three adaptive distributions over these
outcomes are mixed with weights that follow whichever predicts best.

All blocks of a call advance in step, so numpy does each step for all of
them at once.  All arithmetic is on integers: any machine decodes the same.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 4096
ID_BITS = 17
_SLOTS = 1 << 12
_OUTCOMES = ID_BITS + 3  # order-2 hit, order-1 hit, or the id's bit length
_BITS, _RATE = 14, 4
_TOTAL = 1 << _BITS
_LEAD = 4
_HEADER = struct.Struct("<III")  # ids, payload bytes, checksum of the ids
_U = np.uint64


class _Model:
    """The adaptive state of ``n`` blocks."""

    def __init__(self, n: int):
        even = (np.arange(_OUTCOMES + 1) * _TOTAL // _OUTCOMES).astype(np.int16)
        lead = (np.arange((1 << _LEAD) + 1) * _TOTAL >> _LEAD).astype(np.int16)
        self.after = [np.zeros(n * _SLOTS, np.int32) for _ in range(2)]
        self.trust = np.zeros(n * _SLOTS, np.int8)
        self.tables = [np.tile(even, (n * contexts, 1)) for contexts in (1, _OUTCOMES, 8)]
        self.leads = np.tile(lead, (n * (ID_BITS + 1), 1))
        self.weights = np.full((2, n), 21, np.int32)
        self.last, self.before = np.zeros(n, np.int64), np.zeros(n, np.int64)
        self.outcome = np.zeros(n, np.int64)
        self.lanes = np.arange(n)

    def predict(self, k: int) -> None:
        """Look up both predictions and the three distributions for the first ``k`` blocks."""
        lanes, last = self.lanes[:k], self.last[:k]
        self.slot = [lanes * _SLOTS + ((last * 0x9E3B + self.before[:k] * 0x85EB51) >> 3 & _SLOTS - 1),
                     lanes * _SLOTS + (last * 0x9E3B >> 3 & _SLOTS - 1)]
        self.guess = [after[slot] for after, slot in zip(self.after, self.slot)]
        trust = self.trust[self.slot[0]] + 4 * (self.guess[0] == self.guess[1])
        self.rows = [lanes, lanes * _OUTCOMES + self.outcome[:k], lanes * 8 + trust]
        self.found = [table[row] for table, row in zip(self.tables, self.rows)]

    def mixed(self, parts: list[np.ndarray], k: int) -> np.ndarray:
        """Cumulative frequencies, mixed by weight; ``parts`` are three arrays, one per distribution."""
        a, b = self.weights[:, :k] if parts[0].ndim == 1 else self.weights[:, :k, None]
        return (a * parts[0] + b * parts[1] + (64 - a - b) * parts[2]) >> 6

    def learn(self, ids: np.ndarray, outcome: np.ndarray, k: int) -> None:
        """Update everything with the ids and outcomes just coded."""
        at = np.arange(k)
        share = [found[at, outcome + 1].astype(np.int32) - found[at, outcome] + 1 for found in self.found]
        whole = share[0] + share[1] + share[2]
        for weight, own in zip(self.weights, share):
            weight[:k] += (60 * own // whole - weight[:k] + 4) >> 3
        target = np.where(np.arange(_OUTCOMES + 1) > outcome[:, None], np.int16(_TOTAL), np.int16(0))
        for table, row, found in zip(self.tables, self.rows, self.found):
            found += (target - found) >> _RATE
            table[row] = found
        right = self.guess[0] == ids
        trust = self.trust[self.slot[0]]
        self.trust[self.slot[0]] = np.where(right, np.minimum(trust + 1, 3), trust >> 1)
        for after, slot in zip(self.after, self.slot):
            after[slot] = ids
        self.before[:k] = self.last[:k]
        self.last[:k] = ids
        self.outcome[:k] = outcome

    def lead_rows(self, length: np.ndarray, k: int) -> np.ndarray:
        return self.lanes[:k] * (ID_BITS + 1) + length

    def learn_leads(self, rows: np.ndarray, lead: np.ndarray, coded: np.ndarray) -> None:
        rows, lead = rows[coded], lead[coded]
        found = self.leads[rows]
        found += (np.where(np.arange((1 << _LEAD) + 1) > lead[:, None], np.int16(_TOTAL), np.int16(0)) - found) >> _RATE
        self.leads[rows] = found


def _floor(cumulative: np.ndarray, place: np.ndarray, places: int) -> np.ndarray:
    """Leave every outcome a frequency of one at least."""
    return (cumulative.astype(np.int32) * (_TOTAL - places) >> _BITS) + place


def _bit_length(ids: np.ndarray) -> np.ndarray:
    return np.frexp(ids.astype(np.float64))[1].astype(np.int64)


class _Range:
    """The interval that each block has narrowed down to."""

    def __init__(self, n: int):
        self.low, self.size = np.zeros(n, _U), np.full(n, 0xFFFFFFFFFFFFFFFF, _U)

    def narrow(self, start: np.ndarray, width: np.ndarray, bits, k: int) -> np.ndarray:
        """Keep a part of each interval; returns the blocks whose top 16 bits are now settled."""
        low, size = self.low[:k], self.size[:k]
        unit = size >> bits
        low += unit * start.astype(_U)
        np.multiply(unit, width.astype(_U), out=size)
        small = np.flatnonzero(size < _U(1 << 32))
        if len(small):
            bottom, length = low[small], size[small]
            top = bottom + (length - _U(1))
            border = top >> _U(48) << _U(48)
            split = (bottom >> _U(48)) != (top >> _U(48))
            if split.any():  # keep the larger side of the border
                above, below = top - border + _U(1), border - bottom
                upper = split & (above > below)
                length = np.where(split, np.where(upper, above, below), length)
                bottom = np.where(upper, border, bottom)
            self.settled = (bottom >> _U(48)).astype(np.uint16)
            low[small], size[small] = bottom << _U(16), length << _U(16)
        return small


def encode(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """Code ``ids`` (below 2 to the ``ID_BITS``) as a row of independent blocks of nearly equal length."""
    if not len(ids):
        return b""
    n = -(-len(ids) // block_ids)
    lengths = np.full(n, len(ids) // n) + (np.arange(n) < len(ids) % n)
    starts = np.cumsum(lengths) - lengths
    out, filled = np.zeros((n, 3 * lengths[0] + 2), np.uint16), np.zeros(n, np.int64)
    model, interval = _Model(n), _Range(n)

    def narrow(start, width, bits, k):
        moved = interval.narrow(start, width, bits, k)
        if len(moved):
            out[moved, filled[moved]] = interval.settled
            filled[moved] += 1

    for t in range(lengths[0]):
        k = n if t < lengths[-1] else int((lengths > t).sum())
        now = ids[starts[:k] + t].astype(np.int64)
        model.predict(k)
        length = _bit_length(now)
        outcome = np.where(model.guess[0] == now, 0, np.where(model.guess[1] == now, 1, 2 + length))
        at = np.arange(k)
        low = _floor(model.mixed([f[at, outcome] for f in model.found], k), outcome, _OUTCOMES)
        high = _floor(model.mixed([f[at, outcome + 1] for f in model.found], k), outcome + 1, _OUTCOMES)
        narrow(low, high - low, _U(_BITS), k)
        coded = outcome > 1
        rest = np.maximum(length - 1 - _LEAD, 0)
        tail = now - (1 << np.maximum(length - 1, 0))
        lead = np.where(coded, tail >> rest, 0).clip(0)
        rows = model.lead_rows(length, k)
        low = np.where(coded, _floor(model.leads[rows, lead], lead, 1 << _LEAD), 0)
        high = np.where(coded, _floor(model.leads[rows, lead + 1], lead + 1, 1 << _LEAD), _TOTAL)
        narrow(low, high - low, _U(_BITS), k)
        raw = np.where(coded, rest, 0)
        narrow(np.where(coded, tail, 0).clip(0) & ((1 << raw) - 1), np.ones(k, _U), raw.astype(_U), k)
        model.learn_leads(rows, lead, coded)
        model.learn(now, outcome, k)
    final = (interval.low >> _U(32)) + _U(1)
    for shift in (16, 0):
        out[np.arange(n), filled] = (final >> _U(shift) & _U(0xFFFF)).astype(np.uint16)
        filled += 1
    blocks = []
    for i in range(n):
        body = out[i, :filled[i]].astype("<u2").tobytes()
        check = zlib.crc32(ids[starts[i]:starts[i] + lengths[i]].astype("<u4").tobytes())
        blocks.append(_HEADER.pack(lengths[i], len(body), check) + body)
    return b"".join(blocks)


def decode(data: bytes) -> np.ndarray:
    """The ids of a row of blocks; raises ``ValueError`` if one fails its checksum."""
    heads, bodies, at = [], [], 0
    while at < len(data):
        heads.append(_HEADER.unpack_from(data, at))
        at += _HEADER.size
        bodies.append(np.frombuffer(data, "<u2", heads[-1][1] // 2, at))
        at += heads[-1][1]
    if not heads:
        return np.zeros(0, np.uint32)
    n, lengths = len(heads), np.array([h[0] for h in heads])
    order = np.argsort(-lengths, kind="stable")
    steps = lengths[order]
    words = np.zeros((n, max(map(len, bodies)) + 8), _U)
    for i, b in enumerate(order):
        words[i, :len(bodies[b])] = bodies[b]
    code = words[:, 0] << _U(48) | words[:, 1] << _U(32) | words[:, 2] << _U(16) | words[:, 3]
    read = np.full(n, 4)
    out = np.zeros((n, steps[0]), np.uint32)
    model, interval = _Model(n), _Range(n)

    def narrow(start, width, bits, k):
        moved = interval.narrow(start, width, bits, k)
        if len(moved):
            code[moved] = code[moved] << _U(16) | words[moved, np.minimum(read[moved], words.shape[1] - 1)]
            read[moved] += 1

    def place(bits, k):
        return (code[:k] - interval.low[:k]) // (interval.size[:k] >> bits)

    outcomes, leads = np.arange(_OUTCOMES + 1), np.arange((1 << _LEAD) + 1)
    for t in range(steps[0]):
        k = n if t < steps[-1] else int((steps > t).sum())
        at = np.arange(k)
        model.predict(k)
        table = _floor(model.mixed(model.found, k), outcomes, _OUTCOMES)
        spot = place(_U(_BITS), k).astype(np.int64)
        outcome = ((table <= spot[:, None]).sum(axis=1) - 1).clip(0, _OUTCOMES - 1)
        low = table[at, outcome]
        narrow(low, table[at, outcome + 1] - low, _U(_BITS), k)
        coded = outcome > 1
        length = np.where(coded, outcome - 2, 0)
        rest = np.maximum(length - 1 - _LEAD, 0)
        rows = model.lead_rows(length, k)
        table = _floor(model.leads[rows], leads, 1 << _LEAD)
        spot = place(_U(_BITS), k).astype(np.int64)
        lead = np.where(coded, ((table <= spot[:, None]).sum(axis=1) - 1).clip(0, (1 << _LEAD) - 1), 0)
        low = np.where(coded, table[at, lead], 0)
        narrow(low, np.where(coded, table[at, lead + 1], _TOTAL) - low, _U(_BITS), k)
        tail = place(rest.astype(_U), k).astype(np.int64)
        narrow(tail, np.ones(k, _U), rest.astype(_U), k)
        spelt = np.where(length > 0, (1 << np.maximum(length - 1, 0)) + (lead << rest) + tail, 0)
        now = np.where(outcome == 0, model.guess[0], np.where(outcome == 1, model.guess[1], spelt))
        out[:k, t] = now
        model.learn_leads(rows, lead, coded)
        model.learn(now, outcome, k)
    back = np.empty(n, int)
    back[order] = np.arange(n)
    parts = [out[back[b], :lengths[b]] for b in range(n)]
    for b, part in enumerate(parts):
        if zlib.crc32(part.astype("<u4").tobytes()) != heads[b][2]:
            raise ValueError(f"block {b} fails its checksum")
    return np.concatenate(parts)
