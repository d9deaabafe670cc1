"""Compression of token ids by context mixing and an entropy coder.

Ids are cut into blocks that know nothing of each other: each starts with empty
contexts, has its own checksum and can be read alone.  Three predictions are
mixed for every id: the one that followed the last two ids before, the one that
followed the last id, and the frequencies of the ids that neither foresaw.  How far
the first two are trusted depends on how often both contexts have been right
lately; a first pass over the payload counts that, and the counts are stored with it.
So each prediction gets the room it has earned, and a right one costs a fraction
of a bit.

All blocks of a payload are coded side by side: step i codes the i-th id of every
block with a few numpy operations.  The coder (rANS) writes from the last id to the
first, so that reading goes forward.  All arithmetic is on integers, so every
machine reads back what another wrote.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: The most ids in a block, and the greatest id plus one.
BLOCK_IDS = 2048
VOCABULARY = 1 << 16
MAGIC = b"IDS2"

#: Contexts remembered in a block for each order; those that share a place overwrite each other.
SLOT_BITS = 8
#: A context's record: right predictions in a row, up to this.
_MOST_RIGHT = 7
#: A case is what both records are and whether both guesses agree, times 4, plus
#: which guess was right: the longer context's (0), the shorter one's (1) or neither (2).
_CASES = 4 * 2 * (_MOST_RIGHT + 1) ** 2
_NEITHER = 2
#: The room of a case, and that of an id that was not foreseen, are parts of 2 to these
#: powers.  Together they make one word of 32 bits, so an id never needs more than one.
_TRUST_BITS = 14
_SHARE_BITS = 18

_WORD = np.uint64(32)
_FULL = np.uint64(1 << 32)


class _Contexts:
    """The guesses of both orders for blocks coded side by side: first the longer contexts, then the shorter.

    A context's entry holds the id that it predicts (16 bits), which is the last that
    followed it, and its record.
    """

    def __init__(self, blocks: int):
        self.blocks = blocks
        self.first = np.arange(2 * blocks, dtype=np.int64) << SLOT_BITS
        self.entries = np.zeros(2 * blocks << SLOT_BITS, dtype=np.int32)
        self.contexts = np.zeros(2 * blocks, dtype=np.uint32)
        self.twice = np.zeros((2, blocks), dtype=np.int32)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The guesses of the longer and of the shorter contexts, and the first case of each block."""
        self.at = self.first + (self.contexts >> np.uint32(32 - SLOT_BITS))
        entry = self.entries[self.at]
        self.guess, self.right = entry & 0xFFFF, entry >> 16
        two, one = self.guess[: self.blocks], self.guess[self.blocks :]
        case = np.left_shift(self.right[: self.blocks], 3, dtype=np.int64)
        case += self.right[self.blocks :]
        case <<= 1
        case += two == one
        case <<= 2
        return two, one, case

    def learn(self, ids: np.ndarray) -> None:
        """Take note of the ids that came."""
        self.twice[:] = ids
        ids = self.twice[0]
        entry = self.twice.reshape(-1)
        record = np.minimum(self.right + 1, _MOST_RIGHT) << 16
        record *= self.guess == entry
        record += entry
        self.entries[self.at] = record
        two, one = self.contexts[: self.blocks], self.contexts[self.blocks :]
        np.multiply(one, np.uint32(0x85EBCA6B), out=two)
        np.multiply(ids.view(np.uint32) + np.uint32(1), np.uint32(0x9E3779B1), out=one)
        two += one


def _shares(counts: np.ndarray, bits: int) -> np.ndarray:
    """Counts scaled to 2**bits in all, none of them to 0."""
    goal = 1 << bits
    shares = 1 + counts * (goal - len(counts)) // max(int(counts.sum()), 1)
    shares[np.argmax(counts)] += goal - int(shares.sum())
    return shares


class _Room:
    """The room of every case and every id; ``VOCABULARY`` stands for an id that a context foresaw and takes none."""

    def __init__(self, cases: np.ndarray, known: np.ndarray, counts: np.ndarray):
        trust = np.zeros((_CASES // 4, 4), dtype=np.int64)
        trust[:, :3] = [_shares(case, _TRUST_BITS) for case in cases.reshape(-1, 4)[:, :3].astype(np.int64)]
        self.trust = trust.reshape(-1).astype(np.uint64)
        self.trust_start = (np.cumsum(trust, axis=1) - trust).reshape(-1).astype(np.uint64)
        shares = _shares(counts, _SHARE_BITS)
        self.share = np.zeros(VOCABULARY + 1, dtype=np.uint32)
        self.share_start = np.zeros(VOCABULARY + 1, dtype=np.uint32)
        self.share[known], self.share_start[known] = shares, np.cumsum(shares) - shares
        self.share[VOCABULARY] = 1 << _SHARE_BITS
        self.id_at = np.repeat(known.astype(np.uint16), shares)


def _foresee(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The case of every id (length x blocks), and the ids with VOCABULARY for those that a context foresaw."""
    model = _Contexts(ids.shape[1])
    cases, left = np.empty(ids.shape, dtype=np.int16), ids.copy()
    for i, found in enumerate(ids):
        two, one, case = model.predict()
        missed_two = two != found
        missed = missed_two & (one != found)
        case += missed_two
        case += missed
        cases[i] = case
        np.copyto(left[i], VOCABULARY, where=~missed)
        model.learn(found)
    return cases, left


def _write(cases: np.ndarray, left: np.ndarray, room: _Room) -> tuple[np.ndarray, np.ndarray]:
    """The coded words of all blocks, one block after another, and how many each has."""
    length, blocks = left.shape
    state = np.full(blocks, _FULL)
    lanes = np.arange(blocks, dtype=np.uint32 if blocks > 1 << 16 else np.uint16)
    sent: list[tuple[np.ndarray, np.ndarray]] = []
    for i in range(length - 1, -1, -1):
        case, found = cases[i].astype(np.int64), left[i].astype(np.int64)
        trust, share = room.trust[case], room.share[found].astype(np.uint64)
        full = np.flatnonzero(state >> _WORD >= trust * share)
        if len(full):
            over = state[full]
            sent.append((lanes[full], over.astype(np.uint32)))
            state[full] = over >> _WORD
        for part, start, bits in ((share, room.share_start[found], _SHARE_BITS), (trust, room.trust_start[case], _TRUST_BITS)):
            times = state // part
            state -= times * part
            state += times << np.uint64(bits)
            state += start
    sent += [(lanes, state.astype(np.uint32)), (lanes, (state >> _WORD).astype(np.uint32))]
    block = np.concatenate([where for where, _ in reversed(sent)])
    order = np.argsort(block, kind="stable")
    return np.concatenate([word for _, word in reversed(sent)])[order], np.bincount(block, minlength=blocks)


def _read(length: int, room: _Room, words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The ids (length x blocks) of the blocks whose words begin ``at`` these places."""
    blocks = len(at)
    ids = np.empty((length, blocks), dtype=np.int32)
    state = (words[at].astype(np.uint64) << _WORD) | words[at + 1]
    at = at + 2
    model = _Contexts(blocks)
    trust_bits, share_bits = np.uint64(_TRUST_BITS), np.uint64(_SHARE_BITS)
    trust_mask, share_mask = np.uint64((1 << _TRUST_BITS) - 1), np.uint64((1 << _SHARE_BITS) - 1)
    for i in range(length):
        two, one, case = model.predict()
        value = state & trust_mask
        missed_two = value >= room.trust_start[case + 1]
        missed = value >= room.trust_start[case + _NEITHER]
        case += missed_two
        case += missed
        state >>= trust_bits
        state *= room.trust[case]
        state += value
        state -= room.trust_start[case]
        value = state & share_mask
        found = room.id_at[value.view(np.int64)].astype(np.int32)
        np.copyto(found, VOCABULARY, where=~missed)
        place = found.astype(np.int64)
        state >>= share_bits
        state *= room.share[place]
        state += value
        state -= room.share_start[place]
        few = np.flatnonzero(state < _FULL)
        if len(few):
            next_word = at[few]
            state[few] = (state[few] << _WORD) | words[next_word]
            at[few] = next_word + 1
        np.copyto(found, one, where=~missed)
        np.copyto(found, two, where=~missed_two)
        ids[i] = found
        model.learn(found)
    return ids


def encode_ids(ids: np.ndarray) -> bytes:
    """The payload of a run of ids, each below VOCABULARY."""
    if len(ids) and int(ids.max()) >= VOCABULARY:
        raise ValueError(f"ids of {VOCABULARY} or more do not fit this format")
    if not len(ids):
        return MAGIC + struct.pack("<QIIII", 0, 0, 1, 0, 0)
    length = -(-len(ids) // -(-len(ids) // BLOCK_IDS))
    blocks = -(-len(ids) // length)
    padded = np.full(blocks * length, ids[-1], dtype=np.int32)
    padded[: len(ids)] = ids
    padded = padded.reshape(blocks, length)
    cases, left = _foresee(np.ascontiguousarray(padded.T))
    seen = np.bincount(cases.reshape(-1), minlength=_CASES)
    counts = np.bincount(left.reshape(-1), minlength=VOCABULARY + 1)[:VOCABULARY]
    # The last id of all has a place even where contexts foresaw every id.
    counts[ids[-1]] += 1
    known = np.flatnonzero(counts)
    table = zlib.compress(seen.astype("<u4").tobytes() + known.astype("<u2").tobytes() + counts[known].astype("<u4").tobytes())
    head = MAGIC + struct.pack("<QIIII", len(ids), blocks, length, len(known), len(table)) + table
    words, sizes = _write(cases, left, _Room(seen, known, counts[known]))
    sums = np.array([zlib.crc32(block) for block in padded.astype("<u4")], dtype="<u4")
    return head + sizes.astype("<u4").tobytes() + sums.tobytes() + words.astype("<u4").tobytes()


def decode_ids(payload: bytes, only: list[int] | None = None) -> np.ndarray:
    """The ids of a payload, or those of some of its blocks, which are read alone.

    Raises ValueError where a block does not match its checksum.
    """
    if payload[:4] != MAGIC:
        raise ValueError("not a payload of token ids")
    total, blocks, length, n_known, n_table = struct.unpack_from("<QIIII", payload, 4)
    if not blocks:
        return np.zeros(0, dtype=np.uint32)
    table = zlib.decompress(payload[28 : 28 + n_table])
    seen = np.frombuffer(table, "<u4", _CASES)
    known = np.frombuffer(table, "<u2", n_known, offset=4 * _CASES).astype(np.int64)
    counts = np.frombuffer(table, "<u4", offset=4 * _CASES + 2 * n_known).astype(np.int64)
    numbers = np.frombuffer(payload[28 + n_table :], dtype="<u4")
    sizes, sums, words = numbers[:blocks].astype(np.int64), numbers[blocks : 2 * blocks], numbers[2 * blocks :]
    if len(words) != sizes.sum():
        raise ValueError("the payload is cut off")
    chosen = np.arange(blocks) if only is None else np.asarray(only)
    # A damaged block may ask for more words than it has; it then fails its checksum.
    words = np.append(words, np.zeros(length + 2, np.uint32))
    found = _read(length, _Room(seen, known, counts), words, (np.cumsum(sizes) - sizes)[chosen])
    found = np.ascontiguousarray(found.T, dtype="<u4")
    for block, ids in zip(chosen, found):
        if zlib.crc32(ids) != sums[block]:
            raise ValueError(f"block {block} does not match its checksum")
    held = np.minimum(total - chosen * length, length)
    return np.concatenate([ids[:n] for ids, n in zip(found, held)])
