"""SuperMinHash signatures of many sets at once.

Every element visits the signature's slots in its own random order.  The slot
an element visits at step ``j`` gets a value in [j, j + 1), and each slot
keeps the least value.  Two sets agree in a slot with a probability equal to
their Jaccard similarity; as an element never visits a slot twice, the slots
are negatively correlated and the estimate varies less than with independent
hash functions.  A slot filled at step ``j`` can't be improved later, so a
set is done as soon as its slots are all filled: after one step for large sets.
"""

from __future__ import annotations

import numpy as np

from scoutlake.llm.words import U, mix

STEP_BITS = U(48)


def _draw(elements: np.ndarray, step: int, choices: int) -> tuple[np.ndarray, np.ndarray]:
    """Per element a random number of the step (48 bits) and a choice below ``choices``."""
    r = mix(elements + U((step + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
    return r >> U(16), ((r & U(0xFFFFFFFF)) * U(choices) >> U(32)).astype(np.int64)


def signatures(elements: np.ndarray, sizes: np.ndarray, slots: int = 128) -> np.ndarray:
    """Signatures (one row per set) of sets of distinct 64-bit hashes that lie
    one after the other in ``elements``.  An empty set's row is all ones bits.
    At most 256 slots."""
    sets = len(sizes)
    out = np.full(sets * slots, np.iinfo(np.uint64).max, np.uint64)
    base = np.repeat(np.arange(sets, dtype=np.int64) * slots, sizes)
    value, slot = _draw(elements, 0, slots)
    np.minimum.at(out, base + slot, value)
    signature = out.reshape(sets, slots)
    open_sets = (signature == np.iinfo(np.uint64).max).any(axis=1) & (sizes > 0)
    member = np.repeat(open_sets, sizes)
    elements, base, slot = elements[member], base[member], slot[member]
    order = np.tile(np.arange(slots, dtype=np.uint8), (len(elements), 1))
    rows = np.arange(len(elements))
    order[rows, slot] = 0
    order[:, 0] = slot
    for step in range(1, slots):
        if not len(elements):
            break
        value, choice = _draw(elements, step, slots - step)
        choice += step
        rows = np.arange(len(elements))
        slot = order[rows, choice].astype(np.int64)
        order[rows, choice] = order[:, step]
        np.minimum.at(out, base + slot, value | (U(step) << STEP_BITS))
        if step % 2 == 0 or step < 8:
            full = ~(signature == np.iinfo(np.uint64).max).any(axis=1)
            member = ~full[base // slots]
            elements, base, order = elements[member], base[member], order[member]
    return signature


def bands(signature: np.ndarray, rows: int = 4) -> np.ndarray:
    """One 64-bit key per band of ``rows`` slots; the band's number is mixed in."""
    count = signature.shape[1] // rows
    key = np.broadcast_to(np.arange(1, count + 1, dtype=np.uint64), (len(signature), count)).copy()
    for i in range(rows):
        key = mix(key + signature[:, i:count * rows:rows])
    return key
