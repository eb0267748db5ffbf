"""SuperMinHash signatures of many sets at once.

Every element draws a random permutation of the signature's slots and one random fraction per step; at
step j it offers ``j + fraction`` to the j-th slot of its permutation, and each slot keeps its smallest
offer. Offers of one element thus fall on different slots, which lowers the variance against independent
minima. All elements of all sets take a step together, and a set stops as soon as each of its slots is
filled, since later offers are larger: sets with many elements stop after one or two steps.
"""

from __future__ import annotations

import numpy as np

from cohortlake.llm.hashing import mix

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def signatures(elements: np.ndarray, bounds: np.ndarray, slots: int) -> np.ndarray:
    """One row of ``slots`` integers per set; set i holds ``elements[bounds[i]:bounds[i + 1]]``, no repeats.

    The share of equal slots of two rows estimates the Jaccard similarity of their sets. Empty sets
    keep ``EMPTY`` in every slot.
    """
    sets = len(bounds) - 1
    table = np.full(sets * slots, EMPTY, dtype=np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    drawn: list[np.ndarray] = []
    for step in range(slots):
        if not len(elements):
            break
        rolls = mix(elements + np.uint64((step + 1) * 0xD1B54A32D192ED03 & 0xFFFFFFFFFFFFFFFF))
        picked = step + ((rolls & np.uint64(0xFFFFFFFF)) % np.uint64(slots - step)).astype(np.int32)
        slot = picked.copy()
        for earlier in range(step - 1, -1, -1):  # where the earlier swaps of this permutation left the slot
            slot[slot == drawn[earlier]] = earlier
        drawn.append(picked)
        np.minimum.at(table, owner * slots + slot, (rolls >> np.uint64(32)) + (np.uint64(step) << np.uint64(32)))
        open_sets = (table.reshape(sets, slots) == EMPTY).any(axis=1)
        going = open_sets[owner]
        if not going.all():
            elements, owner, drawn = elements[going], owner[going], [d[going] for d in drawn]
    return table.reshape(sets, slots)
