"""Minimal perfect hashing using the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barflow.llm.arrays import hash_strings, splitmix64, to_numpy


@dataclass(frozen=True)
class PerfectHash:
    """Maps n byte strings to n slots without collisions, so a lookup takes one probe and one comparison.

    Keys are hashed into buckets. A positive displacement is the seed that hashes the bucket's keys to free slots;
    a non-positive displacement is the negated slot index of the bucket's only key.
    """

    keys: pa.Array
    displacements: np.ndarray
    key_in_slot: np.ndarray

    @staticmethod
    def of(keys: pa.Array) -> "PerfectHash":
        """Build the hash table for one or more distinct keys."""
        size, hashes = len(keys), hash_strings(keys)
        if len(np.unique(hashes)) < size:
            raise ValueError("the keys of a perfect hash must be distinct")
        buckets = (hashes % size).astype(np.int64)
        shares_bucket = np.bincount(buckets, minlength=size)[buckets] > 1
        displacements = np.zeros(size, np.int32)
        key_in_slot = np.full(size, -1, np.int32)

        pending, seed = np.flatnonzero(shares_bucket), 0
        while len(pending):
            seed += 1
            slots = _hash_to_slots(hashes[pending], np.array([seed]), size)
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            collisions = (key_in_slot[slots] >= 0) | (slot_counts[inverse] > 1)
            placed = ~np.isin(buckets[pending], buckets[pending[collisions]])
            key_in_slot[slots[placed]], displacements[buckets[pending[placed]]] = (
                pending[placed],
                seed,
            )
            pending = pending[~placed]

        singletons = np.flatnonzero(~shares_bucket)
        free_slots = np.flatnonzero(key_in_slot < 0)
        key_in_slot[free_slots], displacements[buckets[singletons]] = (
            singletons,
            -free_slots,
        )
        return PerfectHash(keys, displacements, key_in_slot)

    def find(self, wanted: pa.Array) -> np.ndarray:
        """Return the index of each byte string in `keys`, or -1 if it is not found."""
        size = len(self.keys)
        hashes = hash_strings(wanted)
        displacements = self.displacements[hashes % size]
        indices = self.key_in_slot[
            np.where(
                displacements > 0,
                _hash_to_slots(hashes, displacements, size),
                -displacements,
            )
        ]
        return np.where(
            to_numpy(pc.equal(self.keys.take(indices), wanted)), indices, -1
        )


def _hash_to_slots(hashes: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    return (splitmix64(hashes ^ splitmix64(seeds)) % size).astype(np.int64)
