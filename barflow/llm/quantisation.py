"""Binary codes for unit vectors using iterative quantisation (Gong and Lazebnik, 2011)."""

import math
from dataclasses import dataclass

import numpy as np

from barflow.llm.arrays import splitmix64

SIGNATURE_BITS = 128
_MAX_COMPONENTS = 64
_MAX_TABLES = 128
_ITERATIONS = 25


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as long binary codes and splits each code into one key per hash table.

    A key is a substring of `key_bits` bits. The first `SIGNATURE_BITS` bits of a code form its signature, and the
    signatures of neighbours are expected to be within Hamming distance `radius`.
    """

    centre: np.ndarray
    planes: np.ndarray
    tables: int
    key_bits: int
    radius: int

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector. Falls back to seeded random hyperplanes if the dimension is not the fitted one."""
        dimension = vectors.shape[1]
        if dimension == len(self.centre):
            return (vectors - self.centre) @ self.planes > 0
        return (
            vectors
            @ np.random.default_rng(dimension).normal(
                size=(dimension, self.planes.shape[1])
            )
            > 0
        )

    def keys_and_signatures(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's keys, salted by table and dimension, and its signature packed into longs."""
        bits = self.bits(vectors)
        substrings = bits[:, : self.tables * self.key_bits].reshape(
            len(vectors), self.tables, self.key_bits
        )
        salts = splitmix64(
            np.arange(self.tables) + vectors.shape[1] * _MAX_TABLES
        ).view(np.int64)
        keys = substrings @ (1 << np.arange(self.key_bits)) ^ salts
        return keys, np.packbits(bits[:, :SIGNATURE_BITS], axis=1).view(np.int64)


def fit_quantiser(
    sample: np.ndarray, n_rows: int, threshold: float, recall: float
) -> Quantiser:
    """Fit a quantiser on a sample of unit vectors, for an index of `n_rows` vectors.

    The key length is chosen to keep buckets small at that size. The number of tables is then chosen so that a pair
    exactly at the threshold is found with probability `recall`; more similar pairs have higher recall. If a code needs
    more bits than there are principal components, several independently initialised rotations are concatenated.
    """
    rng = np.random.default_rng(0)
    dimension = sample.shape[1]
    # Drop near-duplicates, and add random directions so that a small sample still spans enough dimensions.
    deduplicated = sample[~np.triu(sample @ sample.T >= threshold, 1).any(axis=0)]
    sample = np.vstack(
        [deduplicated, unit_rows(rng.normal(size=(2 * _MAX_COMPONENTS, dimension)))]
    )
    centre = sample.mean(axis=0)
    axes = np.linalg.svd(sample - centre, full_matrices=False)[2][:_MAX_COMPONENTS].T
    projected = (sample - centre) @ axes

    planes = axes @ learn_rotation(projected, rng)
    rotated = _rotate_by_angle(sample, math.acos(threshold), rng)
    flip_prob = max(
        np.mean(((sample - centre) @ planes) * ((rotated - centre) @ planes) < 0),
        math.acos(threshold) / math.pi,
    )

    def estimate_tables(key_bits: int) -> int:
        return math.ceil(
            math.log1p(-recall) / math.log1p(-min((1 - flip_prob) ** key_bits, recall))
        )

    max_key_bits = min(max(n_rows.bit_length() + 2, 12), 48)
    key_bits = next(
        (
            bits
            for bits in range(max_key_bits, 1, -1)
            if estimate_tables(bits) <= _MAX_TABLES
        ),
        1,
    )
    while planes.shape[1] < max(estimate_tables(key_bits) * key_bits, SIGNATURE_BITS):
        planes = np.hstack([planes, axes @ learn_rotation(projected, rng)])
    radius = math.ceil(
        SIGNATURE_BITS * flip_prob
        + 4 * math.sqrt(SIGNATURE_BITS * flip_prob * (1 - flip_prob))
    )
    # With few components the rotations are correlated, so crossing one hyperplane flips a bit in each of them.
    return Quantiser(
        centre,
        planes,
        estimate_tables(key_bits),
        key_bits,
        max(radius, 2 * SIGNATURE_BITS // axes.shape[1]),
    )


def learn_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that moves centred data close to the hypercube's vertices, which balances the bits.

    Alternates between assigning points to their nearest vertices and solving the orthogonal Procrustes problem.
    """
    rotation = np.linalg.qr(rng.normal(size=(projected.shape[1],) * 2))[0]
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = u @ vt
    return rotation


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero rows in double precision, avoiding overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _rotate_by_angle(
    vectors: np.ndarray, angle: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector by `angle` towards another sample vector, a direction that the codes are sensitive to."""
    shuffled = rng.permutation(vectors)
    orthogonal = shuffled - vectors * np.sum(vectors * shuffled, axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    return math.cos(angle) * vectors + math.sin(angle) * orthogonal
