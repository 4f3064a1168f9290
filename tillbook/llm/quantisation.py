"""Binary codes from iterative quantisation (Gong and Lazebnik, 2011) and a Hamming-distance LSH index over them."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import concat_ranges
from tillbook.llm.kernels import flatten_bytes

CODE_WORDS = 4
CODE_BITS = 64 * CODE_WORDS
NO_BALL = -1

_ITERATIONS = 30
# Approximate cost of shuffling one hash table entry, in code comparisons.
_COMPARISONS_PER_ENTRY = 500
# Assumed cost of computing one cosine similarity, in code comparisons.
_COMPARISONS_PER_COSINE = 5
_KEY_BITS = range(4, 33)
_CORE_CHOICES, _FLIP_RATE_STEP = 65, 0.01
_ROWS_PER_BATCH = 128
_BALL_SAMPLE, _LEAST_BALL = 2_000, 4


def normalise_vectors(vectors: pa.Array, dimensions: int | None = None) -> np.ndarray:
    """L2-normalise finite, non-zero vectors in double precision, zero-padding or truncating to ``dimensions``."""
    sizes = np.diff(flatten_bytes(vectors))
    matrix = np.zeros((len(vectors), sizes.max(initial=dimensions or 1)))
    matrix.ravel()[
        concat_ranges(np.arange(len(matrix)) * matrix.shape[1], sizes)
    ] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dimensions]


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Learn a rotation that reduces the quantisation error of centred points, alternating sign and Procrustes steps."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1], points.shape[1])))
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(points.T @ np.where(points @ rotation >= 0, 1.0, -1.0))
        rotation = u @ vt
    return rotation


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.int64)


@dataclass(frozen=True)
class Quantiser:
    """Centres unit vectors, projects them onto rotated principal components and binarises them by sign."""

    mean: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int = 0) -> "Quantiser":
        """Fit on a sample. A rotation yields one bit per dimension, so short vectors use several random initialisations."""
        rng = np.random.default_rng(seed)
        # Include the origin as an extra point so the mean never equals a vector, even if all vectors are identical.
        mean = sample.sum(axis=0) / (len(sample) + 1)
        centred = sample - mean
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
        points = centred @ components
        num_rotations = math.ceil(CODE_BITS / components.shape[1])
        return cls(
            mean,
            np.hstack(
                [components @ learn_rotation(points, rng) for _ in range(num_rotations)]
            )[:, :CODE_BITS],
        )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return _pack_bits((vectors - self.mean) @ self.projection >= 0)

    def offsets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's Euclidean distance from the mean."""
        return np.linalg.norm(vectors - self.mean, axis=1)

    def flip_rate(self, cosine: float, offset: float = 0.0) -> float:
        """Return the maximum expected bit flip rate at this cosine if either vector is at least ``offset`` from the mean.

        Centring widens the angle between two vectors, and the effect grows closer to the mean.
        """
        min_offset = 1 - np.linalg.norm(self.mean)
        squared_distance = 2 - 2 * cosine
        far = max(offset, min_offset)
        near = math.sqrt(max(far**2 - squared_distance, min_offset**2))
        return (
            math.acos(
                np.clip((far**2 + near**2 - squared_distance) / (2 * far * near), -1, 1)
            )
            / math.pi
        )


def _choose_lsh_params(
    num_rows: int, flip_rate: float, recall: float
) -> tuple[float, int, int]:
    """Return the minimum cost per row in code comparisons, and the key length and table count that achieve it."""
    table_counts = {
        bits: math.ceil(-math.log(1 - recall) / (1 - flip_rate) ** bits)
        for bits in _KEY_BITS
    }
    return min(
        (count * (_COMPARISONS_PER_ENTRY + num_rows / 2**bits), bits, count)
        for bits, count in table_counts.items()
    )


@dataclass(frozen=True)
class HammingIndex:
    """Bit-sampling LSH index with one table per mask. Retrieves codes that share a key and are within ``radius``."""

    masks: np.ndarray
    radius: int

    @classmethod
    def plan(
        cls, num_rows: int, flip_rate: float, recall: float, seed: int = 0
    ) -> "HammingIndex":
        """Build an index with the cheapest key length and enough tables to reach ``recall`` at this flip rate.

        Keys are disjoint substrings of the permuted code. Further bit permutations supply more keys when needed.
        """
        _, key_bits, num_tables = _choose_lsh_params(num_rows, flip_rate, recall)
        rng = np.random.default_rng(seed)
        keys_per_code = CODE_BITS // key_bits
        permutations = (
            rng.permutation(CODE_BITS)
            for _ in range(math.ceil(num_tables / keys_per_code))
        )
        masks = np.vstack(
            [
                positions // key_bits == np.arange(keys_per_code)[:, None]
                for positions in permutations
            ]
        )
        stddev = math.sqrt(CODE_BITS * flip_rate * (1 - flip_rate))
        return cls(
            _pack_bits(masks[:num_tables]),
            math.ceil(CODE_BITS * flip_rate + 5 * stddev),
        )

    def near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the pairs of left and right codes within the Hamming radius."""
        distances = np.zeros((len(left), len(right)), np.uint16)
        for word in range(CODE_WORDS):
            distances += np.bitwise_count(
                (left[:, word, None] ^ right[:, word].copy()).view(np.uint64)
            )
        return distances <= self.radius

    def first_met(self, pair_xors: np.ndarray, table_index: int) -> np.ndarray:
        """Return the indices of the pairs, given as XORed codes, that do not collide in any earlier table."""
        pair_indices = np.arange(len(pair_xors))
        for mask in self.masks[:table_index]:
            pair_indices = pair_indices[(pair_xors[pair_indices] & mask).any(axis=1)]
        return pair_indices

    def retrieved(self, pair_xors: np.ndarray) -> int:
        """Count the pairs, given as XORed codes, that are within the radius and collide in at least one table."""
        within_radius = pair_xors[
            np.bitwise_count(pair_xors.view(np.uint64)).sum(axis=1) <= self.radius
        ]
        return len(within_radius) - len(self.first_met(within_radius, len(self.masks)))


@dataclass(frozen=True)
class Balls:
    """Dense clusters with a radius small enough that any two members match without being compared."""

    centres: np.ndarray
    least_cosine: float

    @classmethod
    def find(cls, sample: np.ndarray, threshold: float) -> "Balls":
        """Greedily cover the sample's dense regions. Any cluster large enough to matter at scale will be sampled."""
        min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
        sample = sample[:_BALL_SAMPLE]
        adjacency = sample @ sample.T >= min_cosine
        unassigned = np.ones(len(sample), bool)
        centres = []
        for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
            if (
                unassigned[row]
                and (members := adjacency[row] & unassigned).sum() >= _LEAST_BALL
            ):
                centres.append(
                    sample[members].sum(axis=0)
                    / np.linalg.norm(sample[members].sum(axis=0))
                )
                unassigned &= ~members
        return cls(np.reshape(centres, (-1, sample.shape[1])), min_cosine)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the ball containing each unit vector, or ``NO_BALL``."""
        return (
            np.column_stack(
                [np.full(len(vectors), self.least_cosine), vectors @ self.centres.T]
            ).argmax(axis=1)
            + NO_BALL
        )


def _find_furthest_matches(
    sample: np.ndarray, in_core: np.ndarray, balls: np.ndarray, threshold: float
) -> np.ndarray:
    """Pair each non-core row with its least similar match outside its own ball, skipping rows that have none."""
    non_core_rows = np.flatnonzero(~in_core)
    pairs = [np.empty((0, 2), np.int64)]
    for start in range(0, len(non_core_rows), _ROWS_PER_BATCH):
        rows = non_core_rows[start : start + _ROWS_PER_BATCH]
        cosines = sample[rows] @ sample.T
        is_match = (cosines >= threshold) & (
            (balls[rows, None] != balls) | (balls == NO_BALL)
        )
        is_match[np.arange(len(rows)), rows] = False
        pairs.append(
            np.column_stack([rows, np.where(is_match, cosines, np.inf).argmin(axis=1)])[
                is_match.any(axis=1)
            ]
        )
    return np.vstack(pairs)


def _perturb_to_cosine(vectors: np.ndarray, cosine: float, seed: int = 0) -> np.ndarray:
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    orthogonal = np.random.default_rng(seed).standard_normal(vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def plan_search(
    sample: np.ndarray,
    num_rows: int,
    quantiser: Quantiser,
    balls: Balls,
    threshold: float,
    recall: float,
) -> tuple[float, HammingIndex]:
    """Return the core radius around the mean for brute-force comparison, and an LSH index for all other pairs.

    Codes approximate angles poorly near the mean. The tables are sized for the worst case outside the core, whether
    or not it occurs in the sample, and the core radius minimises the combined cost of both searches. The tables and
    Hamming radius then grow until they reach ``recall`` on both the sample's least similar matches and synthetic
    pairs at the threshold. If no index does, the core expands to include every vector.
    """
    offsets = quantiser.offsets(sample)
    mean_norm = np.linalg.norm(quantiser.mean)
    flip_rates = {
        radius: quantiser.flip_rate(threshold, radius)
        for radius in np.linspace(1 - mean_norm, 1 + mean_norm, _CORE_CHOICES)
    }

    def estimate_cost(radius: float) -> float:
        if flip_rates[radius] >= 0.5:
            return math.inf
        core_fraction = (offsets < radius).sum() / max(len(sample), 1)
        return (
            _choose_lsh_params(num_rows, flip_rates[radius], recall)[0]
            + _COMPARISONS_PER_COSINE * num_rows * core_fraction**2
        )

    core_radius = min(flip_rates, key=estimate_cost)
    codes = quantiser.codes(sample)
    in_core = offsets < core_radius
    left, right = _find_furthest_matches(
        sample, in_core, balls.assign(sample), threshold
    ).T
    validation_sets = codes[left] ^ codes[right], codes[~in_core] ^ quantiser.codes(
        _perturb_to_cosine(sample[~in_core], threshold)
    )
    for flip_rate in np.arange(flip_rates[core_radius], 0.5, _FLIP_RATE_STEP):
        index = HammingIndex.plan(num_rows, flip_rate, recall)
        if all(
            index.retrieved(pair_xors) >= recall * len(pair_xors)
            for pair_xors in validation_sets
        ):
            return core_radius, index
    return math.inf, HammingIndex.plan(num_rows, 0.0, recall)
