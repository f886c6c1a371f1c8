"""Locality-sensitive filters on the sphere (Becker, Ducas, Gama and Laarhoven, 2016).

A vector passes a filter if its inner product with the filter's direction exceeds a threshold (the cap
height), so similar vectors share many filters. The directions of a random product code are all
combinations of one subcode from each of a few orthogonal blocks. There are too many for a brute-force
search, but the inner product is a sum over the blocks, so the matches can be enumerated directly.
"""

import math

import numpy as np

from martkit.llm.arrays import RaggedArray

# Target average number of unrelated vectors per filter. Code size scales with the input to maintain it.
OCCUPANCY = 0.05

_MAX_SUBCODES = 128
_MIN_DIRECTIONS = 1 << 12
_MIN_DIMENSION = 64
_TRIAL_PAIRS = 8192


class ProductCodes:
    """Independent random product codes, enough to find a pair at similarity ``cosine`` with probability ``recall``."""

    def __init__(
        self, dimension: int, vectors: int, cosine: float, recall: float, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        num_directions = max(vectors / OCCUPANCY, _MIN_DIRECTIONS)
        self.blocks = math.ceil(math.log(num_directions, _MAX_SUBCODES))
        self.subcodes = math.ceil(num_directions ** (1 / self.blocks))
        self.dimension = max(dimension, _MIN_DIMENSION)
        self.height = _cap_height(self.dimension, self.subcodes**-self.blocks)
        self.codes = [self._draw(rng)]

        samples, offset = _l2_normalize(
            rng.normal(size=(2, _TRIAL_PAIRS, self.dimension))
        )
        offset = _l2_normalize(
            offset - samples * (offset * samples).sum(axis=1, keepdims=True)
        )
        neighbours = cosine * samples + (1 - cosine**2) ** 0.5 * offset
        decoded = [self.decode(side, self.codes[0]) for side in (samples, neighbours)]
        num_collisions = len(
            {row for row, _ in set(zip(*decoded[0])) & set(zip(*decoded[1]))}
        )
        # Subtract two standard errors so that sampling noise doesn't overestimate recall.
        recall_per_code = (
            max(num_collisions - 2 * num_collisions**0.5, 1) / _TRIAL_PAIRS
        )
        self.codes += [
            self._draw(rng)
            for _ in range(int(math.log(1 - recall, 1 - recall_per_code)))
        ]

    def filters(
        self, unit_vectors: np.ndarray, code_slice: slice = slice(None)
    ) -> RaggedArray:
        """Return the ids of all filters that each unit vector passes in the selected codes."""
        num_codes = len(self.codes)
        decoded = {
            i: self.decode(unit_vectors, self.codes[i])
            for i in range(num_codes)[code_slice]
        }
        rows = np.concatenate([rows for rows, _ in decoded.values()])
        ids = np.concatenate(
            [codewords * num_codes + i for i, (_, codewords) in decoded.items()]
        )
        return RaggedArray.of_sizes(
            ids[np.argsort(rows, kind="stable")],
            np.bincount(rows, minlength=len(unit_vectors)),
        )

    def nearest(self, unit_vectors: np.ndarray, code_slice: slice) -> RaggedArray:
        """Return the id of each unit vector's nearest direction in each selected code. Zero vectors get no ids."""
        place_values = self.subcodes ** np.arange(self.blocks)
        codes = self.codes[code_slice]
        codewords = np.column_stack(
            [
                self._scores(unit_vectors, code).argmax(axis=2) @ place_values
                for code in codes
            ]
        )
        ids = codewords * len(codes) + np.arange(len(codes))
        is_nonzero = unit_vectors.any(axis=1)
        return RaggedArray.of_sizes(ids[is_nonzero].ravel(), is_nonzero * len(codes))

    def decode(
        self, unit_vectors: np.ndarray, code: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """List-decode one code, returning the row indices and codewords whose inner product reaches the cap height.

        A partial codeword is pruned if even the best subcodes of the remaining blocks cannot reach the height.
        """
        scores = self._scores(unit_vectors, code)
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=1) - self.height
        rows = np.flatnonzero(slack >= 0)
        codewords = np.zeros(len(rows), np.int64)
        slack = slack[rows]
        for block in range(self.blocks):
            next_slack = (slack - max_scores[rows, block])[:, None] + scores[
                rows, block
            ]
            idx, subcode = np.nonzero(next_slack >= 0)
            rows = rows[idx]
            codewords = codewords[idx] * self.subcodes + subcode
            slack = next_slack[idx, subcode]
        return rows, codewords

    def _scores(self, unit_vectors: np.ndarray, code: np.ndarray) -> np.ndarray:
        return (unit_vectors.astype(np.float32) @ code).reshape(
            len(unit_vectors), self.blocks, self.subcodes
        )

    def _draw(self, rng: np.random.Generator) -> np.ndarray:
        """Sample a code with a column per subcode. Blocks are orthogonal, so one column from each sums to unit norm."""
        rotation, _ = np.linalg.qr(rng.normal(size=(self.dimension, self.dimension)))
        blocks = np.array_split(rotation, self.blocks)
        subcodes = [
            _l2_normalize(rng.normal(size=(self.subcodes, len(axes)))) @ axes
            for axes in blocks
        ]
        return (np.vstack(subcodes).T / self.blocks**0.5).astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _cap_height(dimension: int, area_fraction: float) -> float:
    """Return the inner product threshold whose spherical cap covers ``area_fraction`` of the sphere."""
    heights = np.linspace(1, -1, 100_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )
