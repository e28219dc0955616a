"""Partition profiles into Voronoi cells so that an exact search can prune distant cells.

Each profile is assigned to its nearest centroid. Its distance to any profile in another cell is
bounded below by its distance to the hyperplane that bisects the two centroids.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pandas_udf, xxhash64

# Centroids are fitted on a bounded sample. They affect pruning efficiency, never the results.
MAX_CELLS = 1024
SAMPLE_PER_CELL = 16
REFINEMENT_ITERATIONS = 5
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Cells:
    """Voronoi cells defined by unit-norm centroids."""

    centres: np.ndarray

    @classmethod
    def around(cls, profiles: DataFrame, n_cells: int) -> "Cells":
        """Fit up to ``n_cells`` centroids with a few k-means iterations on a ``profile`` sample."""
        n_cells = int(np.clip(n_cells, 1, MAX_CELLS))
        hash_ordered = profiles.select("profile").orderBy(xxhash64("profile"))
        sample = np.array(
            [row.profile for row in hash_ordered.take(n_cells * SAMPLE_PER_CELL)]
        )
        centres = sample[:n_cells]
        for _ in range(REFINEMENT_ITERATIONS if len(centres) > 1 else 0):
            sums = centres / 2
            np.add.at(sums, (sample @ centres.T).argmax(axis=1), sample)
            centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        return cls(centres)

    def in_reach(self, threshold: Column, n_cells: Column | None = None) -> Column:
        """Return the cells to probe: a row's own, then any that may hold a match at ``threshold``.

        If ``n_cells`` is given, only the first ``n_cells`` centroids are used for the row.
        """
        centres = self.centres

        @pandas_udf("array<int>")
        def find_cells(
            profile: pd.Series, min_corr: pd.Series, n_active: pd.Series
        ) -> pd.Series:
            is_active = np.arange(len(centres)) < n_active.to_numpy()[:, None]
            similarity = np.where(is_active, np.stack(profile) @ centres.T, -np.inf)
            nearest = similarity.argmax(axis=1)
            bound = _distance(min_corr.to_numpy()[:, None]) * _distance(
                centres[nearest] @ centres.T
            )
            probe = similarity.max(axis=1, keepdims=True) - similarity <= bound
            probe[np.arange(len(nearest)), nearest] = False
            return pd.Series(
                [np.append(c, np.flatnonzero(row)) for c, row in zip(nearest, probe)]
            )

        return find_cells(
            "profile", threshold, lit(len(centres)) if n_cells is None else n_cells
        )


def _distance(correlation: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * correlation, 0) + ROUNDING_TOLERANCE)
