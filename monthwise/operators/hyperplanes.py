"""Random-hyperplane locality-sensitive hashing (LSH) to bucket highly correlated profiles together.

Profiles on the same side of every hyperplane in a *band* hash to the same bucket (Charikar, 2002).
Larger tables use more planes per band to keep buckets small, and more bands to maintain recall.
Buckets depend only on the data, never on the cluster configuration.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, pandas_udf, posexplode_outer, size

# Shuffling a profile costs as much as a thousand dot products, so smaller buckets are not faster.
BUCKET_SIZE = 1024
# Minimum and maximum planes per band. A band's signature must fit in a signed 64-bit integer.
PLANES = (8, 62)
# Unrelated funds still share market exposure, so they usually fall on the same side of a plane.
UNRELATED_CORRELATION = 0.5


@dataclass(frozen=True)
class Bands:
    """The hyperplanes of each LSH band, and the number of buckets its signatures are mapped to."""

    planes: np.ndarray
    n_buckets: int

    @classmethod
    def for_search(
        cls,
        profiles: DataFrame,
        threshold: float,
        recall: float,
        bucket_size: int | None = None,
    ) -> "Bands":
        """Build bands so a pair correlated at ``threshold`` collides with probability ``recall``."""
        n_profiles, n_dims = profiles.agg(count("*"), F.max(size("profile"))).first()
        bucket_size = bucket_size or BUCKET_SIZE
        n_bands, n_planes = band_layout(n_profiles, threshold, recall, bucket_size)
        planes = np.random.default_rng(0).standard_normal(
            (n_bands, n_dims or 1, n_planes)
        )
        # Most signatures are rare. Sharing buckets avoids a Python call each, and loses no pairs.
        return cls(planes, 2 * math.ceil(2 * n_profiles / bucket_size) + 1)

    def buckets(self, matrix: np.ndarray, band: int) -> np.ndarray:
        """Return the bucket of each row of ``matrix`` for the given band."""
        bits = matrix @ self.planes[band] > 0
        return bits @ (1 << np.arange(bits.shape[1], dtype=np.int64)) % self.n_buckets

    def place(self, profiles: DataFrame) -> DataFrame:
        """Explode each row into one row per ``band``, with the ``bucket`` of its ``profile``."""

        @pandas_udf("array<long>")
        def compute_buckets(profile: pd.Series) -> pd.Series:
            matrix = np.stack(profile)
            per_band = [self.buckets(matrix, band) for band in range(len(self.planes))]
            return pd.Series(list(np.column_stack(per_band)))

        band_buckets = posexplode_outer(compute_buckets("profile")).alias(
            "band", "bucket"
        )
        return profiles.select("*", band_buckets)


def band_layout(
    n_profiles: int, threshold: float, recall: float, bucket_size: int
) -> tuple[int, int]:
    """Return the number of LSH bands and hyperplanes per band that a search needs."""

    def collision_probability(correlation: float) -> float:
        return 1 - math.acos(correlation) / math.pi

    log_reduction = math.log(max(n_profiles / bucket_size, 1))
    n_required = math.ceil(
        log_reduction / -math.log(collision_probability(UNRELATED_CORRELATION))
    )
    n_planes = int(np.clip(n_required, *PLANES)) if recall < 1 else 0
    band_recall = collision_probability(threshold) ** n_planes
    if band_recall == 1:
        return 1, n_planes
    return math.ceil(math.log(1 - recall) / math.log(1 - band_recall)), n_planes
