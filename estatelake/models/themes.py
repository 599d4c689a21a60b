"""Cluster listings into themes using k-means on their L2-normalized text vectors."""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.vectors import HAS_DIRECTION, to_matrix, unit_rows
from estatelake.scaling.scratch import cached
from estatelake.scaling.small_tables import local_table

CENTROID_SCHEMA = "theme int, centre array<double>"
CLUSTERS_PER_THEME = 3
NO_LIMIT = 2**31 - 1


def fit_themes(
    vectors: DataFrame, num_themes: int = 8, seed: int = 0, tolerance: float = 0.01
) -> DataFrame:
    """Fit theme centroids and return them as `(theme, centre)` rows.

    The result has fewer than `num_themes` rows only if there are fewer distinct vectors.

    A single k-means run often puts two themes in one cluster, so extra clusters are fitted, then
    merged and refined. Each run converges when no centroid moves more than `tolerance` in an
    iteration. `vectors` is read on every iteration, so pass a materialized table.
    """
    valid_vectors = vectors.filter(HAS_DIRECTION).select("vector")
    normalizer = Normalizer(inputCol="raw", outputCol="features")
    normalized = normalizer.transform(
        valid_vectors.select(array_to_vector("vector").alias("raw"))
    )
    kmeans = KMeans(
        k=num_themes * CLUSTERS_PER_THEME, maxIter=NO_LIMIT, tol=tolerance, seed=seed
    )
    centres = []
    with cached(normalized.select("features")) as features:
        if features.count():
            model = kmeans.fit(features)
            merged = _merge_clusters(
                model.clusterCenters(), model.summary.clusterSizes, num_themes
            )
            centres = _refine_centroids(valid_vectors, np.array(merged), tolerance)
    records = [
        {"theme": theme, "centre": centre.tolist()}
        for theme, centre in enumerate(centres)
    ]
    return local_table(vectors.sparkSession, records, CENTROID_SCHEMA)


def assign_themes(vectors: DataFrame, centres: DataFrame) -> DataFrame:
    """Replace each valid `vector` with its nearest `theme` and `squared_distance` to the centroid."""
    centre_table = centres.toArrow().sort_by("theme")
    theme_ids = centre_table["theme"].to_numpy()
    centre_matrix = to_matrix(centre_table["centre"])

    @F.arrow_udf("theme int, squared_distance double")
    def nearest_theme(batch: pa.Array) -> pa.Array:
        unit_vectors = unit_rows(to_matrix(batch))
        nearest = _nearest_centroids(unit_vectors, centre_matrix)
        squared_distances = np.square(unit_vectors - centre_matrix[nearest]).sum(axis=1)
        return pa.StructArray.from_arrays(
            [theme_ids[nearest], squared_distances], ["theme", "squared_distance"]
        )

    assigned = vectors.filter(HAS_DIRECTION).withColumn(
        "vector", nearest_theme("vector")
    )
    return assigned.selectExpr("* EXCEPT (vector)", "vector.*")


def _nearest_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def _refine_centroids(
    vectors: DataFrame, centres: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run Lloyd's algorithm from the given initial centroids, which MLlib does not support."""
    while True:
        sums = (
            vectors.mapInArrow(
                partial(_sum_cluster_vectors, centres), "cell long, part double"
            )
            .groupBy("cell")
            .agg(F.expr("sum(part) AS total"))
            .toArrow()
            .sort_by("cell")["total"]
            .to_numpy()
            .reshape(len(centres), -1)
        )
        sizes, previous_centres = sums[:, -1:], centres
        centres = np.where(
            sizes > 0, sums[:, :-1] / np.maximum(sizes, 1), previous_centres
        )
        if np.linalg.norm(centres - previous_centres, axis=1).max() <= tolerance:
            return centres


def _sum_cluster_vectors(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each cluster's unit vector sum followed by its size, flattened to one row per value."""
    sums = np.zeros((len(centres), centres.shape[1] + 1))
    for batch in batches:
        unit_vectors = unit_rows(to_matrix(batch["vector"]))
        is_member = (
            _nearest_centroids(unit_vectors, centres)
            == np.arange(len(centres))[:, None]
        )
        sums += is_member @ np.pad(unit_vectors, ((0, 0), (0, 1)), constant_values=1)
    yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})


def _merge_clusters(
    centres: list[np.ndarray], sizes: list[int], num_clusters: int
) -> list[np.ndarray]:
    """Merge clusters pairwise using Ward linkage until at most `num_clusters` remain."""
    clusters = [(size, centre) for size, centre in zip(sizes, centres) if size]

    def merge_cost(pair: tuple[int, int]) -> float:
        (m, a), (n, b) = clusters[pair[0]], clusters[pair[1]]
        return m * n / (m + n) * np.square(a - b).sum()

    while len(clusters) > num_clusters:
        first, second = min(combinations(range(len(clusters)), 2), key=merge_cost)
        (m, a), (n, b) = clusters[first], clusters.pop(second)
        clusters[first] = (m + n, (m * a + n * b) / (m + n))
    return [centre for _, centre in clusters]
