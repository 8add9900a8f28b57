"""K-means clustering of points in the plane, refined to an exact fixed point.

Spark ML's ``KMeans`` (k-means|| initialisation, distributed Lloyd iterations) finds the
starting centres. Its result may stop on an iteration limit or tolerance, so the centres
are then refined with exact Lloyd steps written as DataFrame expressions until every
point's nearest centre and every centre's mean agree: then each point belongs to its
nearest centre and each centre is the mean of its points. Only the K centres travel
through the driver; assignment is a per-row expression over a literal array of K
centres, and the means are one grouped aggregate over K groups.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MLLIB_ITERATIONS = 100
MAX_REFINE = 10_000
TOLERANCE = 1e-9


def nearest_centre(x: str, y: str, centres: list[tuple[float, float]]) -> Column:
    """Index of the centre nearest to (x, y); the first one wins a tie."""
    dists = F.array(*[(F.col(x) - cx) * (F.col(x) - cx) + (F.col(y) - cy) * (F.col(y) - cy)
                      for cx, cy in centres])
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def _means(points: DataFrame, x: str, y: str, centres: list[tuple[float, float]]) -> list[tuple]:
    assigned = points.select(nearest_centre(x, y, centres).alias("_c"), x, y)
    rows = assigned.groupBy("_c").agg(F.avg(x).alias("_x"), F.avg(y).alias("_y"),
                                      F.count(F.lit(1)).alias("_n")).collect()
    return sorted((r["_c"], r["_x"], r["_y"], r["_n"]) for r in rows)


def kmeans_fixed_point(points: DataFrame, x: str, y: str, k: int, seed: int = 7,
                       max_refine: int = MAX_REFINE) -> list[tuple]:
    """Centres (index, x, y, points) of a k-means partition that is a Lloyd fixed point."""
    vectors = VectorAssembler(inputCols=[x, y], outputCol="_features").transform(points.select(x, y))
    model = KMeans(k=k, seed=seed, featuresCol="_features", maxIter=MLLIB_ITERATIONS, tol=0.0).fit(vectors)
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    means = _means(points, x, y, centres)
    for _ in range(max_refine):
        moved = max(abs(centres[c][0] - mx) + abs(centres[c][1] - my) for c, mx, my, _n in means)
        empty = len(means) < len(centres)
        centres = [(mx, my) for _c, mx, my, _n in means]
        if moved <= TOLERANCE and not empty:
            break
        means = _means(points, x, y, centres)
    else:
        raise RuntimeError(f"centres still moved after {max_refine} steps")
    return [(i, cx, cy, n) for i, (c, cx, cy, n) in enumerate(means)]
