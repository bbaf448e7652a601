"""Principal components and approximate neighbour graphs of learned vectors."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankkit.config import written
from rankkit.functions.hashing import draw
from rankkit.operators.neighbours import group_topk

#: Vectors whose distances to all centres are held at a time.
ROWS = 1024
#: Members that a cell has on average at least.
CELL_ROWS = 512


def pca_project(vectors: DataFrame, k: int = 50, zero_tol: float = 1e-12) -> DataFrame:
    """id, components: centred scores on the k leading principal directions.

    The covariance matrix (dimension x dimension) is aggregated across the
    cluster by Spark ML and only it is decomposed on the driver.  Each
    direction is signed so its largest-magnitude coordinate is positive, and
    a direction of zero variance gives 0.  Scores are computed in Arrow
    batches with the small direction matrix broadcast.
    """
    spark = vectors.sparkSession
    vec = vectors.select("id", array_to_vector("features").alias("v"))
    n, dim = vectors.agg(F.count("*"), F.max(F.size("features"))).first()
    if dim is None:
        return spark.createDataFrame([], "id bigint, components array<double>")
    if k > dim:
        raise ValueError(f"k={k} exceeds the vector dimension {dim}")
    if n == 1:
        return vectors.select("id", F.array_repeat(F.lit(0.0), k).alias("components"))
    model = PCA(k=k, inputCol="v", outputCol="_pc").fit(vec)
    directions = model.pc.toArray().copy()
    variance = model.explainedVariance.toArray()
    for j in range(k):
        col = directions[:, j]
        if variance[j] <= zero_tol:
            directions[:, j] = 0.0
        elif col[np.argmax(np.abs(col))] < 0:
            directions[:, j] = -col
    mean = vec.select(Summarizer.mean(F.col("v")).alias("m")).first()["m"].toArray()
    shared = spark.sparkContext.broadcast((mean, directions))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def project(features: pd.Series) -> pd.Series:
        m, w = shared.value
        if features.empty:
            return pd.Series([], dtype=object)
        x = np.vstack(features.to_numpy()).astype(np.float64) - m
        return pd.Series(list(x @ w))

    return vectors.select("id", project("features").alias("components"))


def approx_knn_graph(
    vectors: DataFrame,
    k: int = 100,
    n_cells: int | None = None,
    probe_factor: float = 4.0,
    min_probes: int = 2,
    refine: bool = True,
    max_group_rows: int = 4096,
    seed: int = 42,
) -> DataFrame:
    """id, pos, neighbour, distance: near neighbours by probing cells.

    Vectors are assigned to the nearest of ``n_cells`` centres (a seeded hash
    sample, about sqrt(n), but fewer where cells would be so small that sending
    vectors to them costs more than comparing).  First each vector searches the cells nearest to
    it until they hold ``probe_factor * k`` vectors (at least ``min_probes``
    cells).  With ``refine``, its k-th distance r found so far then bounds
    where a closer vector can still be: only cells whose centre lies within
    r plus the cell's radius are searched as well, so the result has no
    misses while clustered data still prunes most pairs.  Without it the
    first pass alone answers, comparing only a fixed share of pairs.

    A crowded cell is split into sub-blocks of about ``max_group_rows`` members,
    and the queries that probe it into parts of about as many, so no group
    grows with one hot cell or with the number of queries.  Distances are exact, each neighbour is met in
    exactly one group per pass, and lists are sorted with ties to the lower id.
    """
    spark = vectors.sparkSession
    n = vectors.count()
    k = max(0, min(k, n - 1))
    if k == 0:
        return spark.createDataFrame([], "id bigint, pos int, neighbour bigint, distance double")
    m = n_cells or max(1, min(4096, int(round(math.sqrt(n))), n // CELL_ROWS))
    sample = vectors.orderBy(draw(seed, "knn_cells", F.col("id")), "id").limit(m).collect()
    centres = np.vstack([np.asarray(r["features"], dtype=np.float64) for r in sample])
    m = len(centres)
    shared = spark.sparkContext.broadcast(centres)

    def _centre_distances(features: pd.Series) -> np.ndarray:
        c = shared.value
        x = np.vstack(features.to_numpy()).astype(np.float64)
        d2 = (x * x).sum(1)[:, None] + (c * c).sum(1)[None, :] - 2.0 * (x @ c.T)
        return np.sqrt(np.maximum(d2, 0.0))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def cells_by_distance(features: pd.Series) -> pd.Series:
        if features.empty:
            return pd.Series([], dtype=object)
        near = []
        for lo in range(0, len(features), ROWS):
            d = _centre_distances(features[lo:lo + ROWS])
            near += list(np.argsort(d, axis=1, kind="stable").astype(np.int32))
        return pd.Series(near)

    @F.pandas_udf(T.DoubleType())
    def home_distance(features: pd.Series, home: pd.Series) -> pd.Series:
        if features.empty:
            return pd.Series([], dtype=np.float64)
        parts = []
        for lo in range(0, len(features), ROWS):
            d = _centre_distances(features[lo:lo + ROWS])
            parts.append(d[np.arange(len(d)), home[lo:lo + ROWS].to_numpy()])
        return pd.Series(np.concatenate(parts))

    placed = vectors.select("id", "features", cells_by_distance("features").alias("_near"))
    placed = placed.withColumn("_home", F.col("_near")[0])
    placed = written(placed.withColumn("_hdist", home_distance("features", "_home")), "placed_vectors")
    cells = placed.groupBy("_home").agg(
        F.count(F.lit(1)).alias("_size"), F.max("_hdist").alias("_radius")
    ).collect()  # one row per cell
    size_of = np.zeros(m, dtype=np.int64)
    radius_of = np.zeros(m, dtype=np.float64)
    for r in cells:
        size_of[r["_home"]] = r["_size"]
        radius_of[r["_home"]] = r["_radius"]
    subs = np.maximum(1, np.ceil(size_of / max_group_rows)).astype(np.int64)
    target = probe_factor * (k + 1)
    cell_info = spark.sparkContext.broadcast((size_of, radius_of))

    def _first_cells(near) -> np.ndarray:
        order = np.asarray(near)
        reach = np.cumsum(cell_info.value[0][order])
        count = int(np.searchsorted(reach, target)) + 1
        return order[: max(min_probes, count)].astype(np.int32)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def first_probes(near: pd.Series) -> pd.Series:
        return pd.Series([_first_cells(o) for o in near])

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def second_probes(features: pd.Series, near: pd.Series, bound: pd.Series) -> pd.Series:
        if features.empty:
            return pd.Series([], dtype=object)
        radius = cell_info.value[1]
        out = []
        for i, (o, r) in enumerate(zip(near, bound)):
            if i % ROWS == 0:
                d = _centre_distances(features[i:i + ROWS])
            done = set(_first_cells(o).tolist())
            reachable = np.nonzero((d[i % ROWS] - radius <= r * (1 + 1e-9) + 1e-12) & (cell_info.value[0] > 0))[0]
            out.append(np.array([c for c in reachable if c not in done], dtype=np.int32))
        return pd.Series(out)

    sub_counts = spark.createDataFrame(
        [(int(c), int(subs[c])) for c in range(m)], "_cell int, _nsub int"
    )  # one row per cell

    def search(queries: DataFrame) -> DataFrame:
        queries = written(queries, "cell_queries")
        queries = queries.select("id", "features", F.explode("_cells").alias("_cell"))
        parts = F.ceil(F.count(F.lit(1)) / max_group_rows).cast("int")
        wanted = queries.groupBy("_cell").agg(parts.alias("_nparts"))  # one row per cell
        q = queries.join(F.broadcast(sub_counts), "_cell").join(F.broadcast(wanted), "_cell").select(
            "id", "features", "_cell", F.pmod(F.xxhash64("id"), F.col("_nparts")).cast("int").alias("_part"),
            F.explode(F.sequence(F.lit(0), F.col("_nsub") - 1)).alias("_sub"),
            F.lit(0).alias("_role"),
        )
        members = (
            placed.select("id", "features", F.col("_home").alias("_cell"))
            .join(F.broadcast(wanted), "_cell")
            .join(F.broadcast(sub_counts), "_cell")
            .select(
                "id", "features", "_cell", F.explode(F.sequence(F.lit(0), F.col("_nparts") - 1)).alias("_part"),
                F.pmod(F.xxhash64("id"), F.col("_nsub")).cast("int").alias("_sub"),
                F.lit(1).alias("_role"),
            )
        )
        return group_topk(q.unionByName(members), ["_cell", "_sub", "_part"], k, "euclidean", True)

    first = search(placed.select("id", "features", first_probes("_near").alias("_cells")))
    if refine:
        first = written(first, "first_neighbours")
        bounds = first.groupBy("query_id").agg(
            F.when(F.count(F.lit(1)) >= k, F.max("score"))
            .otherwise(F.lit(float("inf")))
            .alias("_bound")
        )
        pending = placed.join(bounds.withColumnRenamed("query_id", "id"), "id", "left").select(
            "id", "features",
            second_probes("features", "_near", F.coalesce("_bound", F.lit(float("inf")))).alias("_cells"),
        )
        both = first.unionByName(search(pending))
        w = Window.partitionBy("query_id").orderBy(F.col("score").asc(), F.col("cand_id").asc())
        first = both.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)
    return first.select(
        F.col("query_id").alias("id"), F.col("pos").cast("int").alias("pos"),
        F.col("cand_id").alias("neighbour"), F.col("score").alias("distance"),
    )
