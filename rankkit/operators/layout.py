"""Two-dimensional maps of vectors: UMAP and t-SNE as Spark jobs.

Both start from a nearest-neighbour graph, turn its distances into symmetric edge
weights and lower a loss: neighbours pull each other closer, and all points push each
other apart.  Points are dealt to blocks that lie together on the plane.  Each round,
every block moves its own points by many gradient steps while the rest stands still.
Points of other blocks act through the cells of a grid, as their number and centre, so
a task never needs more than its block, its edges and a table of bounded size.

UMAP weights (McInnes et al., 2018): for each point, with r its nearest distance, s is
found by bisection so that the sum of exp(-(d - r) / s) equals log2(k); the two
directions a and b of a pair join to a + b - ab.  t-SNE weights (van der Maaten, 2014):
Gaussian affinities whose width gives them the wanted perplexity, averaged over both
directions.  Coordinates are written after every round, so a lost executor costs one
round at most.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankkit.config import written
from rankkit.operators.embedding import pca_project

_WEIGHTS = T.ArrayType(T.DoubleType())
#: Cells along each side of the grid.
SIDE = 64
#: Standard deviation of the starting layout's first axis.
SPREAD = 3.0


@dataclass(frozen=True)
class FuzzyCurve:
    """Neighbours at squared distance d are alike by 1 / (1 + a d^b)."""

    a: float
    b: float
    normalised = False

    def pull(self, d: np.ndarray) -> np.ndarray:
        return 2 * self.a * self.b * d ** (self.b - 1) / (1 + self.a * d**self.b)

    def push(self, d: np.ndarray) -> np.ndarray:
        return 2 * self.b / (d * (1 + self.a * d**self.b))


class StudentCurve:
    """Neighbours at squared distance d are alike by 1 / (1 + d), as a share of all."""

    normalised = True

    def pull(self, d: np.ndarray) -> np.ndarray:
        return 4 / (1 + d)

    def push(self, d: np.ndarray) -> np.ndarray:
        return 4 / (1 + d) ** 2


#: The curves of UMAP for a minimum distance, at spread 1.
CURVES = {0.1: FuzzyCurve(1.577, 0.895), 1.0: FuzzyCurve(0.115, 1.929)}


def _padded(rows: pd.Series) -> np.ndarray:
    width = max((len(r) for r in rows), default=0)
    out = np.full((len(rows), max(width, 1)), np.inf)
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out


@F.pandas_udf(_WEIGHTS)
def _fuzzy_weights(distances: pd.Series) -> pd.Series:
    d = _padded(distances)
    present = np.isfinite(d)
    k = present.sum(1)
    rho = np.where(present, d, np.inf).min(1)
    rho = np.where(np.isfinite(rho), rho, 0.0)
    excess = np.where(present, np.maximum(d - rho[:, None], 0.0), np.inf)
    target = np.log2(np.maximum(k, 2))
    lo, hi = np.full(len(d), 1e-12), np.full(len(d), 1e6)
    for _ in range(80):
        mid = np.sqrt(lo * hi)
        total = np.exp(-excess / mid[:, None]).sum(1)
        too_big = total > target
        hi = np.where(too_big, mid, hi)
        lo = np.where(too_big, lo, mid)
    w = np.exp(-excess / np.sqrt(lo * hi)[:, None])
    return pd.Series([w[i, : k[i]] for i in range(len(d))])


def _tsne_weights_udf(perplexity: float):
    @F.pandas_udf(_WEIGHTS)
    def weights(distances: pd.Series) -> pd.Series:
        d = _padded(distances)
        present = np.isfinite(d)
        k = present.sum(1)
        d2 = np.where(present, d, 0.0) ** 2
        target = np.log(np.minimum(perplexity, np.maximum(k - 1, 1)))
        lo, hi = np.full(len(d), -30.0), np.full(len(d), 30.0)
        for _ in range(80):
            mid = (lo + hi) / 2
            logits = np.where(present, -np.exp(mid)[:, None] * d2, -np.inf)
            logits -= logits.max(1, keepdims=True)
            p = np.exp(logits)
            p /= p.sum(1, keepdims=True)
            entropy = -(np.where(p > 0, p * np.log(np.where(p > 0, p, 1.0)), 0.0)).sum(1)
            too_flat = entropy > target
            lo = np.where(too_flat, mid, lo)
            hi = np.where(too_flat, hi, mid)
        logits = np.where(present, -np.exp((lo + hi) / 2)[:, None] * d2, -np.inf)
        logits -= logits.max(1, keepdims=True)
        p = np.exp(logits)
        p /= p.sum(1, keepdims=True)
        return pd.Series([p[i, : k[i]] for i in range(len(d))])

    return weights


def _directed_edges(graph: DataFrame, weights_udf) -> DataFrame:
    """i, j, w from each id's neighbour list (at most k rows per id)."""
    lists = graph.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "neighbour", "distance"))).alias("_l")
    )
    with_w = lists.select(
        "id",
        F.col("_l.neighbour").alias("_nb"),
        weights_udf(F.col("_l.distance")).alias("_w"),
    )
    return with_w.select(
        F.col("id").alias("i"), F.explode(F.arrays_zip("_nb", "_w")).alias("_e")
    ).select("i", F.col("_e._nb").alias("j"), F.col("_e._w").alias("w"))


def _symmetric(directed: DataFrame, how: str) -> DataFrame:
    """Both directions of every pair with the combined weight."""
    lo, hi = F.least("i", "j"), F.greatest("i", "j")
    pairs = directed.groupBy(lo.alias("a"), hi.alias("b")).agg(
        F.sum("w").alias("s"), F.count(F.lit(1)).alias("c"),
        F.min("w").alias("mn"), F.max("w").alias("mx"),
    )
    if how == "fuzzy":
        w = F.when(F.col("c") == 2, F.col("s") - F.col("mn") * F.col("mx")).otherwise(F.col("s"))
    else:
        w = F.col("s") / 2.0
    both = F.array(
        F.struct(F.col("a").alias("i"), F.col("b").alias("j")),
        F.struct(F.col("b").alias("i"), F.col("a").alias("j")),
    )
    return pairs.select(F.explode(both).alias("_p"), w.alias("w")).select(
        F.col("_p.i").alias("i"), F.col("_p.j").alias("j"), "w"
    )


def umap_edges(graph: DataFrame) -> DataFrame:
    return _symmetric(_directed_edges(graph, _fuzzy_weights), "fuzzy")


def tsne_edges(graph: DataFrame, perplexity: float) -> DataFrame:
    return _symmetric(_directed_edges(graph, _tsne_weights_udf(perplexity)), "mean")


def _initial(vectors: DataFrame) -> DataFrame:
    """id, x, y: the first two principal components; equal points are set apart a little."""
    start = pca_project(vectors, 2).select("id", F.col("components")[0].alias("x"), F.col("components")[1].alias("y"))
    unit = start.agg(F.stddev_pop("x")).first()[0] or 1.0

    def spread(axis: str) -> F.Column:
        noise = F.xxhash64(F.lit(axis), "id") / float(2**63) * 1e-3
        return (F.col(axis) / unit * SPREAD + noise).alias(axis)

    return start.select("id", spread("x"), spread("y"))


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a[:, None, 0] - b[None, :, 0]) ** 2 + (a[:, None, 1] - b[None, :, 1]) ** 2, 1e-12)


def _shift(xy: np.ndarray, to: np.ndarray, force: np.ndarray) -> np.ndarray:
    """Sum of force times (own place - other place) over the others."""
    return force.sum(1)[:, None] * xy - force @ to


def _mover(curve: FuzzyCurve | StudentCurve, cells: pd.DataFrame, steps: int, rate: float, momentum: float, damping: float):
    """The function that moves the points of one block."""

    def move(points: pd.DataFrame, ends: pd.DataFrame) -> pd.DataFrame:
        xy, mass = points[["x", "y"]].to_numpy(), points["mass"].to_numpy()
        number = pd.Index(points["id"])
        row, inside = number.get_indexer(ends["i"]), ends["inside"].notna().to_numpy()
        weight = np.zeros((len(xy), len(xy)))
        weight[row[inside], number.get_indexer(ends["inside"][inside].astype("int64"))] = ends["w"][inside]
        row, far = row[~inside], ends[~inside]
        far_xy, far_weight = far[["x", "y"]].to_numpy(), far["w"].to_numpy()

        # What the grid holds besides this block's points.
        own = points.assign(n=1).groupby("cell")[["n", "mass", "x", "y"]].sum()
        rest = cells.set_index("cell").sub(own, fill_value=0)
        rest = rest[rest["n"] > 0.5]
        there, n = rest[["x", "y"]].to_numpy() / rest[["n"]].to_numpy(), rest["n"].to_numpy()
        among = mass[:, None] + mass[None, :]
        np.fill_diagonal(among, 0.0)
        against = mass[:, None] * n + rest["mass"].to_numpy()
        between = n @ (1 / (1 + _squared(there, there))) @ n - n.sum() if curve.normalised else 0.0

        now, speed = xy.copy(), np.zeros_like(xy)
        for _ in range(steps):
            near, out = _squared(now, now), _squared(now, there)
            to_far = curve.pull(np.maximum(((now[row] - far_xy) ** 2).sum(1), 1e-12)) * far_weight
            pull, push, push_out = weight * curve.pull(near), among * curve.push(near), against * curve.push(out)
            if curve.normalised:
                total = between + (1 / (1 + near)).sum() - len(now) + 2 * ((1 / (1 + out)) @ n).sum()
                push, push_out = push / total, push_out / total
            slope = _shift(now, now, pull - push) - _shift(now, there, push_out)
            for axis in (0, 1):
                slope[:, axis] += np.bincount(row, to_far * (now[row, axis] - far_xy[:, axis]), len(now))
            stiffness = (pull + push).sum(1) + push_out.sum(1) + np.bincount(row, to_far, len(now))
            speed = momentum * speed - rate * slope / np.maximum(stiffness, 1e-300)[:, None]
            now = now + speed
        now = xy + damping * (now - xy) if len(rest) else now
        return pd.DataFrame({"id": points["id"], "x": now[:, 0], "y": now[:, 1], "mass": mass})

    return move


def _cells(points: DataFrame, turned: bool) -> DataFrame:
    """Add each point's grid cell, numbered along rows or, if turned, along columns."""
    low_x, high_x, low_y, high_y = points.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()

    def place(axis: str, low: float, high: float) -> F.Column:
        return F.least(F.floor((F.col(axis) - low) / max((high - low) / SIDE, 1e-300)), F.lit(SIDE - 1))

    across, along = place("x", low_x, high_x), place("y", low_y, high_y)
    if turned:
        across, along = along, across
    # Every other line runs back, so that cells in a row lie side by side.
    along = F.when(across % 2 == 0, along).otherwise(SIDE - 1 - along)
    return points.withColumn("cell", (across * SIDE + along).cast("int"))


def descend(
    points: DataFrame,
    edges: DataFrame,
    curve: FuzzyCurve | StudentCurve,
    rounds: int,
    steps: int,
    rate: float,
    momentum: float = 0.9,
    block_rows: int = 1024,
    damping: float = 0.7,
) -> DataFrame:
    """id, x, y after ``rounds`` rounds of ``steps`` gradient steps in every block.

    ``points`` (id, x, y, mass) push each other apart by the sum of their masses;
    ``edges`` (i, j, w) hold both directions.  A block has about ``block_rows`` points.
    With several blocks, points go only the share ``damping`` of their way, as the
    others move at the same time."""
    spark = points.sparkSession
    for turn in range(0 if points.isEmpty() else rounds):
        placed = _cells(points, turn % 2 == 1)
        cells = placed.groupBy("cell").agg(
            F.count("*").alias("n"), *(F.sum(c).alias(c) for c in ("mass", "x", "y"))
        ).orderBy("cell").toPandas()  # at most SIDE * SIDE rows
        starts = pd.DataFrame({"cell": cells["cell"], "n": cells["n"], "start": cells["n"].cumsum() - cells["n"]})
        starts = spark.createDataFrame(starts, "cell int, n long, start long")
        block = F.floor((F.col("start") + F.pmod(F.xxhash64("id"), "n")) / block_rows).alias("block")
        placed = placed.join(F.broadcast(starts), "cell").select("id", "x", "y", "mass", "cell", block)
        one = placed.select(F.col("id").alias("i"), F.col("block").alias("home"))
        other = placed.select(F.col("id").alias("j"), "x", "y", F.col("cell").alias("to_cell"), F.col("block").alias("to_block"))
        inside = F.when(F.col("home") == F.col("to_block"), F.col("j"))
        ends = (
            edges.join(one, "i").join(other, "j")
            .groupBy("home", "i", inside.alias("inside"), F.when(inside.isNull(), F.col("to_cell")).alias("to_cell"))
            .agg(F.sum("w").alias("w"), *((F.sum(F.col("w") * F.col(c)) / F.sum("w")).alias(c) for c in ("x", "y")))
        )
        move = _mover(curve, cells.astype("float64"), steps, rate, momentum, damping)
        moved = placed.groupBy("block").cogroup(ends.groupBy("home")).applyInPandas(move, points.schema)
        points = written(moved, "layout")
    return points.select("id", "x", "y")


def umap_layout(vectors: DataFrame, graph: DataFrame, min_dist: float = 0.1, rounds: int = 8, steps: int = 30, **options) -> DataFrame:
    """UMAP map (id, x, y) of vectors from their neighbour graph (id, pos, neighbour, distance).

    Every point pushes as if each of its edges drew five random others."""
    edges = written(umap_edges(graph).where("w > 0"), "layout_edges")
    start = _initial(vectors)
    degree = edges.groupBy(F.col("i").alias("id")).agg(F.sum("w").alias("degree"))
    mass = F.coalesce("degree", F.lit(0.0)) * (5 / 4 / max(vectors.count(), 1))
    points = written(start.join(degree, "id", "left").select("id", "x", "y", mass.alias("mass")), "layout")
    return descend(points, edges, CURVES[min_dist], rounds, steps, rate=1.0, **options)


def tsne_layout(vectors: DataFrame, graph: DataFrame, perplexity: float = 40.0, rounds: int = 16, steps: int = 30, **options) -> DataFrame:
    """t-SNE map (id, x, y) of vectors from a graph of about 3 x perplexity neighbours."""
    edges = written(tsne_edges(graph, perplexity), "layout_edges")
    total = edges.agg(F.sum("w")).first()[0] or 1.0
    points = written(_initial(vectors).withColumn("mass", F.lit(0.5)), "layout")
    return descend(points, edges.withColumn("w", F.col("w") / total), StudentCurve(), rounds, steps, rate=2.0, **options)
