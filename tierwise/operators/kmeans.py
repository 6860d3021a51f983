"""Repeatable k-means on members' (freq, score) points.

The fit runs on distinct ``(freq, fraction)`` points of each group, each
weighted by ``n``, its number of members; weighting preserves the objective
and shrinks the data. Seeding is fixed: with the group's D points sorted by
``freq``, centre j of k starts at the point at 0-based position
``floor((2j+1)D/(2k))``. Each round assigns every point to its nearest centre
(squared Euclidean distance, ties to the lowest j) and moves each centre to
the n-weighted mean of its points; a centre without points stays put. A fit
stops when no centre moves, or after ``max_rounds`` rounds.

Points are summed up in cells first: one Spark aggregation for all groups puts
points with the same leading digits of ``freq`` together and keeps their number,
sums and bounding box. The rounds of a fit run over the cells of its group, which
are bounded in number however many members there are. A cell whose whole box is
nearest to one centre moves as one, exactly as its points would. Where a box lies
on a border between centres, the next aggregation takes that cell apart into its
points, and the fit is run again; most data need one to three aggregations. Sums
are exact decimals over sorted cells, so centres don't depend on the partitions.

Several fits can run side by side: per group, for several k (``ks``) and for
several starting points (``starts``); start 0 is the fixed seeding above.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.session import SMALL_TABLE_ROWS, collect_small, join_on_keys, keep, local_frame

MAX_ROUNDS = 300


def distinct_points(scores: DataFrame, keys) -> DataFrame:
    """The distinct (freq, fraction) points of each group with their member
    count ``n``."""
    return scores.groupBy(*keys, "freq", "fraction").agg(F.count(F.lit(1)).alias("n"))


def nearest(x: Column, y: Column, cx: Column, cy: Column) -> Column:
    """Struct ``(d, j)`` of the nearest centre among the arrays ``cx``, ``cy``:
    smallest squared distance, ties to the lowest index."""
    dist = F.transform(
        F.sequence(F.lit(0), F.size(cx) - 1),
        lambda j: F.struct(
            ((x - cx[j]) * (x - cx[j]) + (y - cy[j]) * (y - cy[j])).alias("d"),
            j.alias("j"),
        ),
    )
    return F.array_min(dist)


def seed_quantile(start: int, j: int, k: int) -> float:
    """Where in [0, 1) of the sorted points centre j of start ``start`` is
    seeded. Start 0 is the middle of k equal slices; starts 1 to 5 lean
    further towards the largest points, where a heavy tail needs more
    centres; higher starts take spread pseudo-random places."""
    base = (2 * j + 1) / (2 * k)
    if start == 0:
        return base
    if start <= 5:
        power = (2, 3, 5, 8, 13)[start - 1]
        return 1.0 - (1.0 - base) ** power
    # Stratified pseudo-random: one place in each of the k slices.
    u = math.modf(math.sin(start * 12.9898 + j * 78.233) * 43758.5453)[0]
    return (j + abs(u)) / k


def seed_position(start: int, j: int, k: int, d: int) -> int:
    """0-based position of the seed of centre j among d sorted points."""
    if start == 0:
        return ((2 * j + 1) * d) // (2 * k)
    return min(d - 1, max(0, int(math.floor(seed_quantile(start, j, k) * d))))


@dataclass
class KMeansFit:
    """Result of :func:`fit`. ``centres`` maps (group key tuple, start, k) to
    the list of final (freq, fraction) centres, indexed by cluster."""

    spark: SparkSession
    keys: list
    key_fields: list
    centres: dict
    rounds: dict = field(default_factory=dict)
    points: DataFrame | None = None
    quality: dict = field(default_factory=dict)
    frame: DataFrame | None = None
    held: list = field(default_factory=list)

    @property
    def on_driver(self) -> bool:
        """Whether every centre is held on the driver (a small model)."""
        return self.frame is None

    def centres_frame(self) -> DataFrame:
        """One row per group, start, k and cluster with the centre."""
        schema = T.StructType(
            [*self.key_fields,
             T.StructField("start", T.IntegerType()),
             T.StructField("k", T.IntegerType()),
             T.StructField("cluster", T.IntegerType()),
             T.StructField("freq", T.DoubleType()),
             T.StructField("fraction", T.DoubleType())]
        )
        rows = [
            (*g, s, k, j, float(c[0]), float(c[1]))
            for (g, s, k), cs in sorted(self.centres.items(), key=lambda kv: repr(kv[0]))
            for j, c in enumerate(cs)
        ]
        held = local_frame(self.spark, rows, schema)
        if self.frame is None:
            return held
        return self.frame.select(*[f.name for f in schema.fields]).unionByName(held)

    def centre_arrays(self, fits=None, start: int | None = None, k: int | None = None) -> DataFrame:
        """One row per fit with arrays ``cx``, ``cy`` of its centres,
        optionally only the fits of one start and k."""
        if fits is not None:
            return _centre_arrays(self.spark, self.key_fields, fits)
        held = {
            fk: cs for fk, cs in self.centres.items() if (start is None or fk[1] == start) and (k is None or fk[2] == k)
        }
        arrays = _centre_arrays(self.spark, self.key_fields, held)
        if self.frame is None:
            return arrays
        f = self.frame
        if start is not None:
            f = f.where(F.col("start") == start)
        if k is not None:
            f = f.where(F.col("k") == k)
        ordered = f.groupBy(*self.keys, "start", "k").agg(
            F.array_sort(F.collect_list(F.struct("cluster", "freq", "fraction"))).alias("_c")
        )
        spread = ordered.select(
            *self.keys,
            "start",
            "k",
            F.transform("_c", lambda c: c["freq"]).alias("cx"),
            F.transform("_c", lambda c: c["fraction"]).alias("cy"),
        )
        return spread.unionByName(arrays)

    def release(self) -> None:
        """Drop the persisted points and centres."""
        for table in (self.points, *self.held):
            if table is not None:
                table.unpersist()

    def evaluate(self, points: DataFrame | None = None) -> DataFrame:
        """Per fit and cluster: members (sum of n) and the squared error of
        its points against the final centres; clusters without points give
        a row with zero members. Fits made inside tasks already carry these
        figures; others take one Spark pass over the points."""
        if points is None and self.frame is not None and not self.centres:
            return self.frame.drop("rounds")
        if points is None and self.centres and self.frame is None and all(
            (fk, j) in self.quality for fk, cs in self.centres.items() for j in range(len(cs))
        ):
            rows = [
                (*g, s, k, j, float(c[0]), float(c[1]), int(self.quality[((g, s, k), j)][0]),
                 float(self.quality[((g, s, k), j)][1]))
                for (g, s, k), cs in self.centres.items()
                for j, c in enumerate(cs)
            ]
            schema = T.StructType(
                [*self.key_fields,
                 T.StructField("start", T.IntegerType()),
                 T.StructField("k", T.IntegerType()),
                 T.StructField("cluster", T.IntegerType()),
                 T.StructField("freq", T.DoubleType()),
                 T.StructField("fraction", T.DoubleType()),
                 T.StructField("members", T.LongType()),
                 T.StructField("cost", T.DoubleType())]
            )
            return local_frame(self.spark, rows, schema)
        pts = points if points is not None else self.points
        joined = join_on_keys(pts, self.centre_arrays(), self.keys, broadcast_right=self.on_driver)
        near = nearest(F.col("freq"), F.col("fraction"), F.col("cx"), F.col("cy"))
        got = (
            joined.withColumn("_near", near)
            .groupBy(*self.keys, "start", "k", F.col("_near.j").alias("cluster"))
            .agg(
                F.sum("n").alias("members"),
                F.sum(F.col("n") * F.col("_near.d")).alias("cost"),
            )
        )
        allc = self.centres_frame()
        out = join_on_keys(allc, got, [*self.keys, "start", "k", "cluster"], how="left")
        return out.select(
            *self.keys, "start", "k", "cluster", "freq", "fraction",
            F.coalesce("members", F.lit(0)).cast("long").alias("members"),
            F.coalesce("cost", F.lit(0.0)).alias("cost"),
        )


def _centre_arrays(spark: SparkSession, key_fields, fits: dict) -> DataFrame:
    schema = T.StructType(
        [*key_fields,
         T.StructField("start", T.IntegerType()),
         T.StructField("k", T.IntegerType()),
         T.StructField("cx", T.ArrayType(T.DoubleType())),
         T.StructField("cy", T.ArrayType(T.DoubleType()))]
    )
    rows = [(*g, s, k, [float(c[0]) for c in cs], [float(c[1]) for c in cs]) for (g, s, k), cs in fits.items()]
    return local_frame(spark, rows, schema)


# Most centre rows (groups x starts x k) held on the driver after a fit;
# beyond it the centres stay in a persisted Spark table.
DRIVER_CENTRES_MAX = SMALL_TABLE_ROWS

# Leading binary digits of freq that the points of a cell share. A group has at
# most 2 ** CELL_DIGITS cells for each doubling of freq.
CELL_DIGITS = 14

_EXACT = "decimal(38,8)"


def point_cells(points: DataFrame, keys, digits: int = CELL_DIGITS, opened: DataFrame | None = None) -> DataFrame:
    """Points of each group summed up by cell. ``edge`` names a cell; those
    listed in ``opened`` (keys and edge) are given point by point."""
    x, y, n = F.col("freq"), F.col("fraction"), F.col("n")
    width = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(F.abs(x), F.lit(1.0)))) - digits)
    placed = points.withColumn("edge", F.floor(x / width) * width)
    by = [*keys, "edge"]
    if opened is not None:
        placed = join_on_keys(placed, opened.select(*keys, "edge").distinct().withColumn("_open", F.lit(True)), by, how="left")
        by += [F.when(F.col("_open"), x).alias("_x"), F.when(F.col("_open"), y).alias("_y")]

    def total(value: Column) -> Column:
        return F.sum((n * value).cast(_EXACT)).cast("double")

    return placed.groupBy(*by).agg(
        F.count(F.lit(1)).alias("points"), F.sum("n").alias("n"),
        F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1"),
        total(x).alias("sx"), total(y).alias("sy"), total(x * x + y * y).alias("squares"),
    ).drop("_x", "_y")


class _Cells:
    """The cells of one group, sorted, as arrays."""

    def __init__(self, pdf):
        import numpy as np

        pdf = pdf.sort_values(["x0", "y0"], kind="mergesort")
        col = {c: pdf[c].to_numpy("float64") for c in ("n", "x0", "x1", "y0", "y1", "sx", "sy", "squares")}
        self.edge, self.ends, self.n = pdf["edge"].to_numpy("float64"), np.cumsum(pdf["points"].to_numpy("int64")), col["n"]
        single = pdf["points"].to_numpy() == 1
        self.sx = np.where(single, self.n * col["x0"], col["sx"])
        self.sy = np.where(single, self.n * col["y0"], col["sy"])
        self.x = np.where(single, col["x0"], self.sx / self.n)
        self.y = np.where(single, col["y0"], self.sy / self.n)
        # Squared error of a cell's points against their own mean.
        self.spread = np.where(single, 0.0, np.maximum(0.0, col["squares"] - self.sx * self.x - self.sy * self.y))
        self.shared = np.flatnonzero(~single)
        self.corners = [(col[a][self.shared], col[b][self.shared]) for a in ("x0", "x1") for b in ("y0", "y1")]
        self.unsure = np.zeros(len(pdf), bool)

    def seeds(self, start: int, k: int):
        """Starting centres, the points at fixed positions."""
        import numpy as np

        at = np.searchsorted(self.ends, [seed_position(start, j, k, int(self.ends[-1])) for j in range(k)], "right")
        self.unsure[np.intersect1d(at, self.shared)] = True
        return self.x[at], self.y[at]

    def nearest(self, cx, cy):
        """Nearest centre of each cell and the squared distance to it. Cells
        on a border between centres are noted as unsure."""
        import numpy as np

        def distances(x, y):
            return (x[:, None] - cx) ** 2 + (y[:, None] - cy) ** 2

        found = distances(self.x, self.y)
        j = np.argmin(found, axis=1)
        for x, y in self.corners if len(self.shared) else []:
            self.unsure[self.shared[np.argmin(distances(x, y), axis=1) != j[self.shared]]] = True
        return j, found[np.arange(len(j)), j]

    def fit(self, start: int, k: int, max_rounds: int):
        """Centres, members and squared error of each cluster, and the rounds run."""
        import numpy as np

        cx, cy = self.seeds(start, k)
        rounds = 0
        while rounds < max_rounds:
            j, _ = self.nearest(cx, cy)
            sn, sx, sy = (np.bincount(j, weights=w, minlength=k) for w in (self.n, self.sx, self.sy))
            some = np.where(sn > 0, sn, 1.0)
            nx, ny = np.where(sn > 0, sx / some, cx), np.where(sn > 0, sy / some, cy)
            rounds += 1
            if np.array_equal(nx, cx) and np.array_equal(ny, cy):
                break
            cx, cy = nx, ny
        j, distance = self.nearest(cx, cy)
        members = np.bincount(j, weights=self.n, minlength=k)
        return cx, cy, members, np.bincount(j, weights=self.n * distance + self.spread, minlength=k), rounds


def _fit_function(keys, max_rounds):
    import pandas as pd
    from pyspark import cloudpickle

    # Ship this module's code with the function, so executors need not have
    # the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        cells, start, k = _Cells(pdf), int(pdf["start"].iloc[0]), int(pdf["k"].iloc[0])
        cx, cy, members, cost, rounds = cells.fit(start, k, max_rounds)
        names = ["cluster", "freq", "fraction", "members", "cost", "rounds", "edge"]
        if cells.unsure.any():
            rows = [(0, 0.0, 0.0, 0, 0.0, rounds, edge) for edge in cells.edge[cells.unsure]]
        else:
            rows = [(c, cx[c], cy[c], int(members[c]), cost[c], rounds, None) for c in range(k)]
        out = pd.DataFrame(rows, columns=names).astype({"edge": "float64"})
        for i, key in enumerate([*keys, "start", "k"]):
            out.insert(i, key, pdf[key].iloc[0])
        return out

    return fit_group


def fit(
    scores: DataFrame,
    keys,
    ks=(5,),
    starts: int = 1,
    max_rounds: int = MAX_ROUNDS,
    cell_digits: int = CELL_DIGITS,
) -> KMeansFit:
    """Fit k-means per group of ``scores`` (members with ``freq`` and
    ``fraction``), grouped by ``keys``, for every k in ``ks`` and every start
    in ``range(starts)``; each fit is a task of its own. ``cell_digits`` sets
    how fine the cells are. It changes the work of a task, never the centres."""
    keys = list(keys)
    spark = scores.sparkSession
    points = keep(
        distinct_points(scores, keys).select(*keys, "freq", F.col("fraction").cast("double").alias("fraction"), "n")
    )
    key_fields = [points.schema[k] for k in keys]
    schema = T.StructType(
        [*key_fields,
         T.StructField("start", T.IntegerType()),
         T.StructField("k", T.IntegerType()),
         T.StructField("cluster", T.IntegerType()),
         T.StructField("freq", T.DoubleType()),
         T.StructField("fraction", T.DoubleType()),
         T.StructField("members", T.LongType()),
         T.StructField("cost", T.DoubleType()),
         T.StructField("rounds", T.IntegerType()),
         T.StructField("edge", T.DoubleType())]
    )
    every_fit = F.explode(F.array(*[F.struct(F.lit(s).alias("start"), F.lit(k).alias("k")) for k in ks for s in range(starts)]))
    cells = point_cells(points, keys, cell_digits).withColumn("_fit", every_fit).select("*", "_fit.*").drop("_fit")
    held: list = []
    opened, size = None, 0
    while True:
        fitted = keep(cells.groupBy(*keys, "start", "k").applyInPandas(_fit_function(keys, max_rounds), schema))
        held.append(fitted)
        rows, unsure = fitted.agg(F.count(F.lit(1)), F.count("edge")).first()
        size += rows - unsure
        if not unsure:
            break
        # Fits with cells on a border run again, with those cells taken apart.
        again = fitted.where("edge IS NOT NULL")
        opened = again if opened is None else opened.unionByName(again)
        part = join_on_keys(points, again.select(*keys).distinct(), keys, how="left_semi")
        cells = join_on_keys(point_cells(part, keys, cell_digits, opened), again.select(*keys, "start", "k").distinct(), keys)
    done = reduce(DataFrame.unionByName, held).where("edge IS NULL").drop("edge")
    if size > DRIVER_CENTRES_MAX:
        # Too many groups to hold their centres on the driver: cut points and
        # arrays are derived from the persisted tables in Spark.
        return KMeansFit(spark, keys, key_fields, {}, {}, points, {}, done, held)
    centres: dict = {}
    rounds: dict = {}
    quality: dict = {}
    for r in done.collect():
        fk = (tuple(r[k] for k in keys), r["start"], r["k"])
        centres.setdefault(fk, [None] * r["k"])[r["cluster"]] = (float(r["freq"]), float(r["fraction"]))
        rounds[fk] = r["rounds"]
        quality[(fk, r["cluster"])] = (r["members"], r["cost"])
    for table in held:
        table.unpersist()
    return KMeansFit(spark, keys, key_fields, centres, rounds, points, quality)


def _only_groups(points: DataFrame, keys, key_fields, groups) -> DataFrame:
    """Points of the listed groups only (a broadcast semi join)."""
    spark = points.sparkSession
    wanted = local_frame(spark, groups, T.StructType(list(key_fields)))
    return join_on_keys(points, wanted, keys, how="left_semi", broadcast_right=True)


def assign(scores: DataFrame, model: KMeansFit, start: int = 0, k: int = 5) -> DataFrame:
    """Each member of ``scores`` with ``cluster``, the index of the nearest
    final centre of its group's fit."""
    arrays = model.centre_arrays(start=start, k=k).drop("start", "k")
    joined = join_on_keys(scores, arrays, model.keys, broadcast_right=model.on_driver)
    near = nearest(F.col("freq"), F.col("fraction").cast("double"), F.col("cx"), F.col("cy"))
    return joined.withColumn("cluster", near["j"].cast("int")).drop("cx", "cy")


MLLIB_SEEDS = (11, 23, 37)


def fit_mllib(scores: DataFrame, keys, k: int = 5, seeds=MLLIB_SEEDS, max_iter: int = MAX_ROUNDS) -> KMeansFit:
    """k-means per group with Spark MLlib (k-means|| seeding), keeping the
    lowest-cost fit over ``seeds``; clusters are numbered by ascending
    centre score, then freq. Closer to randomly restarted fits, but not
    repeatable across partitionings. A group with fewer than k distinct
    points is fitted with the fixed seeding instead, since MLlib would
    return fewer than k centres."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    keys = list(keys)
    spark = scores.sparkSession
    points = keep(
        distinct_points(scores, keys).select(*keys, "freq", F.col("fraction").cast("double").alias("fraction"), "n")
    )
    key_fields = [points.schema[c] for c in keys]
    sizes = collect_small(points.groupBy(*keys).agg(F.count(F.lit(1)).alias("D")))
    centres: dict = {}
    rounds: dict = {}
    small = [tuple(r[c] for c in keys) for r in sizes if r["D"] < k]
    if small:
        tiny = fit(_only_groups(scores, keys, key_fields, small), keys, (k,))
        centres.update(tiny.centres)
        rounds.update(tiny.rounds)
    assembler = VectorAssembler(inputCols=["freq", "fraction"], outputCol="features")
    for r in sizes:
        if r["D"] < k:
            continue
        g = tuple(r[c] for c in keys)
        part = assembler.transform(_only_groups(points, keys, key_fields, [g]))
        best = None
        for seed in seeds:
            model = KMeans(k=k, maxIter=max_iter, weightCol="n", seed=seed, featuresCol="features").fit(part)
            cost = model.summary.trainingCost
            if best is None or cost < best[0]:
                best = (cost, model)
        cs = sorted((float(c[0]), float(c[1])) for c in best[1].clusterCenters())
        cs = sorted(cs, key=lambda c: (c[1], c[0]))
        centres[(g, 0, k)] = cs
        rounds[(g, 0, k)] = best[1].summary.numIter
    return KMeansFit(spark, keys, key_fields, centres, rounds, points)


def kmeans_centers(scores: DataFrame, k: int = 5, method: str = "lloyd", keys=("classification",)) -> KMeansFit:
    """Fit k centres per group of member scores: ``"lloyd"`` with the fixed,
    repeatable seeding, or ``"mllib"`` with Spark MLlib's k-means."""
    if method == "lloyd":
        return fit(scores, list(keys), ks=(k,))
    if method == "mllib":
        return fit_mllib(scores, list(keys), k)
    raise ValueError(f"unknown k-means method {method!r}")


def kmeans_assign(scores: DataFrame, centres: KMeansFit, k: int = 5) -> DataFrame:
    """Members labelled with the nearest final centre of their group."""
    return assign(scores, centres, start=0, k=k)
