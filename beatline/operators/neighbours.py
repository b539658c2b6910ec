"""Euclidean neighbours within a class: exact k-nearest, all pairs, and LSH candidates.

Exact search is blocked.  Points are projected onto one axis and cut into blocks
of about ``block_size`` neighbouring projections.  Two points are never closer
than their projections, and their distances to a reference point never differ by
more than they lie apart.  So once a point knows ``k`` neighbours from its own
block, it visits only the blocks that both bounds leave within that distance; a
search with a threshold visits those within the threshold.  The more blocks there
are, the more of them meet in one task, so a point is shuffled some ``MEETINGS``
times and not once per block that it visits.  A task rules most pairs out by a
matrix product, computes exact distances for the others, and keeps the ``k`` best
per query point (or every pair, for the all-pairs job).  No task holds more than
two stretches of ``MAX_TOGETHER`` blocks.  A final top-k per point gives the exact answer.

Neighbours are other points at distance > 0 (identical vectors are never
neighbours), ordered by distance with ties to the smaller ``neighbour_id``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import BucketedRandomProjectionLSH, Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions.joins import broadcast_if_small, small_side
from beatline.operators.sampling import uniform
from beatline.session import stage

DEFAULT_BLOCK_SIZE = 2048
#: Points that choose the projection axis; the answer is exact with any axis.
AXIS_SAMPLE = 1000
#: Stretches of the axis, at most.  The driver knows their borders and sizes, however many points there are.
MAX_RANGES = 2048
REFERENCE_POINTS = 8
PAIR_SCHEMA = "beat_id long, neighbour_id long, distance double"
_CHUNK_VALUES = 1 << 21
#: Stretches that the blocks are joined into for comparing, until one holds ``MAX_TOGETHER`` blocks.
MEETINGS = 8
MAX_TOGETHER = 12


def _vectors(points: pa.Table) -> np.ndarray:
    values = points.column("features").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(float, copy=False).reshape(points.num_rows, -1)


def _near_pairs(queries: pa.Table, refs: pa.Table, k: int | None, apart: bool = False) -> pa.Table:
    """Exact distances from each query to the references within its ``radius``, the ``k`` closest if given.

    With ``apart``, points of one ``block`` are not compared.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if queries.num_rows and refs.num_rows:
        qx, rx = _vectors(queries), _vectors(refs)
        (qid, rid), radius = (t.column("beat_id").to_numpy() for t in (queries, refs)), queries.column("radius").to_numpy()
        q_size, r_size = (np.einsum("ij,ij->i", x, x) for x in (qx, rx))
        # More than the product and the sums can be off by rounding.
        slack = 8 * (qx.shape[1] + 8) * np.finfo(float).eps * (math.sqrt(q_size.max()) + math.sqrt(r_size.max())) ** 2
        step = max(1, _CHUNK_VALUES // len(rx))
        for start in range(0, len(qx), step):
            own = slice(start, start + step)
            rough = q_size[own, None] + r_size - 2 * (qx[own] @ rx.T)
            other = qid[own, None] != rid
            if apart:
                other &= queries.column("block").to_numpy()[own, None] != refs.column("block").to_numpy()
            reach = radius[own] ** 2
            if k is not None and k < len(rx):
                reach = np.minimum(reach, np.partition(np.where(other & (rough > slack), rough, np.inf), k - 1, axis=1)[:, k - 1])
            a, b = np.nonzero(other & ~(rough > reach[:, None] + 2 * slack))
            a += start
            at_once = max(1, _CHUNK_VALUES // qx.shape[1])
            distance = np.concatenate([np.empty(0)] + [np.sqrt(((qx[a[i:i + at_once]] - rx[b[i:i + at_once]]) ** 2).sum(axis=1))
                                                       for i in range(0, len(a), at_once)])
            near = (distance > 0) & (distance <= radius[a])
            a, b, distance = a[near], rid[b[near]], distance[near]
            if k is not None and len(a):
                order = np.lexsort((b, distance, a))
                a, b, distance = a[order], b[order], distance[order]
                best = np.arange(len(a)) - np.searchsorted(a, a) < k
                a, b, distance = a[best], b[best], distance[best]
            found.append((qid[a], b, distance))
    return pa.table(dict(zip(("beat_id", "neighbour_id", "distance"), map(np.concatenate, zip(*found)))))


def _compare_groups(queries: DataFrame, refs: DataFrame, keys: list[str], k: int | None, apart: bool = False) -> DataFrame:
    """:func:`_near_pairs` for the queries and references that share ``keys``."""
    # Both come from the same points; new aliases keep their columns apart.
    refs = refs.select(*[F.col(c).alias(c) for c in refs.columns])
    return (queries.groupBy(*keys).cogroup(refs.groupBy(*keys))
            .applyInArrow(lambda queries, refs: _near_pairs(queries, refs, k, apart), PAIR_SCHEMA))


def _block_pairs(points: DataFrame, block_size: int, k: int | None, threshold: float,
                 group_cols: tuple[str, ...]) -> DataFrame:
    """Run the exact kernel over every (query block, reference block) pair of each group.

    Each group is cut into
    ``ceil(size / block_size)`` hash blocks, sized from a per-group count
    inside the plan, so a group holding a large share of the points is spread
    over many block pairs instead of landing in one task.
    """
    keys = list(group_cols)
    grouped = points.select("beat_id", "features", *keys)
    sizes = (grouped.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
             .select(*keys, F.greatest(F.lit(1).cast("long"),
                                       F.ceil(F.col("_n") / F.lit(block_size)).cast("long")).alias("_nb")))
    base = (grouped.join(broadcast_if_small(sizes), keys)
            .withColumn("_blk", F.pmod(F.xxhash64(F.col("beat_id")), F.col("_nb"))))
    others = F.sequence(F.lit(0).cast("long"), F.col("_nb") - 1)
    queries = base.select(*keys, "beat_id", "features", F.col("_blk").alias("_qb"),
                          F.explode(others).alias("_rb"), F.lit(float(threshold)).alias("radius"))
    refs = base.select(*keys, "beat_id", "features", F.explode(others).alias("_qb"), F.col("_blk").alias("_rb"))
    return _compare_groups(queries, refs, [*keys, "_qb", "_rb"], k)


class ProjectedBlocks:
    """Points in blocks of about ``block_size`` that lie next to each other on one axis.

    ``points`` adds ``at``, the projection, and ``block``.  Points that share a
    projection, such as copies, are dealt to several blocks by a hash of their
    id, and so are those of a stretch that is too large for one block.  ``away``
    holds a point's distances to ``REFERENCE_POINTS`` points.
    """

    def __init__(self, points: DataFrame, block_size: int):
        points = points.select("beat_id", "features").filter(~F.exists("features", lambda x: x.isNull() | F.isnan(x)))
        points = stage(points, "neighbour-points")
        n = points.count()
        axis, references = self._landmarks(points, n)

        @F.pandas_udf("at double, away array<double>")
        def measure(features: pd.Series) -> pd.DataFrame:
            x = np.stack(features.to_numpy()) if len(features) else np.empty((0, len(axis)))
            return pd.DataFrame({"at": x @ axis, "away": list(np.stack([np.sqrt(((x - r) ** 2).sum(axis=1)) for r in references], axis=1))})

        placed = stage(points.withColumn("_m", measure("features")).select("beat_id", "features", "_m.at", "_m.away"), "neighbour-projections")
        # A mergeable sketch of the projections places the borders.
        ranges = min(MAX_RANGES, math.ceil(n / block_size))
        shares = [k / ranges for k in range(1, ranges)]
        self.borders = np.unique(placed.select(F.percentile_approx("at", shares, 20 * ranges)).first()[0] or []) if shares else np.empty(0)
        placed = self._with_range(placed)
        sizes = {r["_range"]: r["count"] for r in placed.groupBy("_range").count().collect()}
        parts = [max(1, math.ceil(sizes.get(i, 0) / (2 * block_size))) for i in range(len(self.borders) + 1)]
        self.first = np.concatenate([[0], np.cumsum(parts)])
        begins = F.lit([int(b) for b in self.first])
        begin, end = F.get(begins, F.col("_range")), F.get(begins, F.col("_range") + 1)
        self.points = placed.withColumn("block", begin + F.pmod(F.xxhash64("beat_id"), end - begin)).drop("_range")

    @staticmethod
    def _landmarks(points: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
        """From a bounded sample: the unit vector along which it spreads most, and points far from each other."""
        share = min(1.0, AXIS_SAMPLE / max(n, 1))
        rows = points.filter(uniform(17, F.col("beat_id")) < share).select("features").limit(2 * AXIS_SAMPLE).collect()
        if not rows:
            head = points.select("features").head()
            rows = [head] if head else [{"features": [0.0]}]
        sample = np.array([r["features"] for r in rows], dtype=float)
        axis = np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False)[2][0] if len(rows) > 1 else np.eye(1, sample.shape[1])[0]
        chosen, nearest = [sample[0]], np.full(len(sample), np.inf)
        for _ in range(REFERENCE_POINTS - 1):
            nearest = np.minimum(nearest, ((sample - chosen[-1]) ** 2).sum(axis=1))
            chosen.append(sample[nearest.argmax()])
        return axis, np.array(chosen)

    def _with_range(self, placed: DataFrame) -> DataFrame:
        """Add ``_range``, found in the JVM: a Python worker for it would stand beside those that compare."""
        if not len(self.borders):
            return placed.withColumn("_range", F.lit(0))
        ranges = Bucketizer(splits=[-math.inf, *self.borders.tolist(), math.inf], inputCol="at", outputCol="_range", handleInvalid="keep")
        return ranges.transform(placed).withColumn("_range", F.least(F.col("_range").cast("int"), F.lit(len(self.borders))))

    def _met(self, radius: Column, together: int) -> Column:
        """The stretches of ``together`` blocks that may hold a point within ``radius``, as an array of numbers."""
        borders, first, n_blocks = self.borders, self.first, int(self.first[-1])
        each = range(REFERENCE_POINTS)
        rings = self.points.groupBy("block").agg(F.array(*[F.min(F.col("away")[k]) for k in each]).alias("near"),
                                                 F.array(*[F.max(F.col("away")[k]) for k in each]).alias("far")).collect()
        filled, near, far = np.zeros(n_blocks, bool), np.zeros((REFERENCE_POINTS, n_blocks)), np.zeros((REFERENCE_POINTS, n_blocks))
        for r in rings:
            filled[r["block"]], near[:, r["block"]], far[:, r["block"]] = True, r["near"], r["far"]

        def stretches(at: np.ndarray, away: np.ndarray, reach: np.ndarray) -> list[np.ndarray]:
            low, high = first[np.searchsorted(borders, at - reach, side="right")], first[np.searchsorted(borders, at + reach, side="right") + 1]
            number = np.arange(n_blocks)
            within = filled & (number >= low[:, None]) & (number < high[:, None])
            # The triangle inequality: a block whose distances to a reference point all differ by more than the radius holds no neighbour.
            for k in each:
                within &= ((away[:, k] + reach)[:, None] >= near[k]) & ((away[:, k] - reach)[:, None] <= far[k])
            row, found = np.nonzero(np.logical_or.reduceat(within, np.arange(0, n_blocks, together), axis=1))
            return np.split(found, np.searchsorted(row, np.arange(1, len(at))))

        @F.pandas_udf("array<long>")
        def met(at: pd.Series, away: pd.Series, reach: pd.Series) -> pd.Series:
            step, out = max(1, _CHUNK_VALUES // n_blocks), []
            for i in range(0, len(at), step):
                out += stretches(at.to_numpy()[i:i + step], np.stack(away.to_numpy()[i:i + step]), reach.to_numpy()[i:i + step])
            return pd.Series(out, dtype=object)
        return met("at", "away", radius * (1 + 1e-9) + 1e-9)

    def visits(self, radius: Column) -> DataFrame:
        """One row per point and block that may hold a point within ``radius`` of it: adds ``other``."""
        return self.points.withColumn("other", F.explode(self._met(radius, 1)))

    def within_blocks(self, k: int) -> DataFrame:
        """The ``k`` nearest points of every point's own block."""
        return (self.points.select("beat_id", "features", "block", F.lit(math.inf).alias("radius"))
                .groupBy("block").applyInArrow(lambda points: _near_pairs(points, points, k), PAIR_SCHEMA))

    def meetings(self, radius: Column) -> tuple[DataFrame, DataFrame]:
        """Points as queries, once per stretch of blocks that they visit, and the points of the stretches that are visited."""
        together = min(MAX_TOGETHER, math.ceil(int(self.first[-1]) / MEETINGS))
        own = F.floor(F.col("block") / together).cast("long")
        queries = self.points.select("beat_id", "features", "block", radius.alias("radius"), own.alias("_here"),
                                     F.explode(self._met(radius, together)).alias("_there"))
        met = small_side(queries.select("_here", "_there").distinct(), "neighbour-meetings")
        return queries, self.points.select("beat_id", "features", "block", own.alias("_there")).join(met, "_there")

    def compare(self, radius: Column, k: int | None, apart: bool = False) -> DataFrame:
        """Exact distances between all points within ``radius`` of each other; with ``apart``, only between different blocks."""
        queries, refs = self.meetings(radius)
        return _compare_groups(queries, refs, ["_here", "_there"], k, apart)


def class_points(beats: DataFrame, label: int) -> DataFrame:
    """``(beat_id, features)`` of one class; one row per beat_id is expected."""
    return beats.filter(F.col("label") == label).select("beat_id", "features")


def rank_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` closest neighbours per point, with ``rank`` 1..k."""
    order = Window.partitionBy("beat_id").orderBy("distance", "neighbour_id")
    return (pairs.withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= k)
            .select("beat_id", "rank", "neighbour_id", "distance"))


def nearest_k(points: DataFrame, k: int = 10, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Exact ``k`` nearest other points: ``(beat_id, rank, neighbour_id, distance)``."""
    blocks = ProjectedBlocks(points, block_size)
    near = stage(blocks.within_blocks(k), "neighbours-in-block")
    bounds = small_side(near.groupBy("beat_id").agg(F.when(F.count("*") >= k, F.max("distance")).alias("bound")), "neighbour-bounds")
    blocks.points = blocks.points.join(bounds, "beat_id", "left").withColumn("bound", F.coalesce("bound", F.lit(math.inf)))
    far = blocks.compare(F.col("bound"), k, apart=True)
    return rank_neighbours(near.unionByName(far), k)


def pair_distances(points: DataFrame, threshold: float = math.inf,
                   block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Every ordered pair of distinct points with ``0 < distance <= threshold``.

    With a finite threshold, blocks beyond it are skipped.
    """
    if math.isfinite(threshold):
        blocks = ProjectedBlocks(points, block_size)
        return blocks.compare(F.lit(float(threshold)), None)
    return _block_pairs(points.withColumn("_all", F.lit(0)), block_size, None, threshold, ("_all",))


def lsh_neighbours(points: DataFrame, k: int = 10, bucket_length: float = 80.0,
                   num_hash_tables: int = 1, seed: int = 1,
                   block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Approximate ``k`` nearest neighbours through random-projection bucket hashing.

    Candidates are the points sharing a bucket with the point in any hash
    table (MLlib's ``BucketedRandomProjectionLSH`` draws the projections).
    Each bucket runs through the blocked exact kernel, so only the ``k`` best
    candidates per point and block pair leave a task and a crowded bucket
    never becomes one all-pairs join.  Distances are exact.
    """
    vec = points.select("beat_id", "features", array_to_vector("features").alias("_vec"))
    model = BucketedRandomProjectionLSH(inputCol="_vec", outputCol="_hashes", seed=seed,
                                        bucketLength=bucket_length, numHashTables=num_hash_tables).fit(vec)
    buckets = (model.transform(vec)
               .select("beat_id", "features",
                       F.posexplode(F.transform("_hashes", lambda h: vector_to_array(h)[0]))
                       .alias("_table", "_bucket")))
    pairs = _block_pairs(buckets, block_size, k, math.inf, group_cols=("_table", "_bucket"))
    if num_hash_tables > 1:
        pairs = pairs.dropDuplicates(["beat_id", "neighbour_id"])
    return rank_neighbours(pairs, k)


def pick_neighbour(knn: DataFrame, seed: int = 1) -> DataFrame:
    """One neighbour per point, uniformly among its listed neighbours: ``(beat_id, neighbour_id, distance)``."""
    u = uniform(seed, F.col("beat_id"), F.col("neighbour_id"))
    return (knn.groupBy("beat_id")
            .agg(F.max_by(F.struct("neighbour_id", "distance"), u).alias("_n"))
            .select("beat_id", "_n.neighbour_id", "_n.distance"))
