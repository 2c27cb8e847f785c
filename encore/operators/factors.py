"""Scoring with factor tables: pair scores, errors, statistics and top-k.

Factor tables are ``(id, features array<float>)``: the listener and track
vectors of an implicit-feedback model, stored or freshly trained. Scores are
double-precision dot products of the float vectors, summed element by element
in order, so every path here (SQL expression or NumPy block) gives the same
double for the same pair.

Top-k over all tracks is the expensive operation: every listener is compared
with every track. ``top_k_by_dot`` never materialises those pairs as rows.
Listeners and tracks are hashed into blocks of bounded size; each (listener
block, track block) pair is cogrouped into one task that scores the block
with NumPy and keeps only each listener's best k; a final ``row_number``
merges the per-block winners. Data replication is one copy of each listener
per track block and one copy of each track per listener block, as in MLlib's
blocked ``recommendForAll``. Large catalogues go through ``bounded_top_k``,
which rules out most blocks by their vectors' lengths and directions.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.joins import is_small
from encore.session import shared_dir, stored

#: Most scoring tasks for every core of the cluster.
TASKS_PER_CORE = 16
#: Items from which on bounds are worked out before any are scored.
BOUNDED_FROM = 16_384
#: Most directions that items are sorted by, and cells by length in each.
MOST_DIRECTIONS, LAYERS = 4_096, 32


def dot(a: Column | str, b: Column | str) -> Column:
    """Sum of a[i] * b[i] in double precision, left to right."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, p: acc + p)


def score_pairs(
    pairs: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    user_col: str = "user_id",
    item_col: str = "traid",
) -> DataFrame:
    """(user, item, score) and the pairs' other columns where both sides have a vector; others drop.

    Vectors that are small together are broadcast. Larger ones are not joined to every pair: pairs are grouped by
    blocks of users and of items, and each vector travels once to every block that has pairs for it.
    """
    u = user_factors.select(F.col(user_col).alias("_u"), F.col("features").alias("_uf"))
    i = item_factors.select(F.col(item_col).alias("_i"), F.col("features").alias("_if"))
    if not (is_small(u) and is_small(i)):
        return score_pairs_in_blocks(pairs, user_factors, item_factors, user_col, item_col)
    joined = pairs.join(F.broadcast(u), pairs[user_col] == u._u).join(F.broadcast(i), pairs[item_col] == i._i)
    return joined.select(*pairs.columns, dot("_uf", "_if").alias("score"))


def vectors_for_blocks(pairs: DataFrame, factors: DataFrame, key: str) -> DataFrame:
    """(_ub, _ib, key, features): each vector once for every block that has pairs for it, and for no other."""
    needed = pairs.select(F.col("_ub").alias("_u"), F.col("_ib").alias("_i"), key).distinct()
    return factors.join(needed, key).select(F.col("_u").alias("_ub"), F.col("_i").alias("_ib"), key, "features")


def score_pairs_in_blocks(
    pairs: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    user_col: str = "user_id",
    item_col: str = "traid",
    block_users: int = 2048,
    block_items: int = 4096,
) -> DataFrame:
    """`score_pairs` for vectors of any number: no vector is shuffled once per pair."""
    n_ub, n_ib = (max(1, math.ceil(t.count() / size)) for t, size in ((user_factors, block_users), (item_factors, block_items)))
    ub, ib = F.pmod(F.xxhash64(F.col(user_col)), F.lit(n_ub)), F.pmod(F.xxhash64(F.col(item_col)), F.lit(n_ib))
    keys = [user_col, item_col]
    left = pairs.where(F.col(user_col).isNotNull() & F.col(item_col).isNotNull()).select(ub.alias("_ub"), ib.alias("_ib"), *pairs.columns)
    users, items = (vectors_for_blocks(left, t, key) for t, key in ((user_factors, user_col), (item_factors, item_col)))
    right = users.unionByName(items, allowMissingColumns=True)
    out = T.StructType([*pairs.schema.fields, T.StructField("score", T.DoubleType())])
    names = out.names

    def score_block(own: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        vectors = vectors[vectors["features"].notna()]
        at, known = [], np.ones(len(own), dtype=bool)
        for key in keys:
            side = vectors[vectors[key].notna()].drop_duplicates(subset=[key])
            place = pd.Index(side[key].astype(own[key].dtype)).get_indexer(own[key])
            known &= place >= 0
            at.append((side["features"].to_numpy(), place))
        own = own[known]
        if own.empty:
            return pd.DataFrame(columns=names)
        u, v = (np.stack(features[np.unique(place[known])]).astype(np.float64)[np.unique(place[known], return_inverse=True)[1]] for features, place in at)
        score = np.zeros(len(own))
        for j in range(u.shape[1]):  # element by element, the same order as ``dot``
            score += u[:, j] * v[:, j]
        return own.assign(score=score)[names]

    return left.groupBy("_ub", "_ib").cogroup(right.groupBy("_ub", "_ib")).applyInPandas(score_block, out)


def rmse(scored: DataFrame, rating: str = "rating", prediction: str = "prediction") -> DataFrame:
    """(n, mse, rmse) of rating against prediction."""
    err = F.col(rating) - F.col(prediction)
    agg = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"))
    return agg.select("n", "mse", F.sqrt("mse").alias("rmse"))


def factor_stats(user_factors: DataFrame) -> DataFrame:
    """One row: max and mean over all vector elements, upper = (max - avg)/50, lower = avg/50.

    Each vector is reduced in place (no explode), then one global aggregate.
    """
    per_row = user_factors.select(
        F.array_max(F.transform("features", lambda x: x.cast("double"))).alias("_max"),
        F.aggregate("features", F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double")).alias("_sum"),
        F.size("features").alias("_n"),
    )
    stats = per_row.agg(F.max("_max").alias("max_value"), (F.sum("_sum") / F.sum("_n")).alias("avg_value"))
    return stats.select(
        "max_value",
        "avg_value",
        ((F.col("max_value") - F.col("avg_value")) / 50).alias("upper"),
        (F.col("avg_value") / 50).alias("lower"),
    )


def with_compatibility(recs: DataFrame, stats: DataFrame, formula: str = "literal", score: str = "score") -> DataFrame:
    """Add ``comp`` (float) from a score and the one-row statistics table.

    ``literal`` is the published serving formula: 50 + score/upper at or
    above the mean, else 50 - score/lower. It can exceed 100, jumps at the
    mean, and rises as the score falls below the mean; it is kept because the
    serving tables are defined by it. ``centered`` is the corrected opt-in:
    50 plus or minus the distance from the mean, scaled and clamped to 0-100.
    A zero divisor gives null. The statistics enter as scalar subqueries, so
    they are computed once and no join is needed.
    """
    # one struct-valued subquery, referenced three times and evaluated once
    row = stats.select(F.struct("avg_value", "upper", "lower").alias("_s")).scalar()
    avg, upper, lower = row.getField("avg_value"), row.getField("upper"), row.getField("lower")
    s = F.col(score)
    if formula == "literal":
        comp = F.when(s >= avg, 50 + F.try_divide(s, upper)).otherwise(50 - F.try_divide(s, lower))
    elif formula == "centered":
        raw = F.when(s >= avg, 50 + F.try_divide(s - avg, upper)).otherwise(
            50 - F.try_divide(avg - s, F.abs(lower))
        )
        # greatest and least would turn a missing value into a bound
        comp = F.when(raw < 0, 0.0).when(raw > 100, 100.0).otherwise(raw)
    else:
        raise ValueError(f"unknown compatibility formula {formula!r}")
    return recs.withColumn("comp", comp.cast("float"))


def shown_compatibility(comp: Column | str) -> Column:
    """The page's two-decimal value: the float's shortest decimal text, rounded half up.

    Rounding the text rather than the binary value gives 1.01 for float 1.005
    and 2.68 for 2.675, where ``round`` would give 1.0 and 2.67.
    """
    c = F.col(comp) if isinstance(comp, str) else comp
    return c.cast("float").cast("string").cast(T.DecimalType(20, 2))


def _block_counts(n_users: int, n_items: int, block_users: int, block_items: int, min_tasks: int) -> tuple[int, int]:
    n_ub = max(1, math.ceil(n_users / block_users))
    n_ib = max(1, math.ceil(n_items / block_items))
    if n_ub * n_ib < min_tasks:
        n_ib = max(n_ib, min(math.ceil(min_tasks / n_ub), max(1, n_items)))
    return n_ub, n_ib


def _width(spark: SparkSession, block_pairs: int) -> int:
    """Partitions for scoring block pairs: an explicit count, which adaptive execution keeps.

    The blocks are small to shuffle but costly to score, so they must not be merged into few tasks. A partition
    scores its block pairs one after the other, so beyond some tasks for every core more partitions gain nothing.
    """
    return max(1, min(block_pairs, TASKS_PER_CORE * spark.sparkContext.defaultParallelism))


def _top_k_cells(S: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's k largest entries; among equal entries the smaller column wins.

    Columns are in item-key order, so this is the top-k with ties broken by
    the smaller key. A linear-time partition finds each row's k-th largest
    value; everything above it is taken, and the rest is filled from the
    entries equal to it in column order.
    """
    take = min(k, S.shape[1])
    kth = -np.partition(-S, take - 1, axis=1)[:, take - 1]
    above = S > kth[:, None]
    equal = S == kth[:, None]
    room = take - above.sum(axis=1)
    keep = above | (equal & (np.cumsum(equal, axis=1, dtype=np.int32) <= room[:, None]))
    return np.nonzero(keep)


def _scorer(k: int, user_col: str, item_col: str, out_schema: T.StructType):
    names = [f.name for f in out_schema.fields]

    def score_block(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        vec = left[left["features"].notna()]
        if vec.empty or right.empty:
            # declared columns: a frame built from bare empty lists does not convert to Arrow
            return pd.DataFrame(columns=names)
        items = right.sort_values(item_col, kind="stable").reset_index(drop=True)
        vec = vec.drop_duplicates(subset=[user_col]).reset_index(drop=True)
        U = np.stack(vec["features"].to_numpy()).astype(np.float64)
        I = np.stack(items["features"].to_numpy()).astype(np.float64)
        S = np.zeros((U.shape[0], I.shape[0]), dtype=np.float64)
        for j in range(U.shape[1]):  # element by element, the same order as ``dot``
            S += np.multiply.outer(U[:, j], I[:, j])
        played = left[left["features"].isna()]
        if not played.empty:
            u_pos = pd.Series(np.arange(len(vec)), index=vec[user_col])
            i_pos = pd.Series(np.arange(len(items)), index=items[item_col])
            p = played[played[user_col].isin(u_pos.index) & played[item_col].isin(i_pos.index)]
            S[u_pos[p[user_col]].to_numpy(), i_pos[p[item_col]].to_numpy()] = -np.inf
        rows, cols = _top_k_cells(S, k)
        scores = S[rows, cols]
        keep = np.isfinite(scores)
        return pd.DataFrame(
            {
                user_col: vec[user_col].to_numpy()[rows[keep]],
                item_col: items[item_col].to_numpy()[cols[keep]],
                "score": scores[keep],
            }
        )[names]

    return score_block


def top_k_by_dot(
    user_factors: DataFrame,
    item_factors: DataFrame,
    k: int = 10,
    user_col: str = "user_id",
    item_col: str = "traid",
    exclude: DataFrame | None = None,
    block_users: int = 2048,
    block_items: int = 4096,
) -> DataFrame:
    """(user, item, score, position): each user's k best items by dot product.

    Ties go to the smaller item key; fewer rows only when fewer items are
    eligible. ``exclude`` holds (user, item) pairs that must not be
    recommended (e.g. tracks already played); each pair travels only to the
    block of its item, so exclusions are never replicated.
    """
    spark = user_factors.sparkSession
    users = user_factors.select(F.col(user_col), F.col("features"))
    items = item_factors.select(F.col(item_col), F.col("features"))
    n_items = items.count()
    if n_items > BOUNDED_FROM:
        return bounded_top_k(user_factors, item_factors, k, user_col, item_col, exclude)
    n_ub, n_ib = _block_counts(users.count(), n_items, block_users, block_items, spark.sparkContext.defaultParallelism)
    ub = F.pmod(F.xxhash64(F.col(user_col)), F.lit(n_ub)).cast("int")
    ib = F.pmod(F.xxhash64(F.col(item_col)), F.lit(n_ib)).cast("int")
    item_type = items.schema[item_col].dataType
    left = users.select(
        ub.alias("_ub"),
        F.explode(F.sequence(F.lit(0), F.lit(n_ib - 1))).alias("_ib"),
        user_col,
        "features",
        F.lit(None).cast(item_type).alias(item_col),
    )
    if exclude is not None:
        ex = exclude.select(F.col(user_col), F.col(item_col)).distinct()
        left = left.unionByName(
            ex.select(ub.alias("_ub"), ib.alias("_ib"), user_col, F.lit(None).cast(users.schema["features"].dataType).alias("features"), item_col)
        )
    right = items.select(F.explode(F.sequence(F.lit(0), F.lit(n_ub - 1))).alias("_ub"), ib.alias("_ib"), item_col, "features")
    out = T.StructType(
        [
            T.StructField(user_col, users.schema[user_col].dataType),
            T.StructField(item_col, item_type),
            T.StructField("score", T.DoubleType()),
        ]
    )
    width = _width(spark, n_ub * n_ib)
    left = left.repartition(width, "_ub", "_ib")
    right = right.repartition(width, "_ub", "_ib")
    candidates = (
        left.groupBy("_ub", "_ib")
        .cogroup(right.groupBy("_ub", "_ib"))
        .applyInPandas(_scorer(k, user_col, item_col, out), out)
    )
    return _best(candidates, k, user_col, item_col)


def _score_in_cells(
    asked: DataFrame,
    assigned: DataFrame,
    k: int,
    n_users: int,
    user_col: str,
    item_col: str,
    exclude: DataFrame | None,
    block_users: int,
    block_items: int,
    n_cells: int,
) -> DataFrame:
    """(user, item, score): the k best items of every cell that a user asks for, ``asked`` being (user, features, _cell).

    A cell's items go only to the blocks of users that ask for it, and large cells are split.
    """
    spark = asked.sparkSession
    sizes = assigned.groupBy("_cell").agg(F.count(F.lit(1)).alias("_size"))
    n_ub = max(1, math.ceil(n_users / block_users))
    ub = F.pmod(F.xxhash64(F.col(user_col)), F.lit(n_ub)).cast("int").alias("_ub")
    ib = F.pmod(F.xxhash64(F.col(item_col)), F.col("_n_ib")).cast("int").alias("_ib")
    # one row per cell: bounded by the number of cells, so it is broadcast
    splits = F.broadcast(sizes.select("_cell", F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(block_items))).cast("int").alias("_n_ib")))
    item_type = assigned.schema[item_col].dataType
    left = asked.join(splits, "_cell").select(
        "_cell", ub, F.explode(F.sequence(F.lit(0), F.col("_n_ib") - 1)).alias("_ib"), user_col, "features", F.lit(None).cast(item_type).alias(item_col)
    )
    if exclude is not None:
        ex = exclude.select(user_col, item_col).distinct().join(assigned.select(item_col, "_cell"), item_col).join(splits, "_cell")
        left = left.unionByName(ex.select("_cell", ub, ib, user_col, F.lit(None).cast(asked.schema["features"].dataType).alias("features"), item_col))
    blocks = asked.select("_cell", ub).distinct()
    right = assigned.join(splits, "_cell").join(blocks, "_cell").select("_cell", "_ub", ib, item_col, "features")
    out = T.StructType(
        [
            T.StructField(user_col, asked.schema[user_col].dataType),
            T.StructField(item_col, item_type),
            T.StructField("score", T.DoubleType()),
        ]
    )
    keys = ["_cell", "_ub", "_ib"]
    width = _width(spark, n_cells * n_ub)
    left, right = (x.repartition(width, *keys).groupBy(*keys) for x in (left, right))
    return left.cogroup(right).applyInPandas(_scorer(k, user_col, item_col, out), out)


def _best(candidates: DataFrame, k: int, user_col: str, item_col: str) -> DataFrame:
    """Each user's k best candidates with their position; ties go to the smaller item key."""
    w = Window.partitionBy(user_col).orderBy(F.desc("score"), F.asc(item_col))
    ranked = candidates.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return ranked.select(user_col, item_col, "score", F.col("position").cast("int").alias("position"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def direction_cells(items: DataFrame, item_col: str, n_cells: int) -> tuple[DataFrame, np.ndarray]:
    """(item, features, _cell, _cos, _norm), and the cells' directions: items of like direction and like length share a cell.

    Directions are those of some items, picked by hash; every item joins the nearest. Within a direction, each doubling
    of the length is a cell of its own.
    """
    spark = items.sparkSession
    picked = items.where(_norm(F.col("features")) > 0).orderBy(F.xxhash64(item_col), item_col).limit(n_cells)
    pivots = _matrix(picked.select("features").toArrow()["features"].combine_chunks())
    pivots = spark.sparkContext.broadcast(pivots / np.linalg.norm(pivots, axis=1, keepdims=True) if len(pivots) else np.zeros((1, 1)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column(1))
                norm = np.linalg.norm(vectors, axis=1)
                length = np.where(norm > 0, norm, 1.0)
                cos = (vectors / length[:, None]) @ pivots.value.T if norm.any() else np.ones((len(norm), 1))
                near = cos.argmax(1)
                layer = np.clip(np.floor(np.log2(length)), -LAYERS // 2, LAYERS // 2 - 1).astype(np.int64) + LAYERS // 2
                closest = np.where(norm > 0, cos[np.arange(len(near)), near], 1.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array((near * LAYERS + layer).astype(np.int32)), pa.array(closest), pa.array(norm)],
                    [item_col, "features", "_cell", "_cos", "_norm"],
                )

    rows = items.select(item_col, "features")
    schema = T.StructType([*rows.schema.fields, T.StructField("_cell", T.IntegerType()), T.StructField("_cos", T.DoubleType()), T.StructField("_norm", T.DoubleType())])
    return rows.mapInArrow(assign, schema), pivots.value


class CellBounds:
    """The largest dot product that any item of a cell can have with a vector.

    An item's direction differs from the cell's by at most the angle of its farthest item, so from the vector's by at
    least the rest of the angle between vector and cell.
    """

    def __init__(self, cells: pd.DataFrame, pivots: np.ndarray):
        cells = cells.sort_values("_cell")
        self.cells, self.sizes = cells["_cell"].to_numpy(), cells["n"].to_numpy()
        self.pivots = pivots[self.cells // LAYERS]
        self.angle = np.arccos(np.clip(cells["cos"].to_numpy(), -1, 1))
        self.longest, self.shortest = cells["longest"].to_numpy(), cells["shortest"].to_numpy()

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """One row per vector, one column per cell."""
        norm = np.linalg.norm(vectors, axis=1, keepdims=True)
        between = np.arccos(np.clip(vectors @ self.pivots.T / np.where(norm > 0, norm, 1), -1, 1))
        cos = np.cos(np.clip(between - self.angle, 0, np.pi))
        return norm * np.where(cos > 0, self.longest, self.shortest) * cos + 1e-6 * norm * self.longest

    def first(self, bounds: np.ndarray, k: int) -> np.ndarray:
        """The cells with the highest bounds, as many as hold k items."""
        order = np.argsort(-bounds, axis=1, kind="stable")
        sizes = self.sizes[order]
        picked = np.zeros(bounds.shape, dtype=bool)
        np.put_along_axis(picked, order, np.cumsum(sizes, axis=1) - sizes < k, axis=1)
        return picked

    def only(self, cells: np.ndarray, sizes: np.ndarray) -> CellBounds:
        """The bounds of some cells, of which only so many items are at hand."""
        part, at = copy.copy(self), np.searchsorted(self.cells, cells)
        part.cells, part.sizes = cells, sizes
        part.pivots, part.angle, part.longest, part.shortest = (x[at] for x in (self.pivots, self.angle, self.longest, self.shortest))
        return part


#: Users that are compared with a cell at once, and items of a cell.
USERS_AT_ONCE, ITEMS_AT_ONCE = 512, 4_096
#: Pairs that wait to be ranked.
MOST_WAITING = 16_384


class _Best:
    """The k best items of some users, from pairs that come in any order. ``least`` is each user's k-th score so far.

    ``rough`` are the items from `_rough`, to find promising pairs with.
    """

    def __init__(self, k: int, users: np.ndarray, items: np.ndarray, place: np.ndarray, rough: np.ndarray):
        self.k, self.users, self.items, self.place, self.rough = k, users, items, place, rough
        self.least = np.full(len(users), -np.inf)
        self.user, self.item, self.score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, user: np.ndarray, item: np.ndarray) -> None:
        self.waiting.append((user, item))
        if sum(len(u) for u, _ in self.waiting) > MOST_WAITING:
            self.rank()

    def rank(self) -> None:
        if not self.waiting:
            return
        user, item = (np.concatenate(x) for x in zip(*self.waiting))
        self.waiting = []
        score = np.zeros(len(user))
        for j in range(self.users.shape[1]):  # element by element, the same order as ``dot``
            score += self.users[user, j] * self.items[item, j]
        user, item, score = (np.concatenate(x) for x in ((self.user, user), (self.item, item), (self.score, score)))
        order = np.lexsort((self.place[item], -score, user))
        user, item, score = user[order], item[order], score[order]
        at = np.arange(len(user)) - np.searchsorted(user, user)
        self.least[user[at == self.k - 1]] = score[at == self.k - 1]
        self.user, self.item, self.score = (x[at < self.k] for x in (user, item, score))


def _rough(vectors: np.ndarray, length: np.ndarray | float) -> np.ndarray:
    """Vectors in single precision, divided by ``length`` so that no product can overflow."""
    return (vectors / np.where(length > 0, length, 1)).astype(np.float32)


def _search_cells(bounds: CellBounds, cells: list[tuple[int, int]], best: _Best, banned: tuple[np.ndarray, np.ndarray]) -> None:
    """Search each user's most promising cells, then all others that may still hold a better item.

    Pairs are compared in single precision first. Only those that may be among the best, rounding considered, are scored
    in full. ``banned`` are the users and items of pairs to leave out, in the order of their items.
    """
    upper, norm = bounds.of(best.users), np.linalg.norm(best.users, axis=1)
    rough, unit = _rough(best.users, norm[:, None]), norm * (bounds.longest.max() or 1)
    # twice what rounding can change in a product of two vectors of length 1
    slack = (best.users.shape[1] + 8) * 2.0**-23
    row = np.full(len(norm), -1)

    def search(cell: int, users: np.ndarray) -> None:
        start, end = cells[cell]
        for a in range(start, end, ITEMS_AT_ONCE):
            b = min(a + ITEMS_AT_ONCE, end)
            scores = rough[users] @ best.rough[a:b].T
            lo, hi = np.searchsorted(banned[1], [a, b])
            row[users] = np.arange(len(users))
            at = row[banned[0][lo:hi]]
            scores[at[at >= 0], banned[1][lo:hi][at >= 0] - a] = -np.inf
            row[users] = -1
            least = best.least[users] / unit[users]
            if b - a > best.k and np.isinf(least).any():
                least = np.maximum(least, np.partition(scores, -best.k, axis=1)[:, -best.k])
            # no score is below -1 but those of pairs to leave out
            good = scores >= np.maximum(least - slack, -2).astype(np.float32)[:, None]
            having = np.flatnonzero(good.any(axis=1))
            if len(having):
                user, item = np.divmod(np.flatnonzero(good[having]), b - a)
                best.add(users[having[user]], a + item)

    # all items are equally good for a vector of zeros, so the first keys are its best
    zero = np.flatnonzero(norm == 0)
    if len(zero):
        in_order = np.argsort(best.place)
        for user in zero:
            own = banned[1][banned[0] == user]
            firsts = in_order[: best.k + len(own)]
            firsts = firsts[~np.isin(firsts, own)]
            best.add(np.full(len(firsts), user), firsts)
    first = bounds.first(upper, best.k) & (norm > 0)[:, None]
    for cell in np.flatnonzero(first.any(axis=0)):
        search(cell, np.flatnonzero(first[:, cell]))
    best.rank()
    rest = ~first & (norm > 0)[:, None]
    for cell in np.argsort(-upper.max(axis=0)):
        users = np.flatnonzero(rest[:, cell] & (upper[:, cell] >= best.least))
        if len(users):
            search(cell, users)
    best.rank()


def _search_block(known, k: int, user_col: str, item_col: str):
    """The k best items of a block for every user of a block; rows without a vector are pairs to leave out."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        has_vector = pc.is_valid(left["features"])
        asked, pairs = left.filter(has_vector), left.filter(pc.invert(has_vector))
        schema = pa.schema([left.schema.field(user_col), right.schema.field(item_col), pa.field("score", pa.float64())])
        if not asked.num_rows or not right.num_rows:
            return schema.empty_table()
        right = right.sort_by("_cell")
        users, items = (_matrix(t["features"].combine_chunks()) for t in (asked, right))
        place = np.empty(len(items), np.int64)
        place[pc.sort_indices(right[item_col]).to_numpy()] = np.arange(len(items))
        cell = right["_cell"].to_numpy()
        starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        cells, bounds = list(zip(starts, np.append(starts[1:], len(cell)))), known.value.only(cell[starts], np.diff(np.append(starts, len(cell))))
        at = [pc.fill_null(pc.index_in(pairs[c], value_set=t[c].combine_chunks()), -1).to_numpy().astype(np.int64) for c, t in ((user_col, asked), (item_col, right))]
        both = (at[0] >= 0) & (at[1] >= 0)
        order = np.lexsort((at[1][both], at[0][both]))
        banned = [x[both][order] for x in at]
        found, rough = [], _rough(items, bounds.longest.max())
        for a in range(0, len(users), USERS_AT_ONCE):
            some = users[a : a + USERS_AT_ONCE]
            lo, hi = np.searchsorted(banned[0], [a, a + len(some)])
            by_item = lo + np.argsort(banned[1][lo:hi], kind="stable")
            best = _Best(k, some, items, place, rough)
            _search_cells(bounds, cells, best, (banned[0][by_item] - a, banned[1][by_item]))
            found.append((a + best.user, best.item, best.score))
        user, item, score = (np.concatenate(x) for x in zip(*found))
        return pa.Table.from_arrays([asked[user_col].take(pa.array(user)), right[item_col].take(pa.array(item)), pa.array(score)], schema=schema)

    return run


def bounded_top_k(
    user_factors: DataFrame,
    item_factors: DataFrame,
    k: int = 10,
    user_col: str = "user_id",
    item_col: str = "traid",
    exclude: DataFrame | None = None,
    block_users: int = 65_536,
    cell_items: int = 1024,
) -> DataFrame:
    """The same rows as `top_k_by_dot`, without scoring items that can't be among a user's best.

    Items lie in cells of like direction and length. A user first searches the cell that may hold the best items; the
    k-th score found there then rules out every cell whose bound is lower. Blocks of users meet blocks of cells, so a
    vector travels once per block of the other side, however many cells have to be searched.
    """
    spark = user_factors.sparkSession
    users = user_factors.select(user_col, "features").where("features is not null").dropDuplicates([user_col])
    items = item_factors.select(item_col, "features").where("features is not null")
    n_users, n_items = users.count(), items.count()
    cells, pivots = direction_cells(items, item_col, max(1, min(MOST_DIRECTIONS, n_items // cell_items)))
    cells = stored(cells, "cells")
    stats = cells.groupBy("_cell").agg(
        F.count(F.lit(1)).alias("n"), F.min("_cos").alias("cos"), F.max("_norm").alias("longest"), F.min("_norm").alias("shortest")
    )
    stats = stats.toPandas().sort_values("_cell")
    known = spark.sparkContext.broadcast(CellBounds(stats, pivots))

    n_ib = max(1, math.ceil(n_items / (128 * cell_items)))
    n_ub = max(1, math.ceil(n_users / block_users), min(math.ceil(4 * spark.sparkContext.defaultParallelism / n_ib), math.ceil(n_users / USERS_AT_ONCE)))
    # blocks cut the row of all cells into equal parts; a cell on a cut is dealt to all parts that it touches
    end = stats["n"].cumsum()
    first, last = (end - stats["n"]) * n_ib // max(1, n_items), (end - 1) * n_ib // max(1, n_items)
    parts = pd.DataFrame({"_cell": stats["_cell"], "_first": first, "_parts": last - first + 1}).astype("int64")
    parts = F.broadcast(spark.createDataFrame(parts, "_cell long, _first long, _parts long"))
    ib = (F.col("_first") + F.pmod(F.xxhash64(item_col), F.col("_parts"))).cast("int").alias("_ib")
    ub = F.pmod(F.xxhash64(user_col), F.lit(n_ub)).cast("int").alias("_ub")
    placed = cells.join(parts, "_cell").select(ib, item_col, "features", "_cell")

    user_type, item_type = users.schema[user_col].dataType, items.schema[item_col].dataType
    left = users.select(ub, F.explode(F.sequence(F.lit(0), F.lit(n_ib - 1))).alias("_ib"), user_col, "features", F.lit(None).cast(item_type).alias(item_col))
    if exclude is not None:
        pairs = exclude.select(F.col(user_col).cast(user_type).alias(user_col), item_col).join(placed.select(item_col, "_ib"), item_col)
        left = left.unionByName(pairs.select(ub, "_ib", user_col, F.lit(None).cast(users.schema["features"].dataType).alias("features"), item_col))
    right = placed.select(F.explode(F.sequence(F.lit(0), F.lit(n_ub - 1))).alias("_ub"), "_ib", item_col, "features", "_cell")
    out = T.StructType([T.StructField(user_col, user_type), T.StructField(item_col, item_type), T.StructField("score", T.DoubleType())])
    keys, width = ["_ub", "_ib"], _width(spark, n_ub * n_ib)
    left, right = (x.repartition(width, *keys).groupBy(*keys) for x in (left, right))
    return _best(left.cogroup(right).applyInArrow(_search_block(known, k, user_col, item_col), out), k, user_col, item_col)


def _norm(features: Column) -> Column:
    return F.sqrt(F.aggregate(features, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def unit_vectors(factors: DataFrame) -> DataFrame:
    """``factors`` with every vector scaled to length 1, in doubles; vectors of zeros only are left out."""
    scaled = F.transform("features", lambda x: x.cast("double") / F.col("_norm"))
    return factors.withColumn("_norm", _norm(F.col("features"))).where("_norm > 0").withColumn("features", scaled).drop("_norm")


def approx_top_k_by_dot(
    user_factors: DataFrame,
    item_factors: DataFrame,
    k: int = 10,
    user_col: str = "user_id",
    item_col: str = "traid",
    clusters: int | None = None,
    probe_share: float = 0.25,
    seed: int = 42,
    block_users: int = 2048,
    block_items: int = 4096,
) -> DataFrame:
    """(user, item, score, position): approximate top-k by an inverted-file index.

    Item vectors are scaled by the largest item norm and given one extra
    coordinate so that all have unit length; the inner product with a
    listener vector then orders items exactly as the cosine in the augmented
    space does. KMeans (cosine) splits the items into clusters; each listener
    scores the cluster centres and searches only its best ``probe_share`` of
    clusters. Scores of returned items are exact dot products. Listeners left
    with fewer than k candidates are answered by the exact search, so every
    listener gets min(k, items) rows.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark = user_factors.sparkSession
    shared_dir(spark)
    users = user_factors.select(F.col(user_col), F.col("features"))
    items = item_factors.select(F.col(item_col), F.col("features"), _norm(F.col("features")).alias("_norm"))
    n_items = items.count()
    n_users = users.count()
    if n_items == 0 or n_users == 0:
        return top_k_by_dot(user_factors, item_factors, k, user_col, item_col)
    n_clusters = clusters or max(1, min(4096, round(math.sqrt(n_items))))
    if n_clusters < 2 or n_items <= k:
        # a catalogue this small is scored in full
        return top_k_by_dot(user_factors, item_factors, k, user_col, item_col)
    probes = max(1, math.ceil(n_clusters * probe_share))
    largest = float(items.agg(F.max("_norm")).first()[0]) or 1.0
    scaled = F.transform("features", lambda x: x.cast("double") / largest)
    extra = F.sqrt(F.greatest(F.lit(0.0), 1 - (F.col("_norm") / largest) * (F.col("_norm") / largest)))
    augmented = items.select(item_col, "features", array_to_vector(F.concat(scaled, F.array(extra))).alias("_v"))
    kmeans = KMeans(k=n_clusters, seed=seed, distanceMeasure="cosine", featuresCol="_v", predictionCol="_cluster", maxIter=20)
    model = kmeans.fit(augmented)
    assigned = model.transform(augmented).select(item_col, "features", F.col("_cluster").cast("int").alias("_cell"))
    rank = len(model.clusterCenters()[0]) - 1
    centres = spark.createDataFrame(
        [(i, [float(v) for v in c[:rank]]) for i, c in enumerate(model.clusterCenters())],
        "_cell int, features array<float>",
    )
    probed = top_k_by_dot(users, centres, probes, user_col, "_cell").select(user_col, "_cell")

    candidates = _score_in_cells(probed.join(users, user_col), assigned, k, n_users, user_col, item_col, None, block_users, block_items, n_clusters)
    found = _best(candidates, k, user_col, item_col).checkpoint(eager=True)
    want = min(k, n_items)
    short = found.groupBy(user_col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= want).select(user_col)
    rest = users.join(short, user_col, "left_anti")
    exact = top_k_by_dot(rest, item_factors, k, user_col, item_col)
    return found.join(short, user_col, "left_semi").unionByName(exact)
