"""Near-duplicate vectors: every pair above a cosine, found by a pigeonhole join over subspaces.

For unit vectors a least cosine is a greatest squared distance. The vectors are rotated and their coordinates
dealt to a few blocks; the squared distance is the sum over the blocks. If every block has a budget and the
budgets add up to the greatest distance, a close pair stays within the budget of at least one block. So each
block is joined by itself, on a range of its leading coordinate, and what it finds is verified exactly.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from shoplytics.llm.storage import saved
from shoplytics.operators.components import connected_components

BLOCKS = 4
#: Vectors of one range. A task compares two ranges.
RANGE_ROWS = 32_768
#: Vectors from which the rotation is taken. It decides how fast the join is, never what it finds.
ROTATION_SAMPLE = 4_096
#: Rows compared at once inside a task.
_ROWS = 256


@dataclass(frozen=True)
class Subspaces:
    """A rotation whose columns are dealt to blocks. ``budgets`` are squared distances, one for each block."""

    rotation: np.ndarray
    columns: list[np.ndarray]
    budgets: np.ndarray

    def leading(self, unit: np.ndarray) -> np.ndarray:
        return unit @ self.rotation[:, [c[0] for c in self.columns]]


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length one, in double precision. Large and tiny components don't overflow."""
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def subspaces(sample: np.ndarray, distance: float, blocks: int) -> Subspaces:
    """Principal axes of ``sample``, dealt to the blocks in turn, widest first. A block's share of the squared
    ``distance`` is its share of the variance, so all blocks tell vectors apart equally well."""
    spread, axes = np.linalg.eigh(np.cov(sample, rowvar=False, bias=True).reshape(sample.shape[1], -1))
    spread, axes = np.maximum(spread[::-1], 0), axes[:, ::-1]
    blocks = min(blocks, len(spread))
    dealt = [np.arange(b, len(spread), blocks) for b in range(blocks)]
    shares = np.array([spread[c].sum() for c in dealt]) + spread.sum() * 1e-3 + 1e-12
    return Subspaces(axes, dealt, distance * shares / shares.sum())


def _taking_part(vector: Column) -> Column:
    """Vectors with a direction: not null, all components finite, one of them not zero."""
    return F.coalesce(
        F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))) & F.exists(vector, lambda c: c != 0),
        F.lit(False),
    )


def places(cuts: list[list[float]], leading: np.ndarray) -> np.ndarray:
    """Between which of its block's ``cuts`` each leading coordinate lies."""
    return np.stack([np.searchsorted(c, leading[:, b], side="right") for b, c in enumerate(cuts)], axis=1)


class Ranges:
    """Ranges of the blocks' leading coordinates, numbered through all blocks. ``tiles`` names the pairs of
    ranges in which a vector meets all others that are near enough in one coordinate."""

    def __init__(self, cuts: list[list[float]], filled: list[tuple], budgets: np.ndarray, rows: int):
        self.cuts = cuts
        self.first: dict[tuple[int, int], tuple[int, int]] = {}
        self.reach: list[tuple[int, int]] = []
        self.block: list[int] = []
        for b, budget in enumerate(budgets):
            spans = []
            for _, at, n, low, high in sorted(r for r in filled if r[0] == b):
                parts = -(-n // rows)
                self.first[b, at] = len(self.reach) + len(spans), parts
                spans += [(low, high)] * parts
            lows, highs, start, width = [s[0] for s in spans], [s[1] for s in spans], len(self.reach), budget ** 0.5 + 1e-9
            self.reach += [(start + bisect_left(highs, low - width), start + bisect_right(lows, high + width)) for low, high in spans]
            self.block += [b] * len(spans)

    def tiles(self, leading: np.ndarray, nodes: np.ndarray) -> list[list[int]]:
        """For each vector its pairs of ranges as numbers: the lower range, the upper one, and in the last bit
        whether the vector is in the upper one."""
        found = []
        for node, at in zip(nodes.tolist(), places(self.cuts, leading).tolist(), strict=True):
            mine = []
            for b, place in enumerate(at):
                start, parts = self.first[b, place]
                own = start + node % parts
                low, high = self.reach[own]
                mine += [(((min(own, other) << 30) | max(own, other)) << 1) | (other < own) for other in range(low, high)]
            found.append(mine)
        return found


class _Groups:
    """Labels of rows that belong together, merged as links are found; a label is a row of its group."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def labels(self, rows: np.ndarray) -> np.ndarray:
        found = self.parent[rows]
        while not np.array_equal(above := self.parent[found], found):
            found = above
        self.parent[rows] = found
        return found

    def merge(self, links: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        """Join rows ``left`` and ``right`` where ``links``, a table of both, is true. The lowest label spreads
        over the links until nothing changes."""
        none = len(self.parent)
        while True:
            a, b = self.labels(left), self.labels(right)
            low_a = np.minimum(a, np.where(links, b, none).min(axis=1))
            low_b = np.minimum(b, np.where(links, low_a[:, None], none).min(axis=0))
            old, new = np.concatenate([a, b]), np.concatenate([low_a, low_b])
            changed = old != new
            if not changed.any():
                return
            for x, y in np.unique(np.stack([old[changed], new[changed]], axis=1), axis=0).tolist():
                while self.parent[x] != x:
                    x = self.parent[x]
                while self.parent[y] != y:
                    y = self.parent[y]
                self.parent[max(x, y)] = min(x, y)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)


def _linked(tile: pd.DataFrame, block: int, same: bool, space: Subspaces, cosine: float) -> pd.DataFrame:
    """Links between the two ranges of a tile, which may be the ``same``: per vector their number, copies
    counted, and a vector of its group. A pair counts only in the first block whose budget it keeps."""
    upper = tile["upper"].to_numpy(dtype=bool)
    unit, copies, nodes = unit_rows(tile["vector"]), tile["copies"].to_numpy(), tile["node"].to_numpy()
    left, right = np.flatnonzero(~upper), np.arange(len(tile)) if same else np.flatnonzero(upper)
    counts, groups = np.zeros(len(tile), dtype=np.int64), _Groups(len(tile))
    turned = unit @ space.rotation
    narrow = turned[:, space.columns[block]].astype(np.float32)
    lengths = (narrow * narrow).sum(axis=1)
    across = narrow[right].T.copy()
    limits = space.budgets * (1 + 1e-9) + 1e-12
    for start in range(0, len(left), _ROWS):
        rows = left[start:start + _ROWS]
        near = narrow[rows] @ across
        near *= -2
        near += lengths[right]
        maybe = near <= np.float32(limits[block] + 1e-5) - lengths[rows][:, None]
        if same:
            maybe[np.arange(len(rows)), start + np.arange(len(rows))] = False
        some = maybe.any(axis=1)
        if not some.any():
            continue
        a, b = rows[some], right[maybe.any(axis=0)]
        links = (unit[a] @ unit[b].T >= cosine) & (a[:, None] != b)
        for earlier in range(block + 1):
            within = _squared(turned[a][:, space.columns[earlier]], turned[b][:, space.columns[earlier]]) <= limits[earlier]
            links &= within if earlier == block else ~within
        if links.any():
            counts[a] += links @ copies[b]
            if not same:
                counts[b] += copies[a] @ links
            groups.merge(links, a, b)
    found = np.flatnonzero(counts)
    return pd.DataFrame({"node": nodes[found], "links": counts[found], "other": nodes[groups.labels(found)]})


def near_duplicate_vectors(
    df: DataFrame, key: str, vector: str, cosine: float = 0.9, blocks: int = BLOCKS, range_rows: int = RANGE_ROWS
) -> DataFrame:
    """Every row of ``df`` as (key, links, component): the number of other rows whose vectors have a cosine of at
    least ``cosine`` with its own, and the smallest key that can be reached over such links, its own included.

    Vectors that are null, empty or zero, or that hold nulls, NaN or infinities, link with nothing; those that
    are shorter or longer than most link only with their equals. Repeated rows count as rows of their own. An empty table gives no rows.

    Equal vectors are merged before anything is compared. No pair leaves a task: a task returns one row for each
    vector that has links there. A range of equal coordinates is split, so a task never holds more than two times
    ``range_rows`` vectors. Where the vectors fill all directions evenly, ranges exclude little, and the time
    grows with the square of the number of vectors.
    """
    kept = df.schema[vector].dataType
    number = kept.elementType if isinstance(kept, T.ArrayType) and isinstance(kept.elementType, T.FloatType) else T.DoubleType()
    rows = df.select(F.col(key).alias("key"), F.col(vector).cast(T.ArrayType(number)).alias("vector"))
    part = _taking_part(F.col("vector"))
    distinct = saved(
        rows.where(part).groupBy("vector").agg(F.min("key").alias("least"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    usual = distinct.groupBy(F.size("vector").alias("n")).agg(F.sum("copies").alias("rows")).orderBy(F.desc("rows"), "n").first()
    alone = rows.where(~part).select("key", F.lit(0).cast("long").alias("links"), F.col("key").alias("component"))
    if usual is None:
        return alone
    items = distinct.where(F.size("vector") == usual["n"])
    space = subspaces(unit_rows(items.select("vector").limit(ROTATION_SAMPLE).toPandas()["vector"]), 2 - 2 * cosine, blocks)
    blocks = len(space.columns)

    @F.pandas_udf("array<double>")
    def leading(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(space.leading(unit_rows(vectors))))

    count = items.count()
    shares = [i / -(-count // range_rows) for i in range(1, -(-count // range_rows))]
    led = items.select(leading("vector").alias("x"))
    cuts = [[]] * blocks
    if shares:
        cuts = led.agg(*[
            F.percentile_approx(F.col("x")[b], shares, max(10_000, 10 * len(shares))).alias(str(b)) for b in range(blocks)
        ]).first()
    # Just below a vector's own coordinate, which may differ in its last digit when it is computed again.
    cuts = [sorted({x - 1e-9 for x in c}) for c in cuts]

    @F.pandas_udf("array<int>")
    def place(leading: pd.Series) -> pd.Series:
        return pd.Series(list(places(cuts, np.stack(leading.to_numpy()))))

    filled = (
        led.select("x", place("x").alias("place")).select(F.posexplode(F.arrays_zip("x", "place")).alias("block", "at"))
        .groupBy("block", "at.place").agg(F.count(F.lit(1)), F.min("at.x"), F.max("at.x")).collect()
    )
    ranges = Ranges(cuts, [tuple(r) for r in filled], space.budgets, range_rows)

    @F.pandas_udf("array<long>")
    def tiles(vectors: pd.Series, nodes: pd.Series) -> pd.Series:
        return pd.Series(ranges.tiles(space.leading(unit_rows(vectors)), nodes.to_numpy()))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        lower, upper = divmod(int(tile["tile"].iloc[0]), 1 << 30)
        return _linked(tile, ranges.block[lower], lower == upper, space, cosine)

    code = F.explode(tiles("vector", "node")).alias("code")
    found = saved(
        items.select("node", "copies", "vector", code)
        .select("node", "copies", "vector", F.shiftright("code", 1).alias("tile"), (F.col("code") % 2 == 1).alias("upper"))
        .groupBy("tile").applyInPandas(compare, "node long, links long, other long")
    )
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    placed = saved(
        distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(groups, "node", "left")
        .select(
            "vector", "least", F.coalesce("component", "node").alias("group"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    smallest = placed.groupBy("group").agg(F.min("least").alias("component"))
    results = placed.join(smallest, "group").select("vector", "links", "component")
    return rows.where(part).join(results, "vector").select("key", "links", "component").unionByName(alone)
