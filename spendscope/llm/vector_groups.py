"""Group embeddings that are near copies of one another.

Spherical k-means divides the sphere into cells. Each vector lives in the cell
of its nearest centre and visits every other cell whose border is closer than
a linked vector can be, so all links of a vector are found in its own cell. A
cell's own vectors are compared with its visitors, in blocks, by matrix
products, but visitors not with one another. A block reports how many links
each vector has and one link per vector to the smallest of its group, never
all pairs.

Only vectors with equal labels are compared. Equal vectors are compared once.
Vectors that are null, zero, or hold null or non-finite components, and those
without a label, link with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm.components import components
from spendscope.llm.frames import name_of, stored, with_arrow_columns

SIMILARITY = 0.98
#: Vectors of the largest label for each cell on average, up to the number of cells that a bounded sample can place.
#: With smaller cells, vectors that spread evenly would each visit very many of them.
CELL_ROWS = 4096
MOST_CELLS = 512
SAMPLE = 20_000
ROUNDS = 8
#: About how many vectors of a cell are compared in one group, with how many times as many visitors, and visitors compared at a time.
BLOCK_ROWS = 4096
VISITING_BLOCKS = 4
ROWS_AT_ONCE = 512


def _unit(column: pa.Array) -> list[pa.Array]:
    """Vectors of length one as 64-bit floats; null where there is no direction."""
    out = []
    for row in column.to_pylist():
        x = np.array([np.nan] if not row else row, np.float64)
        x = x / np.abs(x).max() if np.isfinite(x).all() and x.any() else np.zeros(0)
        out.append((x / np.sqrt(x @ x)).tobytes() if len(x) else None)
    return [pa.array(out, pa.binary())]


def _centres(sample: list[bytes], cells: int) -> np.ndarray:
    """Spherical k-means of vectors in a fixed order."""
    x = np.array([np.frombuffer(v, np.float64) for v in sample])
    centres = x[np.linspace(0, len(x) - 1, min(cells, len(x))).astype(int)]
    for _ in range(ROUNDS):
        nearest = (x @ centres.T).argmax(1)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, x)
        norm = np.sqrt((total**2).sum(1, keepdims=True))
        centres = np.where(norm > 1e-9, total / np.maximum(norm, 1e-9), centres)
    return centres


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """Links of a cell's own vectors with visitors: counts for the former, and a spanning set of links."""
    parts = []
    for home in (True, False):
        rows = table.filter(pa.array(np.asarray(table["home"]) == home))
        x = np.frombuffer(b"".join(rows["unit"].to_pylist()), np.float64).reshape(rows.num_rows, -1 if rows.num_rows else 1)
        parts.append((x, np.asarray(rows["vec"]), np.asarray(rows["n"])))
    (x, own, _), (y, visitors, n) = parts
    links, found = np.zeros(len(own), np.int64), []
    for low in range(0, len(visitors) if len(own) else 0, ROWS_AT_ONCE):
        part = slice(low, low + ROWS_AT_ONCE)
        near = y[part] @ x.T >= threshold
        near &= visitors[part, None] != own
        rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        if len(rows):
            near = near[np.ix_(rows, columns)]
            links[columns] += np.where(near, n[part][rows, None], 0).sum(0)
            found.append((near, rows + low, columns))
    of_own, of_visitors = own.copy(), visitors.copy()
    moved = True
    while moved:
        moved = False
        for near, rows, columns in found:
            least = np.iinfo(np.int64).max
            lowest = np.minimum(of_visitors[rows], np.where(near, of_own[columns], least).min(1))
            back = np.minimum(of_own[columns], np.where(near, lowest[:, None], least).min(0))
            moved |= bool((lowest < of_visitors[rows]).any() or (back < of_own[columns]).any())
            of_visitors[rows], of_own[columns] = lowest, back
    a, b = np.concatenate([own, visitors]), np.concatenate([of_own, of_visitors])
    links = np.concatenate([links, np.zeros(len(visitors), np.int64)])
    kept = (links > 0) | (a != b)
    return pa.table({"a": a[kept], "b": b[kept], "links": links[kept]})


def similar_groups(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = SIMILARITY
) -> DataFrame:
    """Per row: its id, ``n_links``, ``component_id`` (the smallest id it is linked with) and ``kept`` (whether that is its own)."""
    rows = vectors.select(F.col(name_of(id_col)).cast("long").alias("id"), F.col(name_of(label_col)).alias("label"), F.col(name_of(vector_col)).alias("vector"))
    rows = stored(with_arrow_columns(rows, ["vector"], [T.StructField("unit", T.BinaryType())], _unit, ["id", "label"]), "unit-vectors")
    valid = F.col("unit").isNotNull() & F.col("label").isNotNull() & F.col("id").isNotNull()
    # Vectors of another dimension never compare; their size is part of what they are grouped by.
    size = F.length("unit").alias("size")
    classes = stored(rows.where(valid).groupBy("label", "unit", size).agg(F.min("id").alias("vec"), F.count("*").alias("n")), "distinct-vectors")
    found = []
    largest = classes.groupBy("size", "label").agg(F.count("*").alias("n")).groupBy("size").agg(F.max("n").alias("n"))
    for row in largest.collect():
        found.append(_links(classes.where(F.col("size") == row.size), row.n, threshold))
    if found:
        links = stored(_union(found), "vector-links")
        counts = links.groupBy(F.col("a").alias("vec")).agg(F.sum("links").alias("links"))
        groups = components(links.select("a", "b")).select(F.col("node").alias("vec"), "component")
        classes = classes.join(counts, "vec", "left").join(groups, "vec", "left")
    else:
        classes = classes.withColumns({"links": F.lit(0).cast("long"), "component": F.lit(None).cast("long")})
    known = classes.select("label", "unit", "vec", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "vec").alias("component_id"))
    linked = rows.where(valid).join(known, ["label", "unit"]).select("id", "n_links", "component_id")
    alone = rows.where(~valid).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    out = linked.unionByName(alone)
    return out.select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def _links(classes: DataFrame, n: int, threshold: float) -> DataFrame:
    cells = int(np.clip(n // CELL_ROWS, 1, MOST_CELLS))
    sample = classes.orderBy(F.xxhash64("unit"), "vec").limit(SAMPLE).select("unit").collect()
    centres = _centres([bytes(r.unit) for r in sample], cells)
    apart = np.sqrt(np.maximum(((centres[:, None] - centres[None, :]) ** 2).sum(2), 0))
    reach = np.sqrt(max(2 - 2 * threshold, 0)) + 1e-9

    def assign(units: pa.Array) -> list[pa.Array]:
        x = np.frombuffer(b"".join(units.to_pylist()), np.float64).reshape(len(units), -1)
        near = x @ centres.T
        own = near.argmax(1)
        # A vector within reach may lie beyond the plane halfway between two centres if this one is as close to it.
        visits = near.max(1)[:, None] - near <= reach * apart[own]
        return [pa.array(own), pa.array([np.flatnonzero(v) for v in visits], pa.list_(pa.int64()))]

    fields = [T.StructField("own", T.LongType()), T.StructField("cells", T.ArrayType(T.LongType()))]
    placed = with_arrow_columns(classes, ["unit"], fields, assign)
    placed = stored(placed.select("label", "vec", "n", "unit", "own", F.explode("cells").alias("cell")), "vector-cells")
    own = F.col("own") == F.col("cell")

    def blocks(rows: F.Column, most: int) -> F.Column:
        return F.ceil(rows / most).cast("int")

    sizes = placed.groupBy("label", "cell").agg(
        blocks(F.count_if(own), BLOCK_ROWS).alias("homes"), blocks(F.count("*"), VISITING_BLOCKS * BLOCK_ROWS).alias("visits")
    )
    split = placed.join(sizes.where("homes > 0"), ["label", "cell"])

    def pair(left: F.Column, right: F.Column, home: bool) -> F.Column:
        return F.struct(left.cast("int").alias("left"), right.cast("int").alias("right"), F.lit(home).alias("home"))

    # Each block of a cell's own vectors meets each block of visitors; own vectors are visitors, too.
    left, right = F.pmod(F.xxhash64("vec"), "homes"), F.pmod(F.xxhash64("vec"), "visits")
    visiting = F.transform(F.sequence(F.lit(0), F.col("homes") - 1), lambda i: pair(i, right, False))
    staying = F.transform(F.sequence(F.lit(0), F.col("visits") - 1), lambda i: pair(left, i, True))
    meetings = F.explode(F.when(own, F.concat(visiting, staying)).otherwise(visiting)).alias("at")
    paired = split.select("label", "cell", "vec", "n", "unit", meetings).select("label", "cell", "vec", "n", "unit", "at.*")

    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, threshold)

    return paired.groupBy("label", "cell", "left", "right").applyInArrow(compare, "a long, b long, links long")
