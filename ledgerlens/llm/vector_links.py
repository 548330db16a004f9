"""Near-duplicate vectors by product quantisation with an exact last step.

Unit vectors are dealt to the cells of a coarse codebook; what remains is coded
per subspace. A vector looks into every cell that can hold a neighbour, adds up
distances from its lookup tables to the coded vectors there, and computes the
exact cosine for those that may be near enough. Both tests use the triangle
inequality with measured coding errors, so they drop no link.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.tables import materialize, pick

SAMPLE_ROWS = 20_000  # vectors that the codebooks are fitted on, about
LEAST_CELLS, MOST_CELLS = 64, 512  # in between, as many as the square root of the number of vectors
SUBSPACES, CODES = 8, 32
BLOCK_ROWS = 2048  # vectors of a cell, or looking into it, that meet in one task, about
_SLACK = 1e-6  # for rounding in the distance tests


def _centres(points: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Cluster centres by Lloyd's algorithm."""
    centres = points[rng.permutation(len(points))[:count]]
    for _ in range(rounds):
        near = _distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        counts = np.bincount(near, minlength=len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


@dataclass
class Codebooks:
    cells: np.ndarray
    codes: list[np.ndarray]  # centres of each subspace's residuals
    cuts: np.ndarray

    @classmethod
    def fit(cls, units: np.ndarray, cells: int = LEAST_CELLS, seed: int = 1) -> Codebooks:
        rng = np.random.default_rng(seed)
        coarse = _centres(units, cells, rng)
        rest = units - coarse[_distances(units, coarse).argmin(axis=1)]
        cuts = np.linspace(0, units.shape[1], min(SUBSPACES, units.shape[1]) + 1).astype(int)
        return cls(coarse, [_centres(rest[:, a:b], CODES, rng) for a, b in zip(cuts, cuts[1:])], cuts)

    def encode(self, units: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Cell, codes and coding error of each vector, and the cells that can hold its neighbours."""
        far = _distances(units, self.cells)
        cell = far.argmin(axis=1)
        rest = units - self.cells[cell]
        codes = np.stack([_distances(rest[:, a:b], c).argmin(axis=1)
                          for a, b, c in zip(self.cuts, self.cuts[1:], self.codes)], axis=1)
        coded = np.concatenate([c[codes[:, i]] for i, c in enumerate(self.codes)], axis=1)
        # A neighbour in another cell lies beyond the plane halfway between the two centres.
        apart = _distances(self.cells, self.cells)[cell]
        probes = far ** 2 - far.min(axis=1)[:, None] ** 2 <= 2 * reach * apart + _SLACK
        return cell, codes, np.linalg.norm(rest - coded, axis=1), [np.flatnonzero(row) for row in probes]

    def table_distances(self, units: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Distance from each vector to each coded vector of a cell, by table lookup."""
        rest = units - self.cells[cell]
        total = np.zeros((len(units), len(codes)))
        for i, (a, b) in enumerate(zip(self.cuts, self.cuts[1:])):
            total += (_distances(rest[:, a:b], self.codes[i]) ** 2)[:, codes[:, i]]
        return np.sqrt(total)


def _block_labels(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest column that each row and each column of a link matrix reaches."""
    none = linked.shape[1]
    columns = np.arange(none)
    while True:
        rows = np.where(linked, columns, none).min(axis=1, initial=none)
        new = np.minimum(columns, np.where(linked, rows[:, None], none).min(axis=0, initial=none))
        if (new == columns).all():
            return rows, columns
        columns = new


def linked_vectors(vectors: DataFrame, cosine: float, *, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is ``cosine`` or more: ``id, n_links, component, kept``.

    ``n_links`` counts the other vectors linked directly, ``component`` is the
    smallest id reachable and ``kept`` tells whether that is the vector's own.

    Every row gets a result. Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, and so do rows with a null label or
    id; lengths other than the commonest one are compared by themselves.
    Repeated ids count as one vector, the first by value. Other columns are not read.
    """
    rows = pick(vectors, id=id_col, vector=vector_col, label=label_col).withColumn("vector", F.col("vector").cast("array<double>"))
    finite = F.forall("vector", lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    usable = rows.where("id is not null and label is not null and size(vector) > 0").where(finite).where(
        F.exists("vector", lambda x: x != 0))
    usable = materialize(usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v"))
                         .select("id", "v.*", F.size("v.vector").alias("length")), "vectors")
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    edges = counts = None
    for length in [r[0] for r in usable.select("length").distinct().orderBy("length").collect()]:
        links = _links(usable.where(F.col("length") == length), cosine, reach)
        edges = links if edges is None else edges.union(links)
    ids = rows.select("id")
    if edges is None:
        return ids.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"), F.lit(True).alias("kept"))
    edges = materialize(edges, "links")
    counts = edges.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    found = connected_components(edges.select("a", "b")).select(F.col("node").alias("id"), "component")
    return (ids.join(counts, "id", "left").join(found, "id", "left")
            .select("id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True))))


def _links(vectors: DataFrame, cosine: float, reach: float) -> DataFrame:
    """Rows ``a, b, n``: ``n`` links of vector ``a`` in one block, and a vector ``b`` it reaches there."""
    count = vectors.count()
    share = min(1.0, SAMPLE_ROWS / max(1, count))
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003).orderBy("id").select("vector")
    units = np.stack(sample.toPandas()["vector"]) if share == 1 or not sample.isEmpty() else None
    if units is None:
        units = np.stack(vectors.limit(CODES).toPandas()["vector"])
    books = Codebooks.fit(_unit(units), min(MOST_CELLS, max(LEAST_CELLS, int(count ** 0.5))))
    kind = vectors.schema["id"].dataType.simpleString()
    label = vectors.schema["label"].dataType.simpleString()

    def encode(frames):
        for frame in frames:
            if len(frame):
                cell, codes, error, probes = books.encode(_unit(np.stack(frame["vector"])), reach)
                yield frame.assign(cell=cell, codes=list(codes), error=error, probes=probes)

    coded = materialize(vectors.select("id", "label", "vector").mapInPandas(
        encode, f"id {kind}, label {label}, vector array<double>, cell int, codes array<int>, error double, probes array<int>"), "codes")
    asked = coded.select("id", "label", "vector", F.explode("probes").alias("cell"))
    blocks = F.ceil(F.count("*") / BLOCK_ROWS).cast("int")
    kept = coded.groupBy("label", "cell").agg(blocks.alias("blocks"))
    sizes = materialize(kept.join(asked.groupBy("label", "cell").agg(blocks.alias("turns")), ["label", "cell"]), "sizes")

    def spread(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row once in its own block for every block of the other side."""
        placed = df.join(sizes, ["label", "cell"]).withColumns({
            own[:-1]: F.pmod(F.xxhash64("id"), F.col(own)).cast("int"), other[:-1]: F.explode(F.sequence(F.lit(0), F.col(other) - 1))})
        return placed.toDF(*placed.columns)  # columns of its own, as both sides come from one table

    def compare(kept: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        nothing = pd.DataFrame({"a": [], "b": [], "n": []})
        if not len(kept) or not len(asking):
            return nothing
        own, new = _unit(np.stack(kept["vector"])), _unit(np.stack(asking["vector"]))
        near = books.table_distances(new, int(kept["cell"].iloc[0]), np.stack(kept["codes"]))
        row, column = np.nonzero(near <= reach + kept["error"].to_numpy() + _SLACK)
        linked = np.zeros(near.shape, dtype=bool)
        for part in range(0, len(row), 1 << 16):
            r, c = row[part:part + (1 << 16)], column[part:part + (1 << 16)]
            linked[r, c] = np.einsum("ij,ij->i", new[r], own[c]) >= cosine
        ids, names = kept["id"].to_numpy(), asking["id"].to_numpy()
        linked &= names[:, None] != ids
        r, c = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        if not len(r):
            return nothing
        to, among = _block_labels(linked[np.ix_(r, c)])
        ids = ids[c]
        return pd.DataFrame({"a": np.concatenate([names[r], ids]), "b": np.concatenate([ids[to], ids[among]]),
                             "n": np.concatenate([linked[r].sum(axis=1), np.zeros(len(c), np.int64)])})

    keys = ["label", "cell", "block", "turn"]
    return spread(coded.drop("probes"), "blocks", "turns").groupBy(*keys).cogroup(
        spread(asked, "turns", "blocks").groupBy(*keys)).applyInPandas(compare, f"a {kind}, b {kind}, n long")


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # first, so that squares neither overflow nor vanish
    vectors = vectors / largest
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
