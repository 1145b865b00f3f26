"""Near-duplicate embeddings: spherical k-means cells, exact products of the cells that can hold links.

Centroids are fitted on a bounded sample and every vector is put into its nearest cell.  Vectors at a small
angle can lie on two sides of a border, so two cells are compared as well, each by those vectors whose angle to the border
is small enough.  No link is lost; vectors in clear clusters meet few cells, those without any structure meet most.
There are few large cells, so that a vector is sent to few places, and large ones are cut into blocks.  Two blocks are
multiplied once, piece by piece: in single precision, and in double where that leaves a doubt.  Equal vectors are compared
once and counted as often as they occur.  Vectors of each less frequent length have one cell of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import map_batches, mix64, prepare
from quayside.llm.components import components
from quayside.sinks.files import materialize

CELL_SIZE = 40_000
# Smaller tables have this many cells, if each gets a thousand vectors, so that many tasks share the work.
LEAST_CELLS = 6
SAMPLE = 20_000
# Most bytes of the vectors in a block, and how many of each side are multiplied at once.
BLOCK_BYTES = 30 << 20
PIECE = (1000, 4000)
ROWS = 1000


def described(vectors: DataFrame) -> DataFrame:
    """(vec_id, node, size, vector): ``node`` is a hash of the vector, null where it can't be compared."""
    def describe(batches):
        for batch in batches:
            vectors = batch.column(1).cast(pa.list_(pa.float64()))
            rows, nodes = [], []
            for value in vectors:
                x = np.array([np.nan]) if value.as_py() is None else value.values.to_numpy(zero_copy_only=False)
                fine = len(x) and np.isfinite(x).all() and np.any(x)
                rows.append(x.tobytes() if fine else None)
                places = np.arange(1, len(x) + 1, dtype=np.uint64)
                nodes.append(int(mix64((x + 0.0).view(np.uint64) + places).sum(dtype=np.uint64).view(np.int64)) if fine else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes, pa.int64()), pc.list_value_length(vectors), pa.array(rows, pa.binary())],
                ["vec_id", "node", "size", "vector"])

    return map_batches(vectors.select("vec_id", "embedding"), describe,
                       f"vec_id {dict(vectors.dtypes)['vec_id']}, node bigint, size int, vector binary")


def scaled_rows(values: list[bytes]) -> np.ndarray:
    """Vectors times a power of two each, which leaves their digits as they are; the largest component is about 1."""
    x = np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1)
    return np.ldexp(x, -np.frexp(np.abs(x).max(1, keepdims=True))[1])


def unit_rows(values: list[bytes]) -> np.ndarray:
    x = scaled_rows(values)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def fit_centroids(sample: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means: unit centroids that start at the first vectors; an empty cell keeps its centroid."""
    centroids = sample[:cells].copy()
    for _ in range(rounds):
        home = np.concatenate([(part @ centroids.T).argmax(1) for part in np.array_split(sample, -(-len(sample) // ROWS))])
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centroids)
    return centroids


def visited_cells(x: np.ndarray, centroids: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(home, visits): each unit vector's nearest cell, and which cells may hold a vector at a cosine of ``least`` or more.

    A vector nearer to another centroid lies beyond the plane halfway between the two; the sine of the angle to that
    plane is the difference of the products with both centroids, divided by their distance.
    """
    near = x @ centroids.T
    home = near.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * (centroids[home] @ centroids.T), 0))
    visits = near.max(1, keepdims=True) - near <= np.sqrt(1 - max(least, 0.0) ** 2) * apart + 1e-9
    return home, visits


def block_size(length: int) -> int:
    """How many vectors of a length a block holds."""
    return max(1, BLOCK_BYTES // (8 * length))


def near_pairs(one: np.ndarray, other: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of scaled vectors whose cosine in double precision is at least ``least``."""
    squares = [(x * x).sum(1) for x in (one, other)]
    unit = [(x / np.sqrt(square)[:, None]).astype(np.float32) for x, square in zip((one, other), squares)]
    near = unit[0] @ unit[1].T
    doubt = 1e-6 + 2e-7 * one.shape[1]
    i, j = np.nonzero(near >= least - doubt)
    unsure = np.flatnonzero(near[i, j] < least + doubt)
    sure = np.ones(len(i), bool)
    for at in range(0, len(unsure), 10 * ROWS):
        pairs = unsure[at:at + 10 * ROWS]
        a, b = i[pairs], j[pairs]
        # Divided once and at the end: products of rounded unit vectors can fall below a cosine that is met exactly.
        sure[pairs] = (one[a] * other[b]).sum(1) / np.sqrt(squares[0][a] * squares[1][b]) >= least
    return i[sure], j[sure]


def join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Note links in ``root``, which leads from every place to the smallest one that it is connected with."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def compared(table: pa.Table, least: float, within: bool) -> pa.Table:
    """Links between the two sides of a table, told apart by ``first``, or ``within`` a table of one side.

    Returns for each linked vector the number of vectors linked with it (copies included) and one that it is connected to.
    """
    table = table.sort_by("first")
    nodes, copies = table["node"].to_numpy(), table["copies"].to_numpy().astype(np.float64)
    start = len(table) - pc.sum(table["first"]).as_py()
    vectors = scaled_rows(table["vector"].to_pylist())
    links, root = np.zeros(len(table)), np.arange(len(table))
    for at in range(start, len(table), PIECE[0]):
        own = vectors[at:at + PIECE[0]]
        # Within one block, a pair is looked at from its later vector only.
        end = min(at + PIECE[0], len(table)) if within else start
        for to in range(0, end, PIECE[1]):
            i, j = near_pairs(own, vectors[to:min(to + PIECE[1], end)], least)
            i, j = i + at, j + to
            if within:
                i, j = i[j < i], j[j < i]
            if not len(i):
                continue
            links += np.bincount(i, copies[j], len(table)) + np.bincount(j, copies[i], len(table))
            join_roots(root, i, j)
    if within:
        links += copies
    linked = np.flatnonzero(links)
    return pa.table({"node": nodes[linked], "links": links[linked].astype(np.int64), "to": nodes[root[linked]]})


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Two vectors of one length are linked if their cosine is at least ``least``, which is above 0.  ``n_links`` counts other rows linked directly,
    ``component_id`` is the smallest id reachable by links and ``kept`` marks the rows that carry it.  A vector
    that is null, empty, zero or holds a null or non-finite component links with nothing.
    """
    rows = materialize(described(vectors), "vectors")
    nodes = materialize(rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("size").alias("size")), "distinct-vectors")
    lengths = {row["size"]: row["count"] for row in nodes.groupBy("size").count().collect()}
    usual = max(lengths, key=lambda size: (lengths[size], -size), default=0)
    count = lengths.get(usual, 0)
    cells = max(1, min(LEAST_CELLS, count // ROWS), count // min(CELL_SIZE, block_size(usual))) if count else 1
    sample = [bytes(row.vector) for row in nodes.where(F.col("size") == usual).orderBy("node").limit(SAMPLE).select("vector").collect()]
    centroids = fit_centroids(unit_rows(sample), cells) if sample else None

    def settle(batches):
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                home, visits = visited_cells(unit_rows(part.column("vector").to_pylist()), centroids, least)
                met = pa.array([np.flatnonzero(row) for row in visits], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(home), met, *part.columns], ["cell", "met", *part.schema.names])

    columns = ["node", "copies", "vector"]
    settled = map_batches(nodes.where(F.col("size") == usual).select(columns), settle,
                          "cell bigint, met array<bigint>, node bigint, copies bigint, vector binary")
    others = nodes.where(F.col("size") != usual).withColumn("cell", -F.col("size").cast("bigint"))
    settled = materialize(settled.unionByName(others.select("cell", F.array("cell").alias("met"), *columns)), "settled-vectors")
    # Blocks of a cell are numbered from 0; a vector meets all blocks of the cells that it may have links in.
    blocks = {row.cell: -(-row["count"] // block_size(usual if row.cell >= 0 else -row.cell)) for row in settled.groupBy("cell").count().collect()}
    several = {cell: n for cell, n in blocks.items() if n > 1}
    number = F.create_map(*[F.lit(x).cast("bigint") for pair in several.items() for x in pair]) if several else None
    n_blocks = lambda cell: F.lit(1).cast("bigint") if number is None else F.coalesce(F.element_at(number, cell), F.lit(1).cast("bigint"))
    home = F.struct("cell", F.pmod(F.xxhash64("node"), n_blocks(F.col("cell"))).alias("block"))
    met = F.flatten(F.transform("met", lambda cell: F.transform(
        F.sequence(F.lit(0).cast("bigint"), n_blocks(cell) - 1), lambda block: F.struct(cell.alias("cell"), block.alias("block")))))
    members = settled.select(home.alias("home"), F.explode(met).alias("other"), *columns).select(
        F.least("home", "other").alias("one"), F.greatest("home", "other").alias("two"), (F.col("home") <= F.col("other")).alias("first"), *columns)
    prepare(vectors.sparkSession)

    def compare(table: pa.Table) -> pa.Table:
        within = table["one"][0].as_py() == table["two"][0].as_py()
        return compared(table.select(["first", *columns]), least, within)

    found = materialize(members.groupBy("one", "two").applyInArrow(compare, "node bigint, links bigint, to bigint"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    rows = rows.select("vec_id", "node").join(links, "node", "left").join(roots, "node", "left") \
        .withColumn("root", F.coalesce("root", "node"))
    names = rows.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return rows.join(names, "root", "left").select(
        "vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"))
