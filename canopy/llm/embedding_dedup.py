"""Near-duplicate vectors: exact cosine links within a label, compared tile by tile in PCA order.

Vectors are turned into the basis of their principal components, which leaves cosines
unchanged and puts most of each vector into its leading coordinates. Two linked unit
vectors lie at most ``sqrt(2 - 2 * threshold)`` apart. The leading coordinates are cut
into cells of that width, and a vector visits every later cell that begins within this
distance, so two vectors meet once, in the cell of one of them. The more vectors a label
has, the more coordinates form its cells, so that cells keep about the same size.
Large cells are split into blocks, and a task compares one pair of blocks. It multiplies
leading coordinates first, bounds the rest of the product by the norms of what is left,
and drops a pair as soon as its cosine cannot reach the threshold. Survivors are
checked with the full cosine in double precision.

Equal vectors of a label enter once, with their number. Tasks return counts and one link
per vector, not pairs. Vectors that are null, zero or hold null or non-finite components,
or have no label, link with nothing; vectors of different lengths do not link. Rows that
repeat a vec_id count as further vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from canopy.llm.components import connected_components, merge_roots
from canopy.llm.texts import column, written
from canopy.plans.session import broadcast_if_small

THRESHOLD = 0.98
# A vector is sent once for every block that it meets, so blocks are as large as a task's memory easily holds.
BLOCK_ROWS = 16_384
# Cells are meant to hold about this many vectors.
CELL_ROWS = 16_384
_STRIP_ROWS = 64
_SLACK = 1e-9


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows in double precision, padded with zeros to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def principal_basis(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthogonal basis of the directions of all ``vectors``, strongest first; only width x width sums leave the tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(column(batch, "embedding"), width)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["at", "value"])

    sums = vectors.select("embedding").mapInArrow(run, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    moment = np.zeros(width * width)
    moment[sums["at"].to_numpy()] = sums["value"].to_numpy()
    return np.linalg.eigh(moment.reshape(width, width))[1][:, ::-1].copy()


def linked_pairs(a: np.ndarray, b: np.ndarray, basis: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows of ``a`` and ``b`` with at least the threshold's cosine, some rows of ``a`` at a time."""
    norm_a, norm_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    turned_a, turned_b = (a / norm_a[:, None]) @ basis, (b / norm_b[:, None]) @ basis
    width = a.shape[1]
    steps = [*[s for s in (8, 16, 32) if s < width], width]

    def rest(x: np.ndarray) -> list[np.ndarray]:
        return [np.sqrt(np.maximum((x[:, s:] ** 2).sum(axis=1), 0)) for s in steps]

    rest_a, rest_b = rest(turned_a), rest(turned_b)
    for lo in range(0, len(a), _STRIP_ROWS):
        product = turned_a[lo : lo + _STRIP_ROWS, : steps[0]] @ turned_b[:, : steps[0]].T
        bound = product + rest_a[0][lo : lo + _STRIP_ROWS, None] * rest_b[0]
        i, j = np.nonzero(bound >= threshold - _SLACK)
        product = product[i, j]
        i = i + lo
        for k in range(1, len(steps)):
            part = slice(steps[k - 1], steps[k])
            product = product + np.einsum("ij,ij->i", turned_a[i, part], turned_b[j, part])
            open_ = product + rest_a[k][i] * rest_b[k][j] >= threshold - _SLACK
            i, j, product = i[open_], j[open_], product[open_]
        exact = np.einsum("ij,ij->i", a[i], b[j]) / (norm_a[i] * norm_b[j]) >= threshold
        yield i[exact], j[exact]


def _block_links(table: pa.Table, basis: np.ndarray, threshold: float) -> pa.Table:
    """Links of one pair of blocks: per vector, how many others it links with here and the smallest node it is joined to."""
    node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
    side = table["side"].to_numpy()
    x = _matrix(table["embedding"], len(basis))
    left = np.flatnonzero(side == 0)
    alone = not table["pair"][0].as_py()["cross"]
    right = left if alone else np.flatnonzero(side == 1)
    order = np.argsort(node)
    rank = np.empty(len(node), np.int64)
    rank[order] = np.arange(len(node))
    links, root = np.zeros(len(node), np.int64), np.arange(len(node))
    for i, j in linked_pairs(x[left], x[right], basis, threshold):
        i, j = left[i], right[j]
        if alone:
            i, j = i[i != j], j[i != j]
        np.add.at(links, i, copies[j])
        if not alone:
            np.add.at(links, j, copies[i])
        merge_roots(root, rank[i], rank[j])
    found = np.flatnonzero(links)
    joined = node[order[root[rank[found]]]]
    return pa.table({"node": node[found], "links": links[found], "root": joined})


def cell_dimensions(largest: int, width: int, reach: float, cell_rows: int = CELL_ROWS) -> int:
    """Leading coordinates that form the cells of a label of ``largest`` vectors.

    A coordinate counts as three cells, as most vectors lie in few of them. A cell's number must fit a BIGINT.
    """
    wanted = math.ceil(math.log(max(largest / cell_rows, 1), 3))
    return max(1, min(wanted, width, int(62 // math.log2(_cells_across(reach)))))


def _cells_across(reach: float) -> int:
    return 2 * math.ceil(1 / reach) + 2


def cells_near(leading: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Own cell of each row of leading coordinates; and (row, cell) for every later cell that begins within ``reach`` of a row."""
    across = _cells_across(reach)
    at = np.floor(leading / reach).astype(np.int64)
    own = np.zeros(len(leading), np.int64)
    row, cell, gap = np.arange(len(leading)), own.copy(), np.zeros(len(leading))
    for k in range(leading.shape[1]):
        own = own * across + at[:, k] + across // 2
        inside = leading[row, k] - at[row, k] * reach
        steps = []
        for step, off in ((-1, inside), (0, np.zeros(len(row))), (1, reach - inside)):
            total = gap + off**2
            near = total <= reach**2
            steps.append((row[near], cell[near] * across + at[row[near], k] + step + across // 2, total[near]))
        row, cell, gap = (np.concatenate(x) for x in zip(*steps, strict=True))
    later = cell > own[row]
    return own, row[later], cell[later]


def _block_pairs(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Each vector once for every pair of blocks that it has to be compared in."""
    cell = ["label", "size", "cell"]

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*cell).agg(F.ceil(F.count("*") / block_rows).alias(name))

    visits = vectors.withColumn("cell", F.explode("visits"))
    sizes = blocks(vectors, "blocks").join(blocks(visits.select(*cell), "guests"), cell, "left").fillna(0, ["guests"])
    sizes = broadcast_if_small(sizes)

    def pair(with_guests: bool, i, j, side, cross):
        named = [F.col("cell").alias("cell"), F.lit(with_guests).alias("guests"), i.alias("i"), j.alias("j"), cross.alias("cross")]
        return F.struct(F.struct(*named).alias("pair"), side.cast("int").alias("side"))

    def up_to(n):
        return F.when(n > 0, F.sequence(F.lit(0).cast("bigint"), n.cast("bigint") - 1)).otherwise(F.array().cast("array<bigint>"))

    def own(n: str):
        return F.pmod(F.xxhash64("node"), F.col(n))

    b = own("blocks")
    inside = F.transform(up_to(F.col("blocks")), lambda o: pair(False, F.least(b, o), F.greatest(b, o), b > o, b != o))
    as_host = F.transform(up_to(F.col("guests")), lambda o: pair(True, b, o, F.lit(0), F.lit(True)))
    as_guest = F.transform(up_to(F.col("blocks")), lambda o: pair(True, o, own("guests"), F.lit(1), F.lit(True)))

    def dealt(rows: DataFrame, pairs) -> DataFrame:
        return rows.join(sizes, cell).withColumn("p", F.explode(pairs)).select("label", "size", "p.pair", "p.side", "node", "copies", "embedding")

    return dealt(vectors, F.concat(inside, as_host)).unionByName(dealt(visits, as_guest))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, block_rows: int = BLOCK_ROWS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, embedding, label)."""
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    distinct = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    distinct = written(distinct.withColumn("size", F.size("embedding")), "distinct-vectors")
    width = distinct.agg(F.max("size")).first()[0] or 1
    basis = principal_basis(distinct, width)
    reach = float(np.sqrt(max(2 - 2 * threshold, 0))) + 1e-6

    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    leading = basis[:, : cell_dimensions(largest, width, reach, cell_rows)]

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(column(batch, "embedding"), width)
            own, row, cell = cells_near((x @ leading) / np.linalg.norm(x, axis=1, keepdims=True), reach)
            order = np.argsort(row, kind="stable")
            offsets = np.searchsorted(row[order], np.arange(len(x) + 1)).astype(np.int32)
            yield batch.append_column("cell", pa.array(own)).append_column("visits", pa.ListArray.from_arrays(offsets, cell[order]))

    schema = StructType([*distinct.schema, StructField("cell", LongType()), StructField("visits", ArrayType(LongType()))])
    placed = distinct.mapInArrow(cells, schema)
    pairs = _block_pairs(written(placed, "vector-cells"), block_rows)
    compared = pairs.groupBy("label", "size", "pair").applyInArrow(lambda t: _block_links(t, basis, threshold), "node bigint, links bigint, root bigint")
    compared = written(compared, "vector-links")
    roots = connected_components(compared.select(F.col("node").alias("u"), F.col("root").alias("v")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    found = distinct.join(links, "node", "left").join(roots, "node", "left").select(
        F.col("label").alias("_label"),
        F.col("embedding").alias("_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("root", "node").alias("root"),
    )
    matched = rows.join(found, (rows["label"] == found["_label"]) & (rows["embedding"] == found["_embedding"]), "left")
    component = F.coalesce("root", "vec_id")
    return matched.select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
