"""Nearest neighbours of dense vectors by cosine, through an index of cells.

Vectors are grouped around centres that are learned from a bounded sample. A vector
is compared with those of the cells nearest to it. How many cells that takes is
measured: a few queries are compared with all vectors, and the number of cells
follows from where their true neighbours lie. Vectors without any structure would
need most of the cells; all of them are then compared, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citelink.session import stored

#: Vectors that centres are learned from, at most; and centres, at most.
SAMPLE = 20_000
MOST_CELLS = 4096

#: Vectors that measure how many cells to search.
QUERIES = 200

#: Vectors on each side of one comparison.
BLOCK = 4096

FOUND = "vec_id long, neighbour_id long, cosine double"


def usable(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, vector) in double precision, without vectors that have no direction: null, empty, zero or not finite."""
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where((F.size("vector") > 0) & ~odd & F.exists("vector", lambda x: x != 0))


def _directions(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _centres(sample: np.ndarray, cells: int, rounds: int = 6) -> np.ndarray:
    """Centres of the sample's directions."""
    rng = np.random.default_rng(1)
    centres = sample[rng.choice(len(sample), cells, replace=False)]
    for _ in range(rounds):
        home = (sample @ centres.T).argmax(axis=1)
        order = np.argsort(home, kind="stable")
        filled, starts = np.unique(home[order], return_index=True)
        sums = np.add.reduceat(sample[order], starts)
        centres[filled] = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-300)
    return centres


def _closest(cosines: np.ndarray, most: int) -> np.ndarray:
    """Columns of the largest values of each row, in any order."""
    return np.argpartition(-cosines, most - 1, axis=1)[:, :most] if most < cosines.shape[1] else np.tile(np.arange(cosines.shape[1]), (len(cosines), 1))


def _compare(ids: np.ndarray, rows: np.ndarray, other_ids: np.ndarray, others: np.ndarray, most: int) -> pa.Table:
    """Each row's ``most`` closest others, itself left out."""
    out = []
    for at in range(0, len(ids), 512):
        cosines = rows[at:at + 512] @ others.T
        cosines[ids[at:at + 512, None] == other_ids[None]] = -9
        best = _closest(cosines, most)
        out.append((np.repeat(ids[at:at + 512], best.shape[1]), other_ids[best].ravel(), np.take_along_axis(cosines, best, 1).ravel()))
    one, other, cosine = (np.concatenate(x) for x in zip(*out))
    near = cosine > -9
    return pa.table({"vec_id": one[near], "neighbour_id": other[near], "cosine": np.clip(cosine[near], -1, 1)})


def _first(rows: DataFrame, most: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("vec_id").orderBy(F.desc("cosine"), "neighbour_id"))
    return rows.withColumn("rank", place).where(F.col("rank") <= most)


def _well_filled(vectors: DataFrame, centres: np.ndarray, most: int) -> np.ndarray:
    """The centres that are nearest to more than ``most`` vectors each, so that every vector finds enough others in its own cell."""
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(centres), np.int64)
        for part in parts:
            if part.num_rows:
                held += np.bincount((_directions(part.column("vector")) @ centres.T).argmax(axis=1), minlength=len(centres))
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(centres)), "held": held})

    filled = vectors.mapInArrow(count, "cell long, held long").groupBy("cell").agg(F.sum("held").alias("held")).where(F.col("held") > most)
    return centres[sorted(r.cell for r in filled.collect())]


def _cells_to_search(vectors: DataFrame, queries: pa.Table, centres: np.ndarray, most: int, recall: float) -> int:
    """How many of the nearest cells hold at least the share ``recall`` of the queries' true neighbours."""
    ids, asked = queries["vec_id"].to_numpy(), _directions(queries["vector"].combine_chunks())

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if part.num_rows:
                rows = _directions(part.column("vector"))
                found = _compare(ids, asked, part.column("vec_id").to_numpy(), rows, most)
                home = dict(zip(part.column("vec_id").to_pylist(), (rows @ centres.T).argmax(axis=1).tolist()))
                yield from found.append_column("cell", pa.array([home[x] for x in found["neighbour_id"].to_pylist()], pa.int64())).to_batches()

    found = _first(vectors.mapInArrow(compare, FOUND + ", cell long"), most).toArrow()
    if not found.num_rows:
        return 1
    distance = np.argsort(np.argsort(-(asked @ centres.T), axis=1), axis=1)
    at = {x: i for i, x in enumerate(ids.tolist())}
    needed = distance[[at[x] for x in found["vec_id"].to_pylist()], found["cell"].to_numpy()]
    return int(np.quantile(needed, recall, method="higher")) + 1


def _search(vectors: DataFrame, most: int, recall: float) -> DataFrame:
    """(vec_id, neighbour_id, cosine, rank) for different vectors of one length."""
    count = vectors.count()
    sample = vectors.sample(min(1.0, SAMPLE / count), seed=1).limit(2 * SAMPLE).toArrow()
    cells = min(int(count ** 0.5), MOST_CELLS, sample.num_rows // 4)
    centres = probes = None
    if cells > 8:
        centres = _well_filled(vectors, _centres(_directions(sample["vector"].combine_chunks()), cells), most)
    if centres is not None and len(centres):
        probes = _cells_to_search(vectors, sample.slice(0, QUERIES), centres, most, recall)
    if probes is None or 3 * probes > len(centres):
        centres, probes = np.zeros((1, len(sample["vector"][0]))), 1

    def place(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if part.num_rows:
                near = _directions(part.column("vector")) @ centres.T
                nearest = _closest(near, probes)
                nearest = np.take_along_axis(nearest, np.argsort(-np.take_along_axis(near, nearest, 1), axis=1), 1)
                cells = pa.ListArray.from_arrays(pa.array(np.arange(0, nearest.size + 1, probes), pa.int32()), pa.array(nearest.ravel()))
                yield part.append_column("cells", cells)

    placed = stored(vectors.mapInArrow(place, "vec_id long, vector array<double>, cells array<long>"), "vectors-in-cells")
    # one row for each cell: how many blocks its vectors and those that search it fill
    blocks = lambda column: F.ceil(F.sum(column) / BLOCK).cast("int")
    sizes = (placed.select(F.posexplode("cells").alias("place", "cell")).groupBy("cell")
             .agg(F.greatest(F.lit(1), blocks(F.when(F.col("place") == 0, 1).otherwise(0))).alias("blocks"), blocks(F.lit(1)).alias("askers")))
    part = lambda seed, parts: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    data = (placed.withColumn("cell", F.col("cells")[0]).join(F.broadcast(sizes), "cell")
            .select("cell", part(1, "blocks").alias("block"), every("askers").alias("asker"), "vec_id", "vector"))
    asking = (placed.withColumn("cell", F.explode("cells")).join(F.broadcast(sizes), "cell")
              .select("cell", part(2, "askers").alias("asker"), every("blocks").alias("block"), "vec_id", "vector"))
    keys = ["cell", "block", "asker"]

    def search(asked: pa.Table, known: pa.Table) -> pa.Table:
        if not asked.num_rows or not known.num_rows:
            return pa.table({"vec_id": pa.array([], pa.int64()), "neighbour_id": pa.array([], pa.int64()), "cosine": pa.array([], pa.float64())})
        return _compare(asked["vec_id"].to_numpy(), _directions(asked["vector"].combine_chunks()),
                        known["known_vec_id"].to_numpy(), _directions(known["known_vector"].combine_chunks()), most)

    data = data.select(*(F.col(x).alias(f"known_{x}") for x in data.columns))
    found = asking.groupBy(*keys).cogroup(data.groupBy(*(f"known_{x}" for x in keys))).applyInArrow(search, FOUND)
    return _first(found, most)


def nearest_neighbours(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", most: int = 10, recall: float = 0.95) -> DataFrame:
    """Each vector's ``most`` nearest others: vec_id, neighbour_id, cosine and rank; ties go to the smaller id.

    Every cosine is exact. ``recall`` is the share of true neighbours aimed at; it is
    reached on a sample of the vectors. Ids are unique. Vectors that are null, empty,
    zero or not finite are left out, and only vectors of equal length are compared, so
    the lengths should be few. Equal vectors are compared once, however many there are.
    """
    rows = stored(usable(vectors, key, vector), "vectors")
    lengths = sorted(r[0] for r in rows.select(F.size("vector")).distinct().collect())
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    # of equal vectors, only the first few can be anyone's neighbours
    groups = stored(rows.withColumn("place", first).where(F.col("place") <= most + 1).groupBy("vector")
                    .agg(F.array_sort(F.collect_list("vec_id")).alias("members")).withColumn("vec_id", F.col("members")[0]), "different-vectors")
    found = [_search(groups.where(F.size("vector") == n).select("vec_id", "vector"), most, recall) for n in lengths]
    if not found:
        return rows.select("vec_id", F.col("vec_id").alias("neighbour_id"), F.lit(0.0).alias("cosine"), F.lit(0).alias("rank"))
    members = groups.select(F.col("vec_id").alias("neighbour_id"), "members")
    near = (reduce(DataFrame.unionByName, found).drop("rank").unionByName(groups.select("vec_id", F.col("vec_id").alias("neighbour_id"), F.lit(1.0).alias("cosine")))
            .join(members, "neighbour_id").select("vec_id", F.explode("members").alias("neighbour_id"), "cosine"))
    order = F.struct("rank", "neighbour_id", "cosine")
    lists = _first(near, most + 1).groupBy("vec_id").agg(F.array_sort(F.collect_list(order)).alias("near")).withColumnRenamed("vec_id", "like")
    all_rows = rows.join(groups.select("vector", F.col("vec_id").alias("like")), "vector").select("vec_id", "like")
    others = F.slice(F.filter("near", lambda x: x["neighbour_id"] != F.col("vec_id")), 1, most)
    return (all_rows.join(lists, "like").select("vec_id", F.posexplode(others).alias("rank", "x"))
            .select("vec_id", "x.neighbour_id", "x.cosine", (F.col("rank") + 1).alias("rank")))
