"""Exact top-k search by inner product: a join over Voronoi cells.

Every vector belongs to the cell of its nearest pivot.  A small summary of each
cell - how far its members lie from the pivot, and the distances of the few
nearest - bounds from below what a query's k-th best score must be, and from
above what any member of a cell can score.  A query is sent only to cells that
can still hold one of its k best; there it is compared with all members by
matrix products.  Cells are cut into blocks of limited size, and queries travel
in packets, so a vector that occurs very often only makes more blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargewatch.llm.staging import Workspace

PIVOTS = 48
BLOCK_ROWS = 4096
PACKET_ROWS = 512
EXACT = float(1 << 53)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _packed(value: pa.Scalar, width: int) -> np.ndarray:
    return np.frombuffer(value.as_py(), dtype=np.float64).reshape(-1, width)


def _scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, in integers where doubles could round."""
    largest = np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * queries.shape[1]
    if largest < EXACT:
        return (queries @ data.T).astype(np.int64)
    return queries.astype(np.int64) @ data.astype(np.int64).T


def _search(k: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids = np.frombuffer(batch.column("query_ids")[row].as_py(), np.int64)
                ids = np.frombuffer(batch.column("ids")[row].as_py(), np.int64)
                queries, data = (_packed(batch.column(name)[row], width) for name in ("queries", "vectors"))
                scores = _scores(queries, data)
                out = []
                for i, query in enumerate(query_ids):
                    others = ids != query
                    found, theirs = ids[others], scores[i][others]
                    if len(theirs) > k:  # everything that ties with the k-th stays in the running
                        least = np.partition(theirs, len(theirs) - k)[len(theirs) - k]
                        found, theirs = found[theirs >= least], theirs[theirs >= least]
                    best = np.lexsort((found, -theirs))[:k]
                    out.append((np.full(len(best), query), found[best], theirs[best]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names=["query_id", "vec_id", "score"]
                )

    return run


def all_finite(vector: Column) -> Column:
    """Whether a vector is not null and has neither null nor non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite


def top_k(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """Each query's ``k`` best other vectors: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers as
    doubles; ``is_query`` is a condition on ``vec_id``.  Ties go to the smaller
    id.  Rows with a null id, a null vector, a null or non-finite component, or
    another length than most take no part; of rows with one id the smallest
    vector counts.  With fewer than ``k`` other vectors all are returned.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "nearest")
    usable = vectors.where(F.col("vec_id").isNotNull() & all_finite(F.col("vector")))
    usable = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("vector").alias("vector"))
    usable = work.save(usable, "vectors")
    schema = "query_id long, rank int, vec_id long, score long"
    width = usable.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    if not width:
        return spark.createDataFrame([], schema)
    usable = usable.where(F.size("vector") == width)
    # A fixed number of pivots, drawn evenly.
    drawn = usable.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).select("vector").collect()
    pivots = np.unique(np.array([row.vector for row in drawn]), axis=0)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _matrix(batch.column("vector"), width)
            cell = ((pivots**2).sum(1) - 2 * x @ pivots.T).argmin(axis=1)
            distance = np.sqrt(((x - pivots[cell]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "vector", "cell", "distance"],
            )

    placed = usable.mapInArrow(assign, "vec_id long, vector array<double>, cell int, distance double")
    placed = work.save(placed, "cells")
    nearest = Window.partitionBy("cell").orderBy("distance")
    cells = placed.groupBy("cell").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("n")).collect()
    # One more than k: the query itself may be among them.
    near = placed.select("cell", "distance").withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= k + 1)
    near = near.select("cell", "distance").toPandas()
    near_cell, near_distance = near["cell"].to_numpy(), near["distance"].to_numpy()
    number = np.array([row.cell for row in cells])
    radius = np.array([row.radius for row in cells])
    blocks = {row.cell: -(-row.n // BLOCK_ROWS) for row in cells}
    parts = F.element_at(F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair]), F.col("cell"))

    def pack(table: pa.Table) -> pa.Table:
        x = _matrix(table.column("vector").combine_chunks(), width)
        return pa.table(
            {
                "cell": table.column("cell").slice(0, 1),
                "part": table.column("part").slice(0, 1),
                "ids": pa.array([table.column("vec_id").to_numpy().tobytes()], pa.binary()),
                "vectors": pa.array([x.tobytes()], pa.binary()),
            }
        )

    def pack_queries(table: pa.Table) -> pa.Table:
        """A packet of queries for every cell that can hold one of their k best."""
        ids = table.column("vec_id").to_numpy()
        x = _matrix(table.column("vector").combine_chunks(), width)
        to_pivot, norm = x @ pivots.T, np.sqrt((x**2).sum(1))[:, None]
        slack = 1 + 1e-9 * norm * np.abs(pivots).max(initial=1) * width
        at_least = np.sort(to_pivot[:, near_cell] - norm * near_distance, axis=1)
        bound = at_least[:, -(k + 1)] if at_least.shape[1] > k else np.full(len(x), -np.inf)
        wanted = to_pivot[:, number] + norm * radius + slack >= bound[:, None]
        chosen = [(cell, rows) for cell, rows in zip(number, wanted.T, strict=True) if rows.any()]
        return pa.table(
            {
                "cell": pa.array([cell for cell, _ in chosen], pa.int32()),
                "query_ids": pa.array([ids[rows].tobytes() for _, rows in chosen], pa.binary()),
                "queries": pa.array([x[rows].tobytes() for _, rows in chosen], pa.binary()),
            }
        )

    spread = F.xxhash64("vec_id", F.lit(1))
    data = placed.withColumn("part", F.pmod(spread, parts).cast("int")).groupBy("cell", "part")
    data = data.applyInArrow(pack, "cell int, part int, ids binary, vectors binary")
    queries = placed.where(is_query)
    packets = max(1, -(-queries.count() // PACKET_ROWS))
    packed = queries.groupBy(F.pmod(spread, F.lit(packets)).alias("packet")).applyInArrow(
        pack_queries, "cell int, query_ids binary, queries binary"
    )
    candidates = data.join(packed, "cell").mapInArrow(_search(k, width), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
