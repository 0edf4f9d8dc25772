"""Approximate nearest neighbours by beam search over pruned graphs, one for each shard of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatspell.llm.batches import matrix
from heatspell.llm.neighbour_graph import beam_search, build_graph, lifted
from heatspell.llm.storage import stored
from heatspell.operators.ordering import global_position
from heatspell.sources.tables import read_table

INDEX = "shard bigint, point int, vector array<double>, ids array<bigint>, neighbours array<int>, start boolean"


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of all vectors that can be compared, one row per id.

    Left out are rows without an id and vectors that are null, empty, all
    zero, shorter than the longest or hold null or non-finite components.  Of
    rows that share an id, the smallest vector counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    found = stored(
        vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        .groupBy("id").agg(F.min("vector").alias("vector")),
        "usable-vectors",
    )
    size = found.agg(F.max(F.size("vector"))).first()[0]
    return found.where(F.size("vector") == (size or 0))


def build_index(vectors: DataFrame, copies: int, shard_rows: int = 4096) -> DataFrame:
    """Every distinct vector with its neighbours in the graph of its shard.

    ``vectors`` has ``id`` and ``vector``.  Equal vectors are one point with
    the ``copies`` smallest of their ids, so that large groups of copies
    neither fill a shard nor hide each other.  Points are sharded by length:
    a graph works best among vectors of similar length.
    """
    smallest = Window.partitionBy("vector").orderBy("id")
    distinct = (
        vectors.withColumn("nth", F.row_number().over(smallest)).where(F.col("nth") <= copies)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    placed = global_position(distinct.withColumn("norm", norm), [F.desc("norm"), F.col("ids")[0]])
    sharded = placed.select(F.floor((F.col("position") - 1) / shard_rows).alias("shard"), "vector", "ids")

    def build(key: tuple, shard: pa.Table) -> pa.Table:
        edges, starts = build_graph(lifted(matrix(shard["vector"])).astype(np.float32))
        starting = np.isin(np.arange(len(shard)), starts)
        neighbours = pa.FixedSizeListArray.from_arrays(pa.array(edges.ravel().astype(np.int32)), edges.shape[1])
        return pa.table({
            "shard": shard["shard"], "point": pa.array(np.arange(len(shard), dtype=np.int32)),
            "vector": shard["vector"].cast(pa.list_(pa.float64())), "ids": shard["ids"].cast(pa.list_(pa.int64())),
            "neighbours": neighbours.cast(pa.list_(pa.int32())), "start": pa.array(starting),
        })

    return stored(sharded.groupBy("shard").applyInArrow(build, INDEX), "neighbour-graphs")


def search_index(index: DataFrame, queries: DataFrame, k: int, beam: int = 100, block_rows: int = 4096) -> DataFrame:
    """The best ``k`` ids found for each query, best first: query_id, rank, vec_id and score.

    ``queries`` has ``id`` and ``vector``.  Each query searches every shard,
    in blocks of queries; a query's own id is no answer.
    """
    shards = index.select("shard").distinct()
    blocks = max(1, -(-queries.count() // block_rows))
    asked = (
        queries.select(F.col("id").alias("query_id"), F.col("vector").alias("query"))
        .withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
        # One number per shard.
        .withColumn("asked_shard", F.explode(shards.agg(F.collect_list("shard")).scalar()))
    )
    spread = index.withColumn("index_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))

    def search(key: tuple, asked: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(asked) or not len(shard):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        shard = shard.sort_by("point")
        points, edges = matrix(shard["vector"]), matrix(shard["neighbours"]).astype(np.int64)
        starts = np.flatnonzero(shard["start"].to_numpy())
        ids = shard["ids"].combine_chunks()
        first, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
        query_ids, queries = asked["query_id"].to_numpy(), matrix(asked["query"])
        single, out = points.astype(np.float32), []
        for at in range(0, len(queries), 512):
            part = queries[at : at + 512]
            found, _ = beam_search(single, edges, starts, part.astype(np.float32), max(beam, k + 1, len(starts)))
            row, column = np.nonzero(found >= 0)
            point = found[row, column]
            score = np.einsum("ij,ij->i", points[point], part[row])
            copies = first[point + 1] - first[point]
            within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            row, score = np.repeat(row, copies), np.repeat(score, copies)
            vec_id = flat[np.repeat(first[point], copies) + within]
            other = vec_id != query_ids[at + row]
            row, score, vec_id = row[other], score[other], vec_id[other]
            order = np.lexsort((vec_id, -score, row))
            nth = np.arange(len(order)) - np.searchsorted(row[order], row[order])
            best = order[nth < k]
            out.append((query_ids[at + row[best]], vec_id[best], score[best]))
        columns = [np.concatenate(column) for column in zip(*out)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))

    found = (
        asked.groupBy("asked_shard", "block").cogroup(spread.groupBy("shard", "index_block"))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_neighbours(
    vectors: DataFrame, k: int = 20, every: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with about the largest inner product for each row whose id is divisible by ``every``.

    All usable vectors are indexed and are candidates for all queries but
    their own.  Scores are exact; ties go to the smaller id.  Other columns
    are ignored; no usable vectors give no rows.
    """
    usable = usable_vectors(vectors, id_column, vector_column)
    return search_index(build_index(usable, copies=k + 1), usable.where(F.col("id") % every == 0), k)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the twenty nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"))
