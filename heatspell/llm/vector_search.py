"""Exact top-k search by inner product over norm-sorted vectors.

By the Cauchy-Schwarz inequality no vector scores more than the product of
the two lengths.  So vectors are searched longest first, in stripes of
bounded size, and a query stops at the stripe that can no longer reach its
k-th best score.  Inside a stripe vectors are rotated onto the principal axes
of the collection: the first few coordinates give most of a product, the
lengths of the rest bound what is missing, and only pairs whose bound reaches
the k-th best score are multiplied out.  Where that leaves many pairs, one
matrix product of rounded numbers narrows them down before the rest are
multiplied in exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatspell.llm.batches import matrix
from heatspell.llm.storage import stored
from heatspell.operators.ordering import global_position
from heatspell.sources.tables import read_table

SCALE = 1024
_HEAD = 16
_CHUNK = 1024
#: Above this share of open pairs, one matrix product costs less than a product for each of them.
_MANY = 1 / 16


def _whole(vectors: pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long lists of whole numbers as a matrix, which may share their memory."""
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _best(scores: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best rows: highest score first, then smallest id."""
    order = np.lexsort((ids, -scores, query))
    sorted_query = query[order]
    nth = np.arange(len(order)) - np.searchsorted(sorted_query, sorted_query)
    return order[nth < k]


def search_stripe(
    queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray,
    vectors: np.ndarray, ids: np.ndarray, rotation: np.ndarray, k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of one stripe for each query, of those that score at least ``floor``.

    Components are whole numbers.  Returns query positions, vector ids and
    scores.  Bounds are rounded, scores are exact as long as they fit into
    64 bits, whatever the sums on the way.
    """
    lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    turned, asked = vectors @ rotation, queries @ rotation
    reach = np.linalg.norm(queries.astype(np.float64), axis=1)
    # The product of two heads, each with the length of its rest, bounds the whole product.
    head, asked_head = (np.column_stack([x[:, :_HEAD], np.linalg.norm(x[:, _HEAD:], axis=1)]) for x in (turned, asked))
    floor = floor.copy()
    best = [np.empty(0, np.int64) for _ in range(3)]
    for start in range(0, len(ids), _CHUNK):
        part = slice(start, start + _CHUNK)
        # Bounds are rounded numbers; the slack keeps every pair that could tie.
        slack = 1e-9 * reach * lengths[start] + 1e-6
        alive = np.flatnonzero(reach * lengths[start] + slack >= floor)
        if not len(alive):
            break
        reaching = asked_head[alive] @ head[part].T >= (floor - slack)[alive, None]
        if np.count_nonzero(reaching) > _MANY * reaching.size:
            products = asked[alive] @ turned[part].T
            new = np.flatnonzero(np.isneginf(floor[alive]))
            if len(new) and products.shape[1] > k:
                # One of the k + 1 best may be the query itself.
                floor[alive[new]] = np.partition(products[new], -k - 1, axis=1)[:, -k - 1] - slack[alive[new]]
            reaching = products >= (floor - slack)[alive, None]
        row, column = np.nonzero(reaching)
        row, column = alive[row], column + start
        own = query_ids[row] == ids[column]
        row, column = row[~own], column[~own]
        scores = np.concatenate(
            [np.empty(0, np.int64)]
            + [
                np.einsum("ij,ij->i", queries[row[i : i + _CHUNK]], vectors[column[i : i + _CHUNK]])
                for i in range(0, len(row), _CHUNK)
            ]
        )
        best = [np.concatenate(x) for x in zip(best, (row, ids[column], scores))]
        keep = _best(best[2], best[1], best[0], k)
        best = [x[keep] for x in best]
        full = np.bincount(best[0], minlength=len(queries)) == k
        last = np.full(len(queries), -np.inf)
        last[best[0]] = best[2]  # rows are in falling order, so the last one written is the k-th
        floor = np.where(full, np.maximum(floor, last), floor)
    return best[0], best[1], best[2]


def _rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """Principal axes, strongest first, from the summed outer products of all vectors."""

    def outer(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for part in parts:
            m = matrix(part.column(0))
            total += m.T @ m
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["cell", "value"]
        )

    # One row per pair of components: bounded by the vectors' length.
    cells = (
        vectors.select("vector").mapInArrow(outer, "cell bigint, value double")
        .groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    )
    gram = np.zeros(size * size)
    gram[cells["cell"]] = cells["value"]
    return np.linalg.eigh(gram.reshape(size, size))[1][:, ::-1]


def top_inner_products(
    vectors: DataFrame,
    k: int = 10,
    every: int = 100,
    stripe_rows: int = 8192,
    block_rows: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Components x count as floor(1024 * x).  Queries are the rows whose id is
    divisible by ``every``; their candidates are all rows with another id.
    Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller id.

    Vectors that are null or empty, hold null or non-finite components, or
    have no id take no part, nor do those shorter than the longest.  Of rows
    that share an id, the smallest vector counts.  Other columns are
    ignored; no rows give no rows.  Scores must fit into 64 bits.
    """
    scaled = F.transform(vector_column, lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = stored(
        vectors.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & finite)
        .groupBy(F.col(id_column).cast("bigint").alias("id"))
        .agg(F.min(scaled).alias("vector"))
        .withColumn("norm", F.sqrt(norm)),
        "scaled-vectors",
    )
    size = usable.agg(F.max(F.size("vector"))).first()[0]
    spark = vectors.sparkSession
    columns = "query_id bigint, rank int, vec_id bigint, score bigint"
    if size is None:
        return spark.createDataFrame([], columns)
    usable = usable.where(F.size("vector") == size)
    rotation = _rotation(usable, size)
    ranked = global_position(usable, [F.desc("norm"), F.asc("id")])
    striped = stored(
        ranked.withColumn("stripe", F.floor((F.col("position") - 1) / stripe_rows).cast("int")), "vector-stripes"
    )
    # One number per stripe_rows vectors: the greatest length in each stripe, falling.
    longest = [r[1] for r in striped.groupBy("stripe").agg(F.max("norm")).orderBy("stripe").collect()]
    # New names, since queries and vectors come from one table.
    queries = stored(
        striped.where(F.col("id") % every == 0).select(
            F.col("id").alias("query_id"), F.col("vector").alias("query"), F.col("norm").alias("reach")
        ),
        "vector-queries",
    )
    blocks = max(1, -(-queries.count() // block_rows))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))

    def search(key: tuple, asked: pa.Table, found: pa.Table) -> pa.Table:
        if not len(asked) or not len(found):
            return pa.table({c: pa.array([], pa.int64()) for c in ["query_id", "vec_id", "score"]})
        vectors, vector_ids = _whole(found["vector"]), found["id"].to_numpy()
        best = []
        # A block holds as many queries as a stripe holds vectors; products are held for a part of them only.
        for start in range(0, len(asked), _CHUNK):
            part = asked.slice(start, _CHUNK)
            ids = part["query_id"].to_numpy()
            row, vec_id, score = search_stripe(
                _whole(part["query"]), ids, part["floor"].to_numpy(), vectors, vector_ids, rotation, k
            )
            best.append(pa.table({"query_id": ids[row], "vec_id": vec_id, "score": score}))
        return pa.concat_tables(best)

    def searched(asked: DataFrame, found: DataFrame) -> DataFrame:
        """``asked`` has a row for each query and stripe to search; a stripe goes to the blocks of queries that ask for it."""
        wanted = asked.select(F.col("block").alias("vector_block"), "stripe").distinct()
        spread = found.join(wanted, "stripe").select(
            "vector_block", F.col("stripe").alias("vector_stripe"), "id", "vector"
        )
        return (
            asked.select("block", "stripe", "query_id", "query", "floor").groupBy("block", "stripe")
            .cogroup(spread.groupBy("vector_block", "vector_stripe"))
            .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        )

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = stored(
        searched(
            queries.withColumn("stripe", F.lit(0)).withColumn("floor", F.lit(float("-inf"))),
            striped.where("stripe = 0"),
        ),
        "longest-vectors-search",
    )
    if len(longest) > 1:
        floors = best.groupBy("query_id").agg(
            F.when(F.count("*") >= k, F.min("score")).otherwise(float("-inf")).cast("double").alias("floor")
        )
        known = queries.join(floors, "query_id", "left").fillna(float("-inf"), ["floor"])
        # Stripes are in falling order of length, so those worth searching come first.
        reached = F.size(
            F.filter(F.lit(longest), lambda most: most * F.col("reach") * (1 + 1e-9) >= F.col("floor"))
        )
        asked = known.where(reached > 1).withColumn("stripe", F.explode(F.sequence(F.lit(1), reached - 1)))
        best = best.unionByName(searched(asked, striped.where("stripe > 0")))
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all embeddings."""
    return top_inner_products(read_table(spark, tables_dir, "embeddings"))
