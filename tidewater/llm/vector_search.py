"""Exact search for the highest inner products with M-trees.

The vectors are dealt into trees of bounded size. A tree has two levels of
routing nodes over pages of vectors; every node keeps its covering radius, and
every node and vector its distance to the parent. A search visits the most
promising nodes first and leaves out whatever the triangle inequality rules out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import has_row_keys, stored, with_row_keys

TREE_ROWS = 8192
PAGE_ROWS = 96
QUERY_BLOCK = 4096
# Distances are rounded; a bound this close to the score in question doesn't count.
SLACK = 1e-6

TREE = "ids binary, points binary, own binary, leaf_of binary, leaf_pivot binary, leaf_radius binary, leaf_parent binary, " \
       "node_of binary, node_pivot binary, node_radius binary, reach double"


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` to every row of ``b``."""
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def _spread(points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Choose ``count`` evenly placed rows as pivots: the pivots, and each row's nearest and its distance."""
    chosen = points[np.linspace(0, len(points) - 1, count).astype(int)]
    distance = _distances(points, chosen)
    nearest = distance.argmin(1)
    used, nearest = np.unique(nearest, return_inverse=True)
    chosen = chosen[used]
    # Measured again row by row: the fast formula loses digits where points nearly coincide.
    return chosen, nearest, np.sqrt(((points - chosen[nearest]) ** 2).sum(1))


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray | float]:
    """An M-tree of vectors.

    A coordinate is added that gives all of them the length ``reach``: then the
    nearest vector is the one with the greatest inner product.
    """
    squares = (vectors * vectors).sum(1)
    lifted = np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))])
    leaf_pivot, leaf_of, own = _spread(lifted, ceil(len(ids) / PAGE_ROWS))
    order = np.lexsort((ids, leaf_of))
    leaf_radius = np.zeros(len(leaf_pivot))
    np.maximum.at(leaf_radius, leaf_of, own)
    node_pivot, node_of, leaf_parent = _spread(leaf_pivot, ceil(len(leaf_pivot) ** 0.5))
    node_radius = np.zeros(len(node_pivot))
    np.maximum.at(node_radius, node_of, leaf_parent + leaf_radius)
    return {"ids": ids[order], "points": vectors[order], "own": own[order], "leaf_of": leaf_of[order],
            "leaf_pivot": leaf_pivot, "leaf_radius": leaf_radius, "leaf_parent": leaf_parent,
            "node_of": node_of, "node_pivot": node_pivot, "node_radius": node_radius, "reach": float(squares.max())}


class _Best:
    """The highest scores of each query so far, ties in order of id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        better = scores.max(1) >= self.scores[rows, -1]
        rows, scores = rows[better], scores[better]
        both = np.concatenate([self.scores[rows], scores], axis=1)
        names = np.concatenate([self.ids[rows], np.broadcast_to(ids, scores.shape)], axis=1)
        first = np.lexsort((names, -both), axis=1)[:, :self.scores.shape[1]]
        self.scores[rows], self.ids[rows] = np.take_along_axis(both, first, 1), np.take_along_axis(names, first, 1)


def search_tree(tree: dict, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the ``k`` best vectors of a tree for every query but its own.

    All queries advance together, each through its own order of nodes, nearest
    first. Missing places hold minus infinity.
    """
    best, lifted = _Best(len(queries), k), np.column_stack([queries, np.zeros(len(queries))])
    power = (queries * queries).sum(1) + tree["reach"]
    ends = np.searchsorted(tree["leaf_of"], np.arange(len(tree["leaf_pivot"]) + 1))

    def reachable(rows: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Whether a vector no nearer than ``distance`` could still be among the best."""
        bound = (power[rows] - np.maximum(distance, 0) ** 2) / 2
        return bound + SLACK * power[rows] >= best.scores[rows, -1]

    to_node = _distances(lifted, tree["node_pivot"])
    order = np.argsort(to_node - tree["node_radius"], axis=1)
    for turn in range(order.shape[1]):
        nodes = order[:, turn]
        for node in np.unique(nodes):
            rows = np.flatnonzero(nodes == node)
            rows = rows[reachable(rows, to_node[rows, node] - tree["node_radius"][node])]
            leaves = np.flatnonzero(tree["node_of"] == node)
            for leaf in leaves[np.argsort(tree["leaf_parent"][leaves])] if len(rows) else ():
                radius = tree["leaf_radius"][leaf]
                # The stored distance to the parent may spare the distance to the page's pivot.
                near = rows[reachable(rows, np.abs(to_node[rows, node] - tree["leaf_parent"][leaf]) - radius)]
                to_leaf = _distances(lifted[near], tree["leaf_pivot"][leaf:leaf + 1])[:, 0]
                fits = reachable(near, to_leaf - radius)
                near, to_leaf = near[fits], to_leaf[fits]
                if not len(near):
                    continue
                page = slice(ends[leaf], ends[leaf + 1])
                own = tree["own"][page]
                # No query can reach vectors whose distance to the pivot differs too much from its own.
                low, high = to_leaf.min(), to_leaf.max()
                gap = np.maximum(np.maximum(low - own, own - high), 0)
                some = (power[near].max() - gap ** 2) / 2 + SLACK * power[near].max() >= best.scores[near, -1].min()
                if some.any():
                    ids = tree["ids"][page][some]
                    scores = queries[near] @ tree["points"][page][some].T
                    scores[ids == query_ids[near][:, None]] = -np.inf
                    best.offer(near, scores, ids)
    return best.ids, best.scores


def _rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of number lists as a matrix; shorter lists end in zeros."""
    lists = [np.asarray(x.values, float) for x in column]
    out = np.zeros((len(lists), max(map(len, lists), default=0)))
    for row, values in zip(out, lists):
        row[:len(values)] = values
    return out


def _tree_of(group: pa.Table) -> pa.Table:
    tree = build_tree(group["id"].to_numpy().astype(np.int64), _rows(group["vector"].combine_chunks()))
    kinds = {"ids": np.int64, "leaf_of": np.int64, "node_of": np.int64}
    return pa.table({name: pa.array([value if name == "reach" else np.ascontiguousarray(value, kinds.get(name, float)).tobytes()],
                                    pa.float64() if name == "reach" else pa.binary()) for name, value in tree.items()})


def _opened(row: dict) -> dict:
    tree = {name: row[name] if name == "reach" else np.frombuffer(row[name], np.int64 if name in ("ids", "leaf_of", "node_of") else float)
            for name in (c.split()[0] for c in TREE.split(", "))}
    for name, count in (("points", len(tree["ids"])), ("leaf_pivot", len(tree["leaf_radius"])), ("node_pivot", len(tree["node_radius"]))):
        tree[name] = tree[name].reshape(count, -1)
    return tree


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {c: batch.column(c)[at] for c in batch.schema.names}
                tree = _opened({c: v.as_py() for c, v in row.items() if c not in ("query_ids", "queries")})
                asked, queries = np.asarray(row["query_ids"].values), _rows(row["queries"].values)
                width = max(queries.shape[1], tree["points"].shape[1])
                queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))[:, :tree["points"].shape[1]]
                ids, scores = search_tree(tree, asked, queries, k)
                found = np.isfinite(scores)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asked, found.sum(1))), pa.array(ids[found]), pa.array(scores[found].astype(np.int64))],
                    ["query_id", "id", "score"])

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of every query: ``query_id, rank, id, score``.

    ``vectors`` has ``id`` and ``vector`` (whole numbers); rows where
    ``is_query`` holds are searched for among all rows but their own. Ties go to
    the smaller id, a null id being the smallest. Rows that share an id are
    searched for and found each for themselves, ties in the order they are read.
    Shorter vectors are taken to end in zeros. An empty table gives an empty
    result.
    """
    if not has_row_keys(vectors, "id"):
        rows = with_row_keys(vectors.withColumn("asked", F.coalesce(is_query, F.lit(False))), "id", "row_key")
        found = top_inner_products(rows.select(F.col("row_key").alias("id"), "vector", "asked"), F.col("asked"), k)
        names = rows.select(F.col("id").alias("name"), "row_key")
        return found.join(names.withColumnsRenamed({"name": "query_name", "row_key": "query_id"}), "query_id") \
            .join(names.withColumnRenamed("row_key", "id"), "id") \
            .select(F.col("query_name").alias("query_id"), "rank", F.col("name").alias("id"), "score")
    points = stored(vectors, "vectors")
    trees = max(1, ceil(points.count() / TREE_ROWS))
    forest = stored(points.groupBy(F.pmod(F.xxhash64("id"), F.lit(trees)).alias("tree"))
                    .applyInArrow(_tree_of, TREE), "metric-trees")
    asked = points.where(is_query)
    blocks = max(1, ceil(asked.count() / QUERY_BLOCK))
    queries = stored(asked.groupBy(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).alias("block"))
                     .agg(F.collect_list(F.struct("id", "vector")).alias("q"))
                     .select("block", F.col("q.id").alias("query_ids"), F.col("q.vector").alias("queries")), "query-blocks")
    # Every block of queries meets every tree.
    met = forest.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .repartition(trees * blocks).join(queries, "block").drop("block")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return met.mapInArrow(_search(k), "query_id long, id long, score long") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20.

    Components count in 64ths, rounded down. Vectors that are null or hold a null
    or non-finite component take no part.
    """
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet").where(
        F.col("embedding").isNotNull() & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
                                                  & ~F.isnan(x)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return top_inner_products(vectors.select(F.col("vec_id").alias("id"), whole.alias("vector")), F.col("id") % 20 == 0, 20) \
        .withColumnRenamed("id", "vec_id")
