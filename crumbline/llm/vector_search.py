"""Exact top-k search by inner product with M-trees.

An M-tree keeps vectors in pages below a hierarchy of routing centres.  Every
node stores its centre, the radius that covers all vectors below it and the
distance to the centre of its parent; every vector in a page stores its
distance to the page's centre.  For a query ``q`` no vector within ``r`` of a
centre ``c`` scores more than ``q.c + |q| r``, so nodes are visited in order
of that bound until none can beat the k-th best score.  The stored distances
give a looser bound from the parent alone, which saves most products with
centres and vectors that can't matter.

The table is dealt at random to trees of bounded size, each of which is
searched for blocks of queries, and the best scores of all trees are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE_SIZE = 512
FANOUT = 12

PAGES = (
    "tree long, node int, parent int, centre binary, radius double, parent_distance double, "
    "ids binary, vectors binary, distances binary"
)


def _distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - centre).astype(np.float64) ** 2).sum(axis=1))


def build_pages(ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple]:
    """The nodes of one M-tree over integer ``vectors``, parents before children, as rows of ``PAGES`` without ``tree``."""
    node_count = 0
    open_nodes = [(np.arange(len(ids)), -1, None)]
    while open_nodes:
        rows, parent, parent_centre = open_nodes.pop()
        node, node_count = node_count, node_count + 1
        centre = np.rint(vectors[rows].mean(axis=0)).astype(np.int64)
        distances = _distances(vectors[rows], centre)
        to_parent = 0.0 if parent_centre is None else float(_distances(centre[None], parent_centre)[0])
        described = (node, parent, centre.tobytes(), float(distances.max()), to_parent)
        if len(rows) <= PAGE_SIZE:
            yield (*described, ids[rows].tobytes(), vectors[rows].tobytes(), distances.tobytes())
            continue
        yield (*described, None, None, None)
        # Routing objects spread over the range of distances; each vector joins the nearest.
        chosen = rows[np.argsort(distances, kind="stable")[np.linspace(0, len(rows) - 1, FANOUT).astype(int)]]
        nearest = np.argmin([_distances(vectors[rows], vectors[c]) for c in chosen], axis=0)
        parts = [rows[nearest == i] for i in range(FANOUT)]
        if max(map(len, parts)) > 0.9 * len(rows):  # copies of one vector can't be told apart: cut by number
            parts = np.array_split(rows, FANOUT)
        open_nodes += [(part, node, centre) for part in parts if len(part)]


class _Node(NamedTuple):
    centre: np.ndarray
    radius: float
    parent_distance: float
    children: list[int]
    ids: np.ndarray | None
    vectors: np.ndarray | None
    distances: np.ndarray | None


class Tree:
    """One M-tree read back from its pages."""

    def __init__(self, pages: pd.DataFrame) -> None:
        self._nodes: dict[int, _Node] = {}
        for row in pages.sort_values("node").itertuples():
            centre = np.frombuffer(row.centre, np.int64)
            leaf = (None, None, None)
            if row.ids is not None:
                vectors = np.frombuffer(row.vectors, np.int64).reshape(-1, len(centre))
                leaf = (np.frombuffer(row.ids, np.int64), vectors, np.frombuffer(row.distances))
            self._nodes[row.node] = _Node(centre, row.radius, row.parent_distance, [], *leaf)
            if row.parent >= 0:
                self._nodes[row.parent].children.append(row.node)

    def search(self, query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, -id), without rows of ``own_id``; equal scores go to the smaller id."""
        size = float(np.sqrt((query.astype(np.float64) ** 2).sum()))
        slack = 1e-9 * (1.0 + size)  # for the rounding of distances
        best: list[tuple[int, int]] = []
        least = -np.inf
        root = self._nodes[0]
        waiting = [(0.0, 0, int(query @ root.centre))]
        while waiting:
            bound, number, product = heapq.heappop(waiting)
            if number and -bound < least:
                break
            node = self._nodes[number]
            if node.ids is not None:
                near = np.flatnonzero(product + size * node.distances * (1 + 1e-9) + slack >= least)
                scores = node.vectors[near] @ query
                if len(best) == k:
                    near, scores = near[scores >= least], scores[scores >= least]
                found = [(s, -i) for s, i in zip(scores.tolist(), node.ids[near].tolist()) if i != own_id]
                best = heapq.nlargest(k, best + found)
                least = best[-1][0] if len(best) == k else -np.inf
            for child in node.children:
                below = self._nodes[child]
                if product + size * (below.parent_distance + below.radius) * (1 + 1e-9) + slack < least:
                    continue
                to_centre = int(query @ below.centre)
                bound = to_centre + size * below.radius * (1 + 1e-9) + slack
                if bound >= least:
                    heapq.heappush(waiting, (-bound, child, to_centre))
        return best


def whole_vectors(table: DataFrame, scale: int = 256, others: Sequence[str] = ()) -> DataFrame:
    """``vec_id``, the ``others`` and ``vector``: each component times ``scale``, rounded down.

    Null vectors and those that hold null or non-finite components are left out.
    """
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return table.where(F.forall("embedding", usable)).select(F.col("vec_id").cast("long"), *others, parts.alias("vector"))


def build_index(vectors: DataFrame, n_trees: int) -> DataFrame:
    """The pages of ``n_trees`` M-trees that together hold every row of ``vectors`` (``vec_id``, ``vector``).

    ``n_trees`` should grow with the table.  Rows are dealt by a hash of their
    id, so copies of one vector spread over all trees.
    """

    def build(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        rows = build_pages(group["vec_id"].to_numpy(np.int64), np.stack(group["vector"].to_numpy()).astype(np.int64))
        return pd.DataFrame([(key[0], *row) for row in rows], columns=[c.split()[0] for c in PAGES.split(", ")])

    tree = F.pmod(F.xxhash64("vec_id"), F.lit(n_trees)).alias("tree")
    return vectors.select(tree, "vec_id", "vector").groupBy("tree").applyInPandas(build, PAGES)


def search_top_k(vectors: DataFrame, is_query: Column, k: int, tree_rows: int = 8192, block_rows: int = 4096) -> DataFrame:
    """For each row of ``vectors`` that ``is_query`` holds for, its ``k`` best other rows by inner product.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go
    to the smaller ``vec_id``; fewer rows when there are fewer candidates.
    All vectors must have one length.  Queries are searched in blocks of
    about ``block_rows``, trees hold about ``tree_rows`` vectors.
    """
    n_trees = vectors.count() // tree_rows + 1
    queries = vectors.where(is_query)
    n_blocks = queries.count() // block_rows + 1
    pages = build_index(vectors, n_trees).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    asked = queries.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_trees - 1).cast("long"))).alias("tree"),
        F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_blocks)).cast("int").alias("block"), "vec_id", "vector",
    )

    def search(pages: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(pages):
            tree = Tree(pages)
            for query_id, vector in zip(asked["vec_id"].tolist(), asked["vector"]):
                best = tree.search(np.asarray(vector, np.int64), query_id, k)
                rows += [(query_id, -minus_id, score) for score, minus_id in best]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")

    found = pages.groupBy("tree", "block").cogroup(asked.groupBy("tree", "block")).applyInPandas(
        search, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
