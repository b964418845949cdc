"""Approximate nearest neighbours by cosine, from a small-world graph per shard.

Equal vectors form one node, so thousands of copies neither fill a graph with links among
themselves nor gather in one task.  Nodes are dealt into shards of bounded size; each shard
holds a hierarchical navigable small-world graph (Malkov and Yashunin, 2016) as flat
neighbour arrays.  A query walks the graph of every shard and the results are merged.

Walks and insertions run for many vectors at once, one step of all walks per NumPy call.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runoff.llm.tables import EMBEDDINGS, saved
from runoff.sources.tables import read_table

SHARD_NODES = 8192
QUERY_BLOCK = 4096
#: Links of a node on the lowest layer; half as many above it.
LINKS = 32
#: Each layer holds one node in so many of the layer below.
LAYER_RATIO = 16
BUILD_BEAM = 64
SEARCH_BEAM = 128
STEP = 4
BATCH = 256
NEAREST = 5


def walk(unit: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nodes nearest to each query that a best-first walk from ``entry`` finds.

    Returns node numbers and similarities, nearest first; -1 and -inf fill short rows.
    """
    n = len(queries)
    rows = np.arange(n)[:, None]
    seen = np.zeros((n, len(links) + 1), bool)  # the last column stands for "no node"
    seen[:, -1] = True
    node, done = np.full((n, beam), -1), np.ones((n, beam), bool)
    near = np.full((n, beam), -np.inf, np.float32)
    node[:, 0], done[:, 0] = entry, False
    near[:, 0] = (unit[entry] * queries).sum(axis=1)
    seen[rows[:, 0], entry] = True
    active = np.arange(n)
    while len(active):
        # The best nodes not yet expanded, up to STEP per query.
        order = np.argsort(done[active], axis=1, kind="stable")[:, :STEP]
        start = np.where(np.take_along_axis(done[active], order, 1), -1, np.take_along_axis(node[active], order, 1))
        done[active[:, None], order] = True
        new = np.where(start[:, :, None] >= 0, links[start], -1).reshape(len(active), -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[active[:, None], new]] = -1
        seen[active[:, None], new] = True
        close = np.einsum("ijk,ik->ij", unit[new], queries[active])
        close[new < 0] = -np.inf
        all_near = np.concatenate([near[active], close], axis=1)
        best = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        near[active] = np.take_along_axis(all_near, best, 1)
        node[active] = np.take_along_axis(np.concatenate([node[active], new], axis=1), best, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], new < 0], axis=1), best, 1)
        active = active[~done[active].all(axis=1)]
    return node, near


def choose(unit: np.ndarray, own: np.ndarray, candidates: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` links per node: candidates, nearest first, that no chosen one is nearer to than the node is.

    Room that is left goes to the nearest of the others.
    """
    order = np.argsort(-near, axis=1, kind="stable")
    candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
    usable = (candidates >= 0) & (candidates != own[:, None])
    usable[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    chosen = np.zeros_like(usable)
    hidden = np.full(near.shape, -np.inf, np.float32)  # similarity to the nearest chosen candidate
    vectors = unit[candidates]
    for i in range(candidates.shape[1]):
        take = usable[:, i] & (hidden[:, i] < near[:, i]) & (chosen.sum(axis=1) < most)
        chosen[:, i] = take
        if take.any():
            hidden[take] = np.maximum(hidden[take], np.einsum("ijk,ik->ij", vectors[take], vectors[take, i]))
    rank = np.argsort(np.where(chosen, 0, np.where(usable, 1, 2)), axis=1, kind="stable")[:, :most]
    out = np.full((len(own), most), -1)
    out[:, : rank.shape[1]] = np.where(np.take_along_axis(usable, rank, 1), np.take_along_axis(candidates, rank, 1), -1)
    return out


@dataclass
class Graph:
    """Layers of flat neighbour arrays over ``vectors``, the top one first.

    A layer holds the first nodes by number; the lowest one holds all.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    def __post_init__(self) -> None:
        wide = self.vectors.astype(np.float64)
        self.unit = np.vstack([wide / np.linalg.norm(wide / np.abs(wide).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(wide).max(axis=1, keepdims=True), np.zeros((1, wide.shape[1]))]).astype(np.float32)

    def search(self, queries: np.ndarray, beam: int, layers: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Walk down the first ``layers`` layers; ``queries`` have unit length."""
        entry = np.zeros(len(queries), np.int64)
        own = self.layers[:layers]
        for i, links in enumerate(own):
            node, near = walk(self.unit, links, queries, entry, beam if i == len(own) - 1 else 4)
            entry = node[:, 0]
        return node, near

    @staticmethod
    def build(vectors: np.ndarray) -> Graph:
        """Insert all vectors, layer by layer; ``vectors`` are in random order."""
        sizes = [len(vectors)]
        while sizes[0] > BATCH:
            sizes.insert(0, -(-sizes[0] // LAYER_RATIO))
        graph = Graph(vectors, [])
        for size in sizes:
            most = LINKS if size == len(vectors) else LINKS // 2
            links = np.full((size, most), -1)
            first = len(graph.layers[-1]) if graph.layers else 0
            graph.layers.append(links)
            for start in range(0, size, BATCH):
                graph._insert(links, np.arange(start, min(size, start + BATCH)), start, first)
        return graph

    def _insert(self, links: np.ndarray, new: np.ndarray, inserted: int, above: int) -> None:
        unit, most = self.unit, links.shape[1]
        candidates = np.broadcast_to(new, (len(new), len(new)))
        near = unit[new] @ unit[new].T
        if inserted:
            entry = np.zeros(len(new), np.int64)
            if len(self.layers) > 1:
                found, _ = self.search(unit[new], 8, len(self.layers) - 1)
                reached = (found >= 0) & (found < inserted)
                entry = np.where(reached.any(axis=1), found[np.arange(len(new)), reached.argmax(axis=1)], 0)
            found, close = walk(unit, links, unit[new], entry, BUILD_BEAM)
            candidates, near = np.concatenate([found, candidates], axis=1), np.concatenate([close, near], axis=1)
        top = np.argsort(-near, axis=1)[:, : BUILD_BEAM + 1]
        links[new] = choose(unit, new, np.take_along_axis(candidates, top, 1), np.take_along_axis(near, top, 1), most)
        # Link back; a node that gets too many links keeps the nearest ones.
        source, target = np.repeat(new, most), links[new].ravel()
        fresh = (target >= 0) & ~(links[target] == source[:, None]).any(axis=1)
        source, target = source[fresh], target[fresh]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, begin, count = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(nodes), count.max(initial=0)), -1)
        back[np.repeat(np.arange(len(nodes)), count), np.arange(len(target)) - np.repeat(begin, count)] = source
        both = np.concatenate([links[nodes], back], axis=1)
        crowded = (both >= 0).sum(axis=1) > most
        for part in np.array_split(np.flatnonzero(crowded), 1 + crowded.sum() // (4 * BATCH)):
            close = np.einsum("ijk,ik->ij", unit[both[part]], unit[nodes[part]])
            close[both[part] < 0] = -np.inf
            both[part] = np.take_along_axis(both[part], np.argsort(-close, axis=1), 1)
        free = np.argsort(both[~crowded] < 0, axis=1, kind="stable")
        both[~crowded] = np.take_along_axis(both[~crowded], free, 1)
        links[nodes] = both[:, :most]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is not NULL or zero and holds no NULL or non-finite component."""
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("embedding", lambda x: x != 0)
    return vectors.where(F.col("embedding").isNotNull() & good)


def build_index(vectors: DataFrame, members: int, shard_nodes: int = SHARD_NODES) -> DataFrame:
    """A graph per shard over the distinct vectors: ``shard, dims, vectors, layers, links, members, ids``.

    The last columns hold NumPy arrays as bytes: the vectors, the sizes and neighbours of the
    layers, and for each node the number and values of its smallest ``members`` ids.
    """
    smallest = Window.partitionBy("embedding").orderBy("vec_id")
    few = vectors.select("vec_id", "embedding").withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= members)
    nodes = saved(few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vector-nodes")
    shards = max(1, -(-nodes.count() // shard_nodes))

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        order = np.random.default_rng(0).permutation(len(pdf))
        own = np.stack(pdf["embedding"].to_numpy())[order].astype(np.float32)
        ids = [pdf["ids"].iat[i] for i in order]
        graph = Graph.build(own)
        return pd.DataFrame([{
            "shard": pdf["shard"].iat[0],
            "dims": own.shape[1],
            "vectors": own.tobytes(),
            "layers": np.array([x.shape for x in graph.layers], np.int32).tobytes(),
            "links": b"".join(x.astype(np.int32).tobytes() for x in graph.layers),
            "members": np.fromiter(map(len, ids), np.int32).tobytes(),
            "ids": np.concatenate(ids).astype(np.int64).tobytes(),
        }])

    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")).repartition(shards, "shard")
    schema = "shard int, dims int, vectors binary, layers binary, links binary, members binary, ids binary"
    return saved(dealt.groupBy("shard").applyInPandas(build, schema), "vector-graphs")


def load(row: pd.Series) -> tuple[Graph, list[np.ndarray]]:
    """The graph of one index row and the ids of each node."""
    vectors = np.frombuffer(row["vectors"], np.float32).reshape(-1, row["dims"])
    links, layers = np.frombuffer(row["links"], np.int32), []
    for size, most in np.frombuffer(row["layers"], np.int32).reshape(-1, 2):
        layers.append(links[: size * most].reshape(size, most))
        links = links[size * most :]
    ids = np.split(np.frombuffer(row["ids"], np.int64), np.cumsum(np.frombuffer(row["members"], np.int32))[:-1])
    return Graph(vectors, layers), ids


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, shard_nodes: int = SHARD_NODES) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries``, a part of ``vectors``.

    Returns ``query_id, rank, vec_id, score``, the cosine in double precision, nearest first and
    equally near ones by ``vec_id``.  A query is no result of its own; other rows with the
    same vector are.  Rows that :func:`usable` leaves out take no part; a NULL ``vec_id``
    neither.  All vectors must have the same number of components.
    """
    vectors, queries = (usable(x.where("vec_id is not null")).select("vec_id", "embedding") for x in (vectors, queries))
    index = build_index(vectors, k + 1, shard_nodes)
    shards = index.agg(F.max("shard")).first()[0]
    distinct = saved(queries.groupBy("embedding").agg(F.min("vec_id").alias("query")), "query-vectors")
    blocks = max(1, -(-distinct.count() // QUERY_BLOCK))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            graph, ids = load(left.iloc[0])
            own = np.stack(right["embedding"].to_numpy()).astype(np.float32)
            unit = Graph(own, []).unit[:-1]
            wide = graph.vectors.astype(np.float64)
            for i in range(0, len(own), BATCH):
                node, _ = graph.search(unit[i : i + BATCH], SEARCH_BEAM)
                for q, vector, found in zip(right["query"].iloc[i : i + BATCH], own[i : i + BATCH], node[:, : 2 * (k + 1)]):
                    found, exact = found[found >= 0], vector.astype(np.float64)
                    score = wide[found] @ exact / (np.linalg.norm(wide[found], axis=1) * np.linalg.norm(exact))
                    same = (graph.vectors[found] == vector).all(axis=1)
                    rows = [(-s, int(v), bool(o)) for f, s, o in zip(found, score, same) for v in ids[f]]
                    out += [(q, -s, v, o) for s, v, o in sorted(rows)[: k + 1]]
        return pd.DataFrame(out, columns=["query", "score", "vec_id", "own"])

    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("shard", "block")
    walks = (
        distinct.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards or 0))))
        .groupBy("shard", "block")
    )
    found = graphs.cogroup(walks).applyInPandas(search, "query long, score double, vec_id long, own boolean")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    lists = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score", "own"))).alias("found"))
    # One of the rows with the query's own vector and id is the query itself.
    itself = F.array_position(F.transform("found", lambda x: x["own"] & (x["vec_id"] == F.col("query_id"))), True).cast("int")
    others = F.filter("found", lambda x, i: i + 1 != F.col("itself"))
    per_row = queries.withColumnRenamed("vec_id", "query_id").join(distinct, "embedding").join(lists, "query").withColumn("itself", itself)
    ranked = per_row.select("query_id", F.posexplode(F.slice(others, 1, k)).alias("at", "x"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", "x.score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` to every row whose ``vec_id`` is divisible by 50."""
    vectors = read_table(spark, tables_dir, EMBEDDINGS)
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
