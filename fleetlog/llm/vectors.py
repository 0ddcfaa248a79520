"""Near-duplicate embeddings, found by searching a robust-pruned flat graph.

Vectors are dealt to overlapping shards around cluster centres.  Each shard links its vectors to close
ones, leaving out those that a closer neighbour already leads to (robust pruning), and the adjacency lists
that a vector gets in its shards are united.  Every vector is then searched for in each of its shards: a
greedy walk from the medoid and from the vector itself, which goes on from all vectors within the radius
until it finds no more.
Links are verified by cosine in double precision.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.operators.components import connected_components
from fleetlog.session import materialize
from fleetlog.sources.tables import read_table

LEAST_COSINE = 0.98
#: Vectors that cluster centres are fitted on, vectors per centre, and centres that each vector goes to.
SAMPLE = 20_000
PER_CENTRE = 700
OVERLAP = 2
#: Larger shards are cut into parts that meet in pairs.
MOST_PER_SHARD = 3000

CANDIDATES, DEGREE, SLACK = 48, 24, 1.2
#: Vectors with a higher cosine count as copies.
COPY_COSINE = 1 - 1e-6
GREEDY_STEPS = 20


def usable(vector: str) -> F.Column:
    """Whether a vector has a direction: some component, all of them finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def directions(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision; all of the column have the same length."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))


def fit_centres(vectors: np.ndarray, k: int) -> np.ndarray:
    """Centres of ``k`` clusters by a few rounds of spherical k-means."""
    centres = vectors[np.random.default_rng(3).permutation(len(vectors))[:k]]
    for _ in range(5):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        size = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def deal_to_shards(vectors: DataFrame) -> DataFrame:
    """Adds ``shards``, the names of the overlapping shards of each vector (id, group, vector)."""
    counts = {r[0]: r[1] for r in vectors.groupBy("group").count().orderBy(F.desc("count")).limit(SAMPLE).collect()}
    total = sum(counts.values())
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    sample = (vectors.where(chance < SAMPLE / max(1, total)).select("group", "vector").limit(2 * SAMPLE).toArrow())
    names = np.array(sample.column("group").to_pylist(), object)
    centres = {}
    for group in set(names.tolist()):
        own = directions(sample.column("vector").combine_chunks().take(pa.array(np.flatnonzero(names == group))))
        centres[group] = fit_centres(own, min(len(own), -(-counts.get(group, 1) // PER_CENTRE)))
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = np.array(batch.column(1).to_pylist(), object)
            near: list[list[int]] = [[0]] * len(groups)
            for group in set(groups.tolist()) & shared.value.keys():
                rows = np.flatnonzero(groups == group)
                close = directions(batch.column(2).take(pa.array(rows))) @ shared.value[group].T
                for row, best in zip(rows.tolist(), np.argsort(-close, axis=1)[:, :OVERLAP].tolist(), strict=True):
                    near[row] = best
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.list_(pa.int64()))], ["id", "group", "vector", "near"])

    dealt = materialize(vectors.select("id", "group", "vector").mapInArrow(
        deal, "id long, group string, vector array<double>, near array<long>"), "vectors-by-centre")
    centre = F.explode("near").alias("centre")
    sizes = dealt.select("group", centre).groupBy("group", "centre").agg(
        F.ceil(F.count("*") / (MOST_PER_SHARD / 2)).cast("int").alias("half_parts"))
    parts = F.when(F.col("half_parts") > 2, F.col("half_parts")).otherwise(1)
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    names = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.concat_ws(
        "/", "group", "centre", F.least(k, "own"), F.greatest(k, "own")))
    shards = (dealt.select("id", "group", centre).join(sizes, ["group", "centre"]).withColumn("parts", parts).withColumn("own", own)
              .groupBy("id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(names)))).alias("shards")))
    return materialize(dealt.join(shards, "id").select("id", "vector", "shards"), "vector-shards")


def pruned_neighbours(x: np.ndarray) -> list[np.ndarray]:
    """Neighbours of each vector: close ones, but none that a chosen one is much closer to.

    Copies are all as close, so pruning leaves one link each, which need not connect them; therefore each
    also links to the first of its copies.
    """
    n, k = len(x), min(CANDIDATES, len(x) - 1)
    if not k:
        return [np.zeros(0, np.int64)] * n
    cosine = (x @ x.T).astype(np.float32)
    np.fill_diagonal(cosine, -2)
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    left = 1 - np.take_along_axis(cosine, near, 1)  # distance to those still in question
    distance, chosen, rows = left.copy(), np.zeros((n, k), bool), np.arange(n)
    for _ in range(DEGREE):
        best = left.argmin(axis=1)
        open_ = left[rows, best] < np.inf
        if not open_.any():
            break
        chosen[rows[open_], best[open_]] = True
        from_best = 1 - cosine[near[rows, best][:, None], near]
        left[open_[:, None] & (SLACK * from_best <= distance)] = np.inf
        left[rows, best] = np.inf
    a, b = np.nonzero(chosen)
    b = near[a, b]
    copies = cosine > COPY_COSINE
    copied = np.flatnonzero(copies.any(axis=1))
    a, b = np.concatenate((a, copied)), np.concatenate((b, copies[copied].argmax(axis=1)))
    a, b = np.unique(np.stack([np.concatenate((a, b)), np.concatenate((b, a))]), axis=1)  # both ways
    return np.split(b, np.searchsorted(a, np.arange(1, n)))


def range_search(x: np.ndarray, neighbours: list[np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, found) of all vectors with a cosine of ``least``, as far as the graph leads to them."""
    n = len(x)
    degree = np.array([len(v) for v in neighbours])
    begin, flat = np.cumsum(degree) - degree, np.concatenate(neighbours).astype(np.int64)
    medoid = int((x @ x.sum(axis=0)).argmax())
    seen = np.full((n, n), -2, np.float32)
    waiting = np.zeros((n, n), bool)

    def visit(query: np.ndarray, node: np.ndarray) -> None:
        new = seen[query, node] == -2
        query, node = np.divmod(np.unique(query[new] * n + node[new]), n)
        for part in np.array_split(np.arange(len(query)), len(query) // 100_000 + 1):
            seen[query[part], node[part]] = np.einsum("ij,ij->i", x[query[part]], x[node[part]])
        waiting[query, node] = True

    def go_on(query: np.ndarray, node: np.ndarray) -> None:
        waiting[query, node] = False
        size = degree[node]
        at = np.repeat(begin[node] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        visit(np.repeat(query, size), flat[at])

    every = np.arange(n)
    visit(every, np.full(n, medoid))
    visit(every, every)  # no other node is sure to lead to a group that the medoid is not in
    for _ in range(GREEDY_STEPS):
        best = np.where(waiting, seen, -3).argmax(axis=1)
        alive = waiting[every, best]
        if not alive.any():
            break
        go_on(every[alive], best[alive])
    while True:  # from everything within the radius, until nothing new turns up
        query, node = np.nonzero(waiting & (seen >= least - 1e-4))
        if not len(query):
            break
        go_on(query, node)
    query, node = np.nonzero(seen >= least - 1e-4)
    cosine = np.concatenate([np.einsum("ij,ij->i", x[query[p]], x[node[p]])
                             for p in np.array_split(np.arange(len(query)), len(query) // 100_000 + 1)])
    keep = (cosine >= least) & (query != node)
    return query[keep], node[keep]


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least: float = LEAST_COSINE) -> DataFrame:
    """Links between vectors of one label: ``id_col``, ``n_links`` and ``component_id``, one row per vector.

    Vectors without a label, and those that are null, empty, zero or hold null or non-finite components,
    link with nothing; nor do vectors of different lengths.  Ids should be unique: rows that repeat an id
    count as one vector.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    good = rows.where(F.col("label").isNotNull() & usable("vector")).dropDuplicates(["id"])
    group = F.concat_ws(":", "label", F.size("vector")).alias("group")
    dealt = deal_to_shards(good.select("id", group, "vector"))
    shard = F.explode("shards").alias("shard")

    def build(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        lists = pruned_neighbours(directions(table.column("vector").combine_chunks()))
        return pa.table({"id": ids, "neighbours": pa.array([ids[v] for v in lists], pa.list_(pa.int64()))})

    graph = (dealt.select("id", "vector", shard).groupBy("shard").applyInArrow(build, "id long, neighbours array<long>")
             .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")))

    def search(table: pa.Table) -> pa.Table:
        """Links whose first common shard is this one, as counts and as links to the smallest id reached."""
        ids, own = table.column("id").to_numpy(), table.column("shard")[0].as_py()
        order = np.argsort(ids)
        table, ids = table.take(pa.array(order)), ids[order]
        shards = table.column("shards").to_pylist()
        lists = []
        for v in table.column("neighbours").to_pylist():
            v = np.array(v, np.int64)
            at = np.minimum(np.searchsorted(ids, v), len(ids) - 1)
            lists.append(at[ids[at] == v])
        a, b = range_search(directions(table.column("vector").combine_chunks()), lists, least)
        if len(a):  # found from either end
            a, b = np.unique(np.stack([np.concatenate((a, b)), np.concatenate((b, a))]), axis=1)
        sets = sorted({tuple(s) for s in shards})
        kind = np.array([sets.index(tuple(s)) for s in shards])
        first = np.array([[min(set(s) & set(t)) == own for t in sets] for s in sets])
        mine = first[kind[a], kind[b]]
        n = np.bincount(a[mine], minlength=len(ids))
        lowest = np.arange(len(ids))
        while len(a):
            new = lowest.copy()
            np.minimum.at(new, a, lowest[b])
            new = new[new]
            if (new == lowest).all():
                break
            lowest = new
        return pa.table({"id": ids, "n": pa.array(n, pa.int64()), "lowest": ids[lowest]})

    found = materialize(dealt.join(graph, "id").select("id", "vector", "shards", "neighbours", shard).groupBy("shard")
                        .applyInArrow(search, "id long, n long, lowest long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("lowest").alias("b")))
    return (rows.select("id").join(links, "id", "left").join(components, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id")))


def audit_recall(vectors: DataFrame, links: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", least: float = LEAST_COSINE, every: int = 50) -> float:
    """Share of true links that ``near_vectors`` counted, for the vectors whose id ``every`` divides.

    Those vectors are compared with all others by brute force, so the audit costs one pass over the table.
    """
    rows = vectors.where(F.col(label_col).isNotNull() & usable(vector_col)).select(
        F.col(id_col).cast("long").alias("id"), F.concat_ws(":", label_col, F.size(vector_col)).alias("group"),
        F.col(vector_col).cast("array<double>").alias("vector"))
    queries = rows.where(F.col("id") % every == 0).limit(SAMPLE).toArrow()
    groups = np.array(queries.column("group").to_pylist(), object)
    held = {g: (queries.column("id").to_numpy()[groups == g],
                directions(queries.column("vector").combine_chunks().take(pa.array(np.flatnonzero(groups == g)))))
            for g in set(groups.tolist())}
    shared = vectors.sparkSession.sparkContext.broadcast(held)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = np.array(batch.column(1).to_pylist(), object)
            for group in set(groups.tolist()) & shared.value.keys():
                at = np.flatnonzero(groups == group)
                ids, x = shared.value[group]
                near = x @ directions(batch.column(2).take(pa.array(at))).T >= least
                near &= ids[:, None] != batch.column(0).to_numpy()[at]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near.sum(axis=1))], ["id", "true"])

    true = rows.mapInArrow(count, "id long, true long").groupBy("id").agg(F.sum("true").alias("true"))
    sums = true.join(links.select(F.col(id_col).alias("id"), "n_links"), "id").agg(F.sum("n_links"), F.sum("true")).first()
    return sums[0] / sums[1] if sums[1] else 1.0


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among the embeddings, and which vector of each component to keep."""
    found = near_vectors(read_table(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
