"""Approximate nearest neighbours with balanced posting lists.

Vectors are dealt to lists around centroids that are fitted on a bounded sample.  A vector near the
border of several lists is in each of them.  A query finds its closest centroids in a graph of
neighbouring centroids that every task keeps in memory, and reads the lists whose distance is within a
ratio of the closest one's.  The ratio is the smallest that reaches the wanted recall on the sample.

A list that grows long gets centroids and lists of its own, fitted on a bounded sample of its vectors.  So
the number of lists grows with the table, and their length does not.

The measure is the inner product.  One more dimension makes all vectors equally long, and then the
largest inner product and the shortest distance are the same.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import stage_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE_ROWS = 20_000
MAX_LISTS = 2048
LIST_ROWS = 250
# A list with more vectors than this is divided again.
LONG_LIST = 8 * LIST_ROWS
# A vector is also in other lists whose centroid is at most this many times as far as its own.
BORDER_RATIO = 1.06
MAX_COPIES = 4
TARGET_RECALL = 0.97
_TEST_QUERIES = 500
_GRAPH_DEGREE = 24
# Lists a query asks the graph for at first.
_FIRST_LISTS = 16
# Vectors of a list, and queries for it, that one task compares at once.
_GROUP_ROWS = 20_000
# Vectors that walk the centroid graph together.
_AT_ONCE = 2000
# Queries of a long list that one task sends on at once; each goes to many lists, with its vector.
_SENT_ROWS = 2000
# Rows that a task hands over at once.
_BATCH_ROWS = 10_000


@dataclass
class ListIndex:
    """Centroids, their neighbour graph, the length all vectors are brought to, the pruning ratio and the sample."""

    centroids: np.ndarray
    graph: np.ndarray
    length: float
    ratio: float
    sample: np.ndarray


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite numbers and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _lengthened(vectors: np.ndarray, length: float) -> np.ndarray:
    rest = np.maximum(length ** 2 - (vectors ** 2).sum(axis=1), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a ** 2).sum(axis=1)[:, None] - 2 * a @ b.T + (b ** 2).sum(axis=1), 0)


def _closest_of_all(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The closest centroid of every point, for some points at a time."""
    return np.concatenate([_squared(points[i:i + _AT_ONCE], centroids).argmin(axis=1) for i in range(0, len(points), _AT_ONCE)])


def _balanced_centroids(points: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """``n`` centroids of about equally many points: halve along the longest spread, then adjust."""
    groups = [points]
    while len(groups) < n:
        groups.sort(key=len)
        group = groups.pop()
        if len(group) < 2:
            groups.append(group)
            break
        ends = group[rng.integers(len(group), size=2)]
        place = np.argsort(group @ (ends[0] - ends[1]), kind="stable")
        groups += [group[place[:len(group) // 2]], group[place[len(group) // 2:]]]
    centroids = np.stack([g.mean(axis=0) for g in groups])
    for _ in range(6):
        own = _closest_of_all(points, centroids)
        sizes = np.bincount(own, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def _closest(queries: np.ndarray, index: ListIndex, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` closest centroids of each query and their distances, by walking the graph from a few entries.

    Every query keeps its best ``n`` so far; a round adds the neighbours of the best one not yet visited.
    """
    centroids, graph = index.centroids, index.graph
    n = min(n, len(centroids))
    entries = np.linspace(0, len(centroids) - 1, min(len(centroids), max(n, 64))).astype(int)
    distance = np.full((len(queries), len(centroids)), np.inf)
    distance[:, entries] = _squared(queries, centroids[entries])
    visited = np.zeros(distance.shape, bool)
    active = np.arange(len(queries))
    while len(active):
        best = np.argpartition(distance[active], n - 1, axis=1)[:, :n]
        at = np.where(visited[active[:, None], best], np.inf, distance[active[:, None], best])
        pick = at.argmin(axis=1)
        open_ = np.isfinite(at[np.arange(len(active)), pick])
        active, node = active[open_], best[np.arange(len(active)), pick][open_]
        visited[active, node] = True
        near = graph[node]
        steps = centroids[near] - queries[active, None, :]
        distance[active[:, None], near] = np.einsum("ijk,ijk->ij", steps, steps)
    order = np.argsort(distance, axis=1, kind="stable")[:, :n]
    return order, np.sqrt(np.take_along_axis(distance, order, axis=1))


def _own_lists(points: np.ndarray, index: ListIndex) -> tuple[np.ndarray, np.ndarray]:
    """(row, list) for every list a vector belongs to."""
    found = [_closest(points[i:i + _AT_ONCE], index, MAX_COPIES) for i in range(0, len(points), _AT_ONCE)]
    lists, distances = (np.concatenate(x) for x in zip(*found))
    near = distances <= distances[:, :1] * BORDER_RATIO
    return np.nonzero(near)[0], lists[near]


def fit_lists(sample: np.ndarray, n_rows: int, length: float, k: int, recall: float = TARGET_RECALL) -> ListIndex:
    """Fit centroids for ``n_rows`` vectors on ``sample`` and choose the pruning ratio.

    For a test query the ratio must reach the lists of its true neighbours; the chosen one reaches
    ``recall`` of all neighbours in the sample.
    """
    rng = np.random.default_rng(7)
    points = _lengthened(sample.astype(np.float64), length)
    n_lists = int(np.clip(n_rows // LIST_ROWS, 1, min(MAX_LISTS, max(1, len(points) // 8))))
    centroids = _balanced_centroids(points, n_lists, rng)
    graph = np.argsort(_squared(centroids, centroids), axis=1, kind="stable")[:, 1:_GRAPH_DEGREE + 1]
    index = ListIndex(centroids, graph, length, 1.0, sample.astype(np.float32))
    if n_lists == 1:
        return index
    tests = rng.choice(len(points), min(_TEST_QUERIES, len(points)), replace=False)
    queries = np.column_stack([sample[tests].astype(np.float64), np.zeros(len(tests))])
    # A sample thinner than the table has its neighbours further away, so fewer of them are as close.
    near = max(1, round(k * len(points) / max(n_rows, 1)))
    closeness = sample[tests].astype(np.float64) @ sample.T.astype(np.float64)
    closeness[np.arange(len(tests)), tests] = -np.inf
    wanted = np.argpartition(-closeness, near - 1, axis=1)[:, :near]
    rows, lists = _own_lists(points, index)
    to_list = np.sqrt(_squared(queries, centroids))
    needed = np.full((len(tests), len(points)), np.inf)
    for row, one in zip(rows, lists):
        needed[:, row] = np.minimum(needed[:, row], to_list[:, one])
    ratios = np.take_along_axis(needed, wanted, axis=1) / to_list.min(axis=1)[:, None]
    index.ratio = float(np.quantile(ratios, recall)) + 1e-9
    return index


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _assign(batches: Iterator[pa.RecordBatch], index: ListIndex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, _AT_ONCE) for i in range(0, batch.num_rows, _AT_ONCE)):
            rows, lists = _own_lists(_lengthened(_matrix(part.column("vector")), index.length), index)
            own = part.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(lists, pa.int32()), own.column("id"), own.column("vector")],
                                             ["list", "id", "vector"])


def _least_scores(queries: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    """A score that the ``k`` best rows of each query are sure to reach, because ``k`` rows of the sample do."""
    if len(sample) < k:
        return np.full(len(queries), -np.inf)
    columns, found = sample.T.astype(np.float64), []
    for part in np.array_split(queries, len(queries) // 200 + 1):
        scores = part @ columns
        scores.partition(len(sample) - k, axis=1)
        found.append(scores[:, len(sample) - k].copy())
    return np.concatenate(found)


def _lists_to_read(queries: np.ndarray, index: ListIndex, sizes: np.ndarray, enough: int) -> Iterator[tuple]:
    """(query, list, whether it must be read in full) for every list that a query needs.

    The graph is asked for a few lists first, and for twice as many while the farthest is still within the pruning
    ratio or too few candidates are found.
    """
    points, left, n = np.column_stack([queries, np.zeros(len(queries))]), np.arange(len(queries)), _FIRST_LISTS
    while len(left):
        lists, distances = _closest(points[left], index, n)
        before = np.cumsum(sizes[lists], axis=1) - sizes[lists]
        # The closest lists that together hold enough candidates are always read, and read in full.
        first, near = before < enough, distances <= distances[:, :1] * index.ratio
        done = ~(first[:, -1] | near[:, -1]) if n < len(sizes) else np.ones(len(left), bool)
        rows, places = np.nonzero((near | first) & done[:, None])
        yield left[rows], lists[rows, places], first[rows, places]
        left, n = left[~done], 2 * n


def _route(batches: Iterator[pa.RecordBatch], index: ListIndex, sizes: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, _AT_ONCE) for i in range(0, batch.num_rows, _AT_ONCE)):
            queries = _matrix(part.column("vector"))
            rows, lists, first = map(np.concatenate, zip(*_lists_to_read(queries, index, sizes, MAX_COPIES * k)))
            least = np.where(first, -np.inf, _least_scores(queries, index.sample, 2 * k)[rows])
            # A query goes to many lists, and its vector with it.
            for i in range(0, len(rows), _BATCH_ROWS):
                cut = slice(i, i + _BATCH_ROWS)
                own = part.take(pa.array(rows[cut]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists[cut], pa.int32()), own.column("id"), own.column("vector"), pa.array(least[cut])],
                    ["list", "id", "vector", "least"])


def _best_of_list(queries: pd.DataFrame, members: pd.DataFrame, k: int) -> pd.DataFrame:
    if queries.empty or members.empty:
        return pd.DataFrame({"query": [], "id": [], "score": []}).astype({"query": "int64", "id": "int64"})
    vectors, ids = np.stack(members["vector"].to_numpy()).astype(np.float64), members["id"].to_numpy()
    out = []
    for i in range(0, len(queries), 256):
        part = queries.iloc[i:i + 256]
        own = np.stack(part["vector"].to_numpy()).astype(np.float64)
        rough = own @ vectors.T
        n = min(len(ids), k)
        # Rounding in the matrix product may swap near-equal scores, so all that could belong are kept.
        least = np.maximum(np.partition(rough, len(ids) - n, axis=1)[:, len(ids) - n], part["least"].to_numpy())
        rows, places = np.nonzero(rough >= (least - 1e-6 * np.abs(least))[:, None])
        out.append(pd.DataFrame({"query": part["id"].to_numpy()[rows], "id": ids[places],
                                 "score": (own[rows] * vectors[places]).sum(axis=1)}))
    return pd.concat(out)


def _own_index(fitted: pd.DataFrame, length: float) -> ListIndex:
    row = fitted.iloc[0]
    graph = np.asarray(row["graph"], np.int64).reshape(row["n"], -1)
    return ListIndex(np.asarray(row["centroids"]).reshape(row["n"], -1), graph, length, row["ratio"], np.empty((0, 0)))


def _divide_long_lists(members: DataFrame, routed: DataFrame, length: float, k: int, recall: float,
                       long_list: int) -> tuple[DataFrame, DataFrame]:
    """Give long lists centroids and lists of their own, and send their vectors and queries on to those.

    Both tables get a column ``sub``, the list within the list; it is 0 where a list stays whole.
    """
    # One row per list of the first level, of which there are at most ``MAX_LISTS``.
    long = stage_table(members.groupBy("list").agg(F.count("*").alias("rows")).where(F.col("rows") > long_list), "long-lists")
    longest = long.agg(F.max("rows")).first()[0]
    if longest is None:
        return members.withColumn("sub", F.lit(0)), routed.withColumn("sub", F.lit(0))

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        index = fit_lists(np.stack(rows["vector"].to_numpy()), int(rows["rows"].iloc[0]), length, k, recall)
        return pd.DataFrame({"list": [key[0]], "n": [len(index.centroids)], "centroids": [index.centroids.ravel()],
                             "graph": [index.graph.ravel()], "ratio": [index.ratio]})

    def place(rows: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return rows.assign(sub=0)[["list", "sub", "id", "vector"]]
        at, subs = _own_lists(_lengthened(np.stack(rows["vector"].to_numpy()), length), _own_index(fitted, length))
        return rows.iloc[at].assign(sub=subs)[["list", "sub", "id", "vector"]]

    def route(rows: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
        out = []
        index, sizes = _own_index(fitted, length), np.zeros(fitted["n"].iloc[0], np.int64)
        for one in fitted["sizes"].iloc[0]:
            sizes[one["sub"]] = one["count"]
        for part in (rows.iloc[i:i + _AT_ONCE] for i in range(0, len(rows), _AT_ONCE)):
            found = _lists_to_read(np.stack(part["vector"].to_numpy()), index, sizes, MAX_COPIES * k)
            at, subs, _ = map(np.concatenate, zip(*found))
            out.append(part.iloc[at].assign(sub=subs))
        columns = ["list", "sub", "id", "vector", "least"]
        return pd.concat(out)[columns] if out else rows.assign(sub=0)[columns]

    def with_index(rows: DataFrame, fitted: DataFrame, n: int, at_once: int):
        # A long list, or one that many queries read, is worked on in parts, each with the list's centroids.
        parts = n // at_once + 1
        own = rows.join(F.broadcast(long.select("list")), "list", "left_semi").withColumn(
            "part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
        fitted = fitted.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        return own.groupBy("list", "part").cogroup(fitted.groupBy("list", "part"))

    sample = members.join(F.broadcast(long), "list").where(F.pmod(F.xxhash64("id"), F.col("rows")) < SAMPLE_ROWS)
    fitted = stage_table(sample.groupBy("list").applyInPandas(
        fit, "list int, n int, centroids array<double>, graph array<int>, ratio double"), "list-centroids")
    placed = stage_table(with_index(members, fitted, longest, _GROUP_ROWS).applyInPandas(
        place, "list int, sub int, id long, vector array<double>"), "divided-lists")
    sizes = placed.groupBy("list", "sub").count().groupBy("list").agg(F.collect_list(F.struct("sub", "count")).alias("sizes"))
    busiest = routed.groupBy("list").count().agg(F.max("count")).first()[0] or 0
    sent = stage_table(with_index(routed, fitted.join(sizes, "list"), busiest, _SENT_ROWS).applyInPandas(
        route, "list int, sub int, id long, vector array<double>, least double"), "divided-queries")
    whole = lambda df: df.join(F.broadcast(long.select("list")), "list", "left_anti").withColumn("sub", F.lit(0))
    return whole(members).unionByName(placed), whole(routed).unionByName(sent)


def nearest(table: DataFrame, is_query: Column, k: int, recall: float = TARGET_RECALL,
            long_list: int = LONG_LIST) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row where ``is_query`` holds.

    Takes ``table`` (vec_id, embedding), all vectors of one dimension; other columns are ignored.
    Returns query_id, rank (from 1), vec_id and score, in double precision; a row is no neighbour of
    itself, and of equal scores the smaller vec_id comes first.  Rows without a vec_id, and vectors that
    are null, empty, zero or have null or non-finite components, take no part.  With fewer than ``k`` other
    rows all are returned.  Equal vectors are searched once, however many rows have them.

    ``recall`` is the share of neighbours that the lists read are to hold; lists of more than ``long_list``
    vectors are divided again, and the share then holds for each of the two levels.
    """
    rows = table.select("vec_id", F.col("embedding").alias("vector"), is_query.alias("is_query")).where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    # Ties go to the smaller vec_id, so k + 1 rows of each distinct vector are all that any answer can hold.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    copies = (rows.select("vec_id", "vector").distinct().withColumn("place", place).where(F.col("place") <= k + 1)
              .groupBy("vector").agg(F.min("vec_id").alias("id"), F.array_sort(F.collect_list("vec_id")).alias("ids")))
    distinct = stage_table(copies, "distinct-vectors")
    asked = rows.where("is_query").select("vec_id", "vector").distinct().join(distinct.select("vector", "id"), "vector")
    asked = stage_table(asked.select(F.col("vec_id").alias("query_id"), F.col("id").alias("query")), "vector-queries")

    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    n_rows, length = distinct.agg(F.count("*"), F.max(norm)).first()
    part = F.pmod(F.xxhash64("id"), F.lit(max(n_rows, 1))) < SAMPLE_ROWS
    sample = distinct.where(part if n_rows > SAMPLE_ROWS else F.lit(True)).orderBy("id").select("vector").toArrow()
    result = "query_id long, rank int, vec_id long, score double"
    if not sample.num_rows:
        return table.sparkSession.createDataFrame([], result)
    index = fit_lists(_matrix(sample.column("vector").combine_chunks()), n_rows, length, k, recall)

    schema = "list int, id long, vector array<double>"
    vectors = distinct.select("id", F.col("vector").cast("array<double>").alias("vector"))
    members = stage_table(vectors.mapInArrow(lambda b: _assign(b, index), schema), "posting-lists")
    sizes = np.zeros(len(index.centroids), np.int64)
    for row in members.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    routed = stage_table(vectors.join(asked.select(F.col("query").alias("id")).distinct(), "id", "left_semi").mapInArrow(
        lambda b: _route(b, index, sizes, k + 1), f"{schema}, least double"), "routed-queries")
    members, routed = _divide_long_lists(members, routed, length, k + 1, recall, long_list)
    # Lists that are still long or that many queries read are split, so no task holds more than a bounded part.
    longest, busiest = (df.groupBy("list", "sub").count().agg(F.max("count")).first()[0] or 0 for df in (members, routed))
    parts, shares = longest // _GROUP_ROWS + 1, busiest // _GROUP_ROWS + 1
    cut = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    members = members.withColumn("part", cut(parts)).withColumn("share", every(shares))
    routed = routed.withColumn("share", cut(shares)).withColumn("part", every(parts))
    key = ["list", "sub", "part", "share"]
    found = routed.groupBy(*key).cogroup(members.groupBy(*key)).applyInPandas(
        lambda q, m: _best_of_list(q, m, k + 1), "query long, id long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = found.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)

    # From distinct vectors back to rows.
    copies = distinct.select("id", "ids")
    listed = stage_table(found.join(copies, "id").select("query", "score", F.explode("ids").alias("vec_id")), "neighbours")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(listed, "query").where("vec_id != query_id").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
