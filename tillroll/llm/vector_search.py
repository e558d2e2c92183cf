"""Nearest neighbours by inner product, in inverted lists that are scanned adaptively.

Vectors get one more component, which makes all of them equally long, so that the largest
inner product is the smallest distance.  They are then rotated at random, which spreads
every difference evenly over the components.  A distance over the first few components
thus tells how large the whole one will be: within each probed list, candidates are read
in blocks of columns, and after each block a hypothesis test abandons those that are
almost surely farther away than the neighbours already known.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The index is fitted to about this many vectors, chosen by hash.
SAMPLE_ROWS = 16_384
#: More vectors than this many lists of good size hold make the lists longer, not more.
MOST_LISTS = 2048
#: Vectors and queries that one task holds at a time; longer lists are dealt into several units.
UNIT_VECTORS, UNIT_QUERIES = 8192, 16_384
#: Columns read between two tests, and the test's width: larger values abandon less.
BLOCK_COLUMNS, MARGIN = 16, 2.5
#: Neighbours of sampled vectors that the chosen number of lists must hold.
SAMPLE_RECALL = 0.97


@dataclass
class Index:
    """What every task needs to know to place vectors and to route queries."""

    rotation: np.ndarray  # (components + 1) squared
    longest: float  # the length that all vectors are brought to
    centres: np.ndarray  # one for each list
    probes: int  # lists to look into for each query, at least
    sample: np.ndarray  # lengthened and rotated candidates
    sizes: np.ndarray | None = None  # candidates in each list

    def turn(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Lengthened and rotated vectors; queries get no extra length."""
        lack = self.longest**2 - np.einsum("ij,ij->i", vectors, vectors)
        extra = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(lack, 0))
        return (np.column_stack([vectors, extra]) @ self.rotation).astype(np.float32)

    def route(self, queries: np.ndarray, k: int) -> tuple[list[list[int]], np.ndarray]:
        """The lists to search for each query, and a squared distance within which they hold ``k`` candidates.

        A query gets more lists than ``probes`` if those hold fewer than ``k``.
        """
        order = np.argsort(distances(queries, self.centres), axis=1)
        before = np.cumsum(self.sizes[order], axis=1) - self.sizes[order]
        wanted = (np.arange(len(self.centres)) < self.probes) | (before < k)
        searched = np.zeros(wanted.shape, bool)
        np.put_along_axis(searched, order, wanted, axis=1)
        near = distances(queries, self.sample)
        near[~searched[:, self.nearest(self.sample)]] = np.inf
        reach = np.partition(near, k - 1, axis=1)[:, k - 1] if near.shape[1] >= k else np.full(len(near), np.inf)
        return [o[w].tolist() for o, w in zip(order, wanted)], reach.astype(float)

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """The list of each point."""
        return nearest_centre(points, self.centres)


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of two matrices."""
    squares = np.einsum("ij,ij->i", x, x)[:, None] + np.einsum("ij,ij->i", y, y)
    return np.maximum(squares - 2 * (x @ y.T), 0)


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of the centre next to each point."""
    return np.concatenate([distances(p, centres).argmin(1) for p in np.array_split(points, len(points) // 4096 + 1)])


def centres_of(points: np.ndarray, lists: int, draw: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Centres by k-means; a centre that loses all its points keeps its place."""
    centres = points[draw.choice(len(points), lists, replace=False)]
    for _ in range(rounds):
        nearest = nearest_centre(points, centres)
        sizes = np.bincount(nearest, minlength=lists)
        order = np.argsort(nearest, kind="stable")
        held = np.flatnonzero(sizes)
        sums = np.add.reduceat(points[order], (np.cumsum(sizes) - sizes)[held], axis=0)
        centres[held] = sums / sizes[held, None]
    return centres


def probes_needed(points: np.ndarray, centres: np.ndarray, k: int, draw: np.random.Generator) -> int:
    """Nearest lists that hold ``SAMPLE_RECALL`` of the neighbours of some sampled vectors."""
    asked = draw.choice(len(points), min(256, len(points)), replace=False)
    near = distances(points[asked], points)
    near[np.arange(len(asked)), asked] = np.inf
    neighbours = np.argsort(near, axis=1)[:, : min(k, len(points) - 1)]
    if not neighbours.size:
        return len(centres)
    place = distances(points[asked], centres).argsort(axis=1).argsort(axis=1)  # of each list, for each query
    lists = nearest_centre(points, centres)
    return int(np.quantile(np.take_along_axis(place, lists[neighbours], axis=1), SAMPLE_RECALL)) + 1


def fit_index(sample: np.ndarray, longest: float, total: int, k: int, seed: int = 1) -> Index:
    """An index for ``total`` candidates, from a sample of them."""
    draw = np.random.default_rng(seed)
    rotation = np.linalg.qr(draw.standard_normal((sample.shape[1] + 1,) * 2))[0]
    index = Index(rotation, longest, np.empty(0), 0, np.empty(0))
    index.sample = index.turn(sample)
    lists = max(1, min(MOST_LISTS, round(total**0.5), len(sample) // 8))
    index.centres = centres_of(index.sample, lists, draw)
    index.probes = probes_needed(index.sample, index.centres, k, draw)
    return index


def scan(columns: np.ndarray, queries: np.ndarray, reach: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, candidate) pairs that may be among the ``k`` nearest of a query.

    ``columns`` holds one candidate in each column, and ``reach`` a squared distance within which each
    query has ``k`` candidates somewhere.  Pairs whose partial distance is too large for that are
    given up after each block of columns.
    """
    size, count = columns.shape
    step = min(BLOCK_COLUMNS, size)
    near = distances(queries[:, :step], columns[:step].T)
    if count > k:  # the candidates that look nearest tell how far the search must reach here
        first = np.argpartition(near, k - 1, axis=1)[:, :k]
        whole = ((columns.T[first] - queries[:, None, :]) ** 2).sum(2).max(1)
        reach = np.minimum(reach, whole)
    reach = reach * (1 + 1e-4) + 1e-9  # single precision

    def limit(done: int) -> np.ndarray:
        return reach * (done / size * (1 + MARGIN / done**0.5) ** 2 if done < size else 1)

    asked, found = np.nonzero(near <= limit(step)[:, None])
    partial = near[asked, found]
    for start in range(step, size, BLOCK_COLUMNS):
        end = min(start + BLOCK_COLUMNS, size)
        partial = partial + ((columns[start:end, found].T - queries[asked, start:end]) ** 2).sum(1)
        stays = partial <= limit(end)[asked]
        asked, found, partial = asked[stays], found[stays], partial[stays]
    return asked, found


def _matrix(packed: pa.Array, kind: str) -> np.ndarray:
    rows = packed.to_pylist()
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1)


def _vectors(rows: DataFrame, id_column: str, vector_column: str, kind: str, components: int) -> DataFrame:
    """``id`` and packed ``vector`` of the rows that take part, one for each id."""

    def pack(batches):
        for batch in batches:
            ids, lists = batch.columns
            lengths = lists.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
            right = np.flatnonzero(lengths == components)
            ids, lists = ids.take(pa.array(right)), lists.take(pa.array(right))
            values = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, components).astype(kind) + 0.0
            good = np.isfinite(values).all(1) & values.any(1)
            data = [v.tobytes() for v in values[good].astype(kind)]
            yield pa.RecordBatch.from_arrays([ids.filter(pa.array(good)), pa.array(data, pa.binary())], ["id", "vector"])

    chosen = rows.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`")).where("id IS NOT NULL")
    id_type = rows.schema[id_column].dataType.simpleString()
    return chosen.mapInArrow(pack, f"id {id_type}, vector binary").groupBy("id").agg(F.min("vector").alias("vector"))


def _first(rows: DataFrame, group: str, k: int, *order: Column | str) -> DataFrame:
    """The first ``k`` rows of each group with their ``rank``; Spark cuts groups before they are shuffled."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(f"rank <= {k}")


def nearest_vectors(
    candidates: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, as far as they are found.

    Returns ``query_id``, ``rank`` from 1, the candidate's id and ``score``, the inner product of the
    original vectors in double precision; ties go to the smaller id.  A query never finds its own id.  Vectors that
    are null, zero or not finite take no part, nor do those without an id or with another
    number of components than most.  Repeated ids count once, with the bytewise smallest of
    their vectors.  Equal vectors are one candidate with its ``k + 1`` smallest ids, as no others can
    be among the nearest.  Without candidates or queries the result is empty.
    """
    lengths = candidates.groupBy(F.size(f"`{vector_column}`").alias("n")).count().where("n > 0")
    components = lengths.orderBy(F.desc("count"), "n").first()
    components = components["n"] if components else 1
    element = candidates.schema[vector_column].dataType.elementType.simpleString()
    kind = "<f4" if element == "float" else "<f8"
    id_type = candidates.schema[id_column].dataType.simpleString()

    own = _vectors(candidates, id_column, vector_column, kind, components)
    copies = _first(own, "vector", k + 1, "id").groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    distinct = copies.checkpoint()
    total = distinct.count()
    chosen = distinct.where(F.pmod(F.xxhash64("vector"), F.lit(max(total, 1))) < SAMPLE_ROWS).select("vector")
    sample = np.array([np.frombuffer(r[0], kind) for r in chosen.limit(2 * SAMPLE_ROWS).collect()], float)

    def longest(batches):
        most = max((float((_matrix(b[0], kind).astype(float) ** 2).sum(1).max()) for b in batches if b.num_rows), default=0.0)
        yield pa.RecordBatch.from_arrays([pa.array([most])], ["most"])

    length = distinct.select("vector").mapInArrow(longest, "most double").agg(F.max("most")).first()[0] or 0.0
    schema = f"query_id {id_type}, rank int, {id_column} {id_type}, score double"
    if not len(sample):
        return candidates.sparkSession.createDataFrame([], schema)
    index = fit_index(sample, length**0.5, total, k + 1)

    def place(batches):
        for batch in batches:
            turned = index.turn(_matrix(batch["vector"], kind).astype(float)) if batch.num_rows else np.empty((0, 1))
            lists = index.nearest(turned) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.int32())], [*batch.schema.names, "list"])

    def route(batches):
        for batch in batches:
            if batch.num_rows:
                for start in range(0, batch.num_rows, 512):
                    part = batch["vector"].slice(start, 512)
                    lists, reach = index.route(index.turn(_matrix(part, kind).astype(float), query=True), k + 1)
                    made = [part, pa.array(lists, pa.list_(pa.int32())), pa.array(reach)]
                    yield pa.RecordBatch.from_arrays(made, ["vector", "lists", "reach"])

    placed = distinct.mapInArrow(place, f"vector binary, ids array<{id_type}>, list int").checkpoint()
    sizes = dict(placed.groupBy("list").count().collect())  # at most MOST_LISTS rows
    index.sizes = np.array([sizes.get(n, 0) for n in range(len(index.centres))])
    asked = _vectors(queries, id_column, vector_column, kind, components)
    routes = asked.select("vector").distinct().mapInArrow(route, "vector binary, lists array<int>, reach double")
    routes = routes.withColumn("query", F.monotonically_increasing_id()).checkpoint()

    # Long lists and lists that many queries ask for are dealt into units that fit a task.
    units = placed.groupBy("list").agg(F.ceil(F.count("*") / UNIT_VECTORS).alias("parts"))
    wanted = routes.select(F.explode("lists").alias("list")).groupBy("list").count()
    units = F.broadcast(units.join(wanted.select("list", F.ceil(F.col("count") / UNIT_QUERIES).alias("tiles")), "list"))
    dealt = {n: F.pmod(F.xxhash64("vector"), F.col(n)) for n in ("parts", "tiles")}
    every = {n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)) for n in ("parts", "tiles")}
    held = placed.join(units, "list")
    held = held.select("list", dealt["parts"].alias("part"), every["tiles"].alias("tile"), "vector", "ids")
    sent = routes.withColumn("list", F.explode("lists")).drop("lists").join(units, "list")
    sent = sent.select("list", every["parts"].alias("part"), dealt["tiles"].alias("tile"), "query", "vector", "reach")

    def search(table, queries):
        if not (table.num_rows and queries.num_rows):
            none = {"query": queries["query"].slice(0, 0), "ids": table["ids"].slice(0, 0)}
            return pa.table(none | {"score": pa.array([], pa.float64())})
        x, q = (_matrix(t["vector"], kind).astype(float) for t in (table, queries))
        columns = np.ascontiguousarray(index.turn(x).T)
        turned, reach = index.turn(q, query=True), queries["reach"].to_numpy()
        pairs = [(np.empty(0, int), np.empty(0, int))]
        for start in range(0, len(q), 256):
            part = slice(start, start + 256)
            asked, found = scan(columns, turned[part], reach[part], k + 1)
            pairs.append((asked + start, found))
        asked, found = (np.concatenate(p) for p in zip(*pairs))
        some = np.array_split(np.arange(len(asked)), len(asked) // 65_536 + 1)
        score = np.concatenate([np.einsum("ij,ij->i", q[asked[s]], x[found[s]]) for s in some])
        return pa.table({"query": queries["query"].take(pa.array(asked)), "ids": table["ids"].take(pa.array(found)), "score": score})

    hits = held.groupBy("list", "part", "tile").cogroup(sent.groupBy("list", "part", "tile"))
    hits = hits.applyInArrow(search, f"query long, ids array<{id_type}>, score double")
    order = [F.desc("score"), F.col("id")]
    best = _first(hits.select("query", "score", F.explode("ids").alias("id")), "query", k + 1, *order)
    found = best.groupBy("query").agg(F.collect_list(F.struct("rank", "id", "score")).alias("found"))
    answers = asked.withColumnRenamed("id", "query_id").join(routes.select("vector", "query"), "vector").join(found, "query")
    others = F.array_sort(F.filter("found", lambda x: x["id"] != F.col("query_id")))
    return answers.select("query_id", F.posexplode(F.slice(others, 1, k)).alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias(id_column), "hit.score"
    )
