"""Graph algorithms over the person-title credit graph, as iterated DataFrame jobs.

People are linked when they share a title.  Rather than materialising every pair of
people on a title, the algorithms work on the bipartite (title, person) edge list and
pass values person -> title -> person with two aggregations per step.  That keeps each
step linear in the number of credits even for a person credited on a tenth of all rows.

Every loop is driven from the Spark driver with one small action per iteration (a count
or a sum).  Iteration state is persisted, and every few iterations written with a reliable
``checkpoint()`` into the session's shared checkpoint folder, so lineage stays a few
iterations deep and a lost executor costs at most those iterations.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from marquee.session import checkpoint_root

MOST_BROADCAST_KEYS = 100_000
HOPS_PER_PIECE = 32


def credit_edges(credits: DataFrame, item: str = "tconst", node: str = "nconst") -> DataFrame:
    """Distinct (item, node) edges with non-NULL ends."""
    return credits.select(item, node).where(F.col(item).isNotNull() & F.col(node).isNotNull()).distinct()


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def co_occurrence_pairs(edges: DataFrame, item: str = "tconst", node: str = "nconst",
                        min_shared: int = 1) -> DataFrame:
    """Unordered node pairs (a < b) with the number of distinct items they share.

    Only nodes on at least ``min_shared`` items can reach the threshold, so the rest are
    dropped before the self-join.  The join is keyed by item; an item's node list is its
    billing (a bounded crew), and the aggregation key is the pair itself.
    """
    e = edges
    if min_shared > 1:
        busy = e.groupBy(node).agg(F.count(F.lit(1)).alias("_items")).where(F.col("_items") >= min_shared)
        e = e.join(busy.select(node), node, "left_semi")
    a = e.select(F.col(item), F.col(node).alias("person_a"))
    b = e.select(F.col(item), F.col(node).alias("person_b"))
    pairs = a.join(b, item, "inner").where(F.col("person_a") < F.col("person_b"))
    return (pairs.groupBy("person_a", "person_b").agg(F.count(F.lit(1)).alias("shared"))
            .where(F.col("shared") >= min_shared))


def _hot_keys(edges: DataFrame, key: str, total: int, parts: int) -> DataFrame:
    """Keys holding more than a quarter of an average partition of ``edges``, each with the
    number of ``_buckets`` that hold its edges in pieces of about that size.

    The keys are written once and counted: few enough are broadcast, more are joined as any
    other table.
    """
    threshold = max(1, total // (4 * parts))
    degree = edges.groupBy(key).agg(F.count(F.lit(1)).alias("_degree"))
    hot = _cut(degree.where(F.col("_degree") > threshold)
               .select(key, F.ceil(F.col("_degree") / threshold).alias("_buckets")))
    return F.broadcast(hot) if hot.count() <= MOST_BROADCAST_KEYS else hot


class _Layouts:
    """The edge list cached twice: by (node, salt) and by (item, salt).

    Iteration state is keyed by node.  Each step joins it to the node layout without moving
    any edge, aggregates by item (one shuffle, combined map-side), joins the item layout,
    and aggregates back by node (a second shuffle, combined map-side).  Layouts are cached
    sorted by their join keys, so a sort-merge join against them sorts only the state.

    A key with very many edges (a host credited on a tenth of all rows) would make one
    partition of a layout huge, and a join against a cached layout is never split by
    adaptive execution.  So keys whose degree exceeds a quarter of an average partition are
    *hot*: their edges are spread by the other end's hash over as many buckets as they fill,
    and state rows of hot keys are copied once per bucket before the join.
    """

    def __init__(self, edges: DataFrame, item: str, node: str, edges_per_partition: int = 2_000_000):
        spark = edges.sparkSession
        edges = _cut(edges)
        total = edges.count()
        # Partitions sized by the data (about two million short edges each), never fewer
        # than the cluster's task slots; the layouts are cached, so adaptive execution
        # could not merge them later.
        self.parts = max(spark.sparkContext.defaultParallelism, -(-total // edges_per_partition))
        self.item, self.node = item, node
        self.hot_nodes = _hot_keys(edges, node, total, self.parts)
        self.hot_items = _hot_keys(edges, item, total, self.parts)
        self.by_node = self._salted(edges, node, item, self.hot_nodes)
        self.by_item = self._salted(edges, item, node, self.hot_items)
        # Fill both caches before any step is planned: only a materialised cache reports
        # its hash layout to the planner, so only then do joins against it leave it in place.
        self.by_node.count()
        self.by_item.count()

    def _salted(self, edges: DataFrame, key: str, other: str, hot: DataFrame) -> DataFrame:
        salt = F.coalesce(F.pmod(F.xxhash64(other), "_buckets"), F.lit(0))
        salted = edges.join(hot, key, "left").select(self.item, self.node, salt.alias("_salt"))
        laid_out = salted.repartition(self.parts, key, "_salt").sortWithinPartitions(key, "_salt")
        return laid_out.persist(StorageLevel.MEMORY_AND_DISK)

    def by_node_state(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.parts, self.node)

    def _spread(self, df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
        """State rows copied once per salt bucket for hot keys.  Joined to a layout, only
        these rows are shuffled (or broadcast when measured small); cached edges stay put."""
        last = F.coalesce(F.col("_buckets") - 1, F.lit(0))
        return df.join(hot, key, "left").select(*df.columns, F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("_salt"))

    def from_nodes(self, state: DataFrame) -> DataFrame:
        """Edges (item, node) joined with the state of their node."""
        spread = self._spread(state, self.node, self.hot_nodes)
        return self.by_node.join(spread, [self.node, "_salt"], "inner").drop("_salt")

    def from_items(self, state: DataFrame) -> DataFrame:
        """Edges (item, node) joined with the state of their item."""
        spread = self._spread(state, self.item, self.hot_items)
        return self.by_item.join(spread, [self.item, "_salt"], "inner").drop("_salt")

    def edges(self) -> DataFrame:
        return self.by_item.select(self.item, self.node)

    def release(self) -> None:
        self.by_node.unpersist()
        self.by_item.unpersist()


class _State:
    """Iteration state kept persisted, with a reliable checkpoint every few iterations so
    that recovery after a lost executor never replays more than that many steps."""

    def __init__(self, every: int):
        self.every, self.steps, self.held = every, 0, []

    def advance(self, df: DataFrame) -> DataFrame:
        self.steps += 1
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.held.append(df)
        if self.steps % self.every == 0:
            df = _cut(df)
            self.release()
        return df

    def release(self) -> None:
        for df in self.held:
            df.unpersist()
        self.held = []


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``: the smallest node reachable from it.

    Alternates two steps until nothing changes: every node links its larger neighbours to
    its smallest one, then itself and its smaller neighbours to the smallest.  Each round
    shortens all paths, so the rounds grow with the logarithm of the longest one.  Minima
    are combined before each shuffle, and adaptive execution can split the join of a node
    with very many neighbours.
    """
    edges = _cut(links.where(F.col(a) != F.col(b))
                 .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        ends = F.explode(F.array("u", "v")).alias("u")
        edges = _cut(larger.join(least, "u").select(ends, F.col("m").alias("v")).where("u != v").distinct())
        before, state = state, edges.agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u", "v"))).first()
        if state == before:
            break
    roots = edges.select(F.col("v").alias("u"), "v")
    return edges.unionByName(roots).distinct().select(F.col("u").alias("node"), F.col("v").alias("component"))


def connected_components(edges: DataFrame, item: str = "tconst", node: str = "nconst") -> DataFrame:
    """(node, component) where component is the smallest node id reachable from the node.

    Nodes of one item are linked to its smallest node, which connects the same nodes as all
    their pairs would, with one link for each edge.
    """
    edges = _cut(edges.select(item, node))
    least = edges.groupBy(item).agg(F.min(node).alias("a"))
    grouped = link_components(edges.join(least, item).select("a", F.col(node).alias("b")))
    return _cut(edges.select(node).distinct().join(grouped.withColumnRenamed("node", node), node, "left")
                .select(node, F.coalesce("component", node).alias("component")))


def hops_from(edges: DataFrame, source: str, item: str = "tconst", node: str = "nconst") -> DataFrame:
    """(node, hops): least number of links from ``source`` for every node reachable from it.

    Breadth-first search one hop per iteration: frontier nodes -> their items -> the items'
    nodes not yet reached.  Empty when the source has no edges.  The edges stay where they
    are cached; a hop moves only its frontier and items.  Neighbours of a frontier are at
    most one hop from it, so those reached before are in it or in the one before.
    """
    layouts = _Layouts(edges, item, node)
    try:
        frontier = _cut(layouts.edges().where(F.col(node) == F.lit(source)).select(node).distinct())
        previous, pieces, recent = frontier, [], [frontier.withColumn("hops", F.lit(0))]
        for hop in count(1):
            items = layouts.from_nodes(frontier).select(item).distinct()
            nxt = _cut(layouts.from_items(items).select(node).distinct()
                       .join(frontier, node, "left_anti").join(previous, node, "left_anti"))
            if nxt.isEmpty():
                return reduce(DataFrame.unionByName, pieces + recent)
            recent.append(nxt.withColumn("hops", F.lit(hop)))
            if len(recent) == HOPS_PER_PIECE:
                pieces, recent = [*pieces, _cut(reduce(DataFrame.unionByName, recent))], []
            previous, frontier = frontier, nxt
    finally:
        layouts.release()


def weighted_page_rank(edges: DataFrame, item: str = "tconst", node: str = "nconst",
                       damping: float = 0.85, tolerance: float = 1e-4,
                       checkpoint_every: int = 4) -> DataFrame:
    """(node, rank): stationary random-walk rank on the co-credit graph.

    The link weight of two nodes is the number of items they share; W(b) is the sum of b's
    weights.  With x(b) = rank(b) / W(b) and S(t) the sum of x over item t's nodes, the
    weighted in-flow of node a is  sum over a's items of S(t)  minus  (items of a) * x(a),
    which is computed from the edge list without forming any node pair.  Nodes without
    links spread their rank evenly over all N nodes.

    Iterates until the largest relative change of any rank is below ``tolerance``; the
    remaining error is then about ``tolerance * damping / (1 - damping)`` relative.
    One action per iteration returns both that change and the next unlinked mass.
    """
    layouts = _Layouts(edges, item, node)
    state = _State(checkpoint_every)
    try:
        item_size = layouts.edges().groupBy(item).agg(F.count(F.lit(1)).alias("_k"))
        nodes = (layouts.from_items(item_size).groupBy(node)
                 .agg(F.count(F.lit(1)).alias("_items"), F.sum(F.col("_k") - 1).alias("_w")))
        nodes = _cut(layouts.by_node_state(nodes))
        n = nodes.count()
        if n == 0:
            return nodes.select(node, F.lit(None).cast("double").alias("rank"))
        ranks = state.advance(nodes.withColumn("rank", F.lit(1.0 / n)))
        unlinked = ranks.agg(F.sum(F.when(F.col("_w") == 0, F.col("rank")).otherwise(0.0)).alias("d")).first()["d"]
        while True:
            x = ranks.where(F.col("_w") > 0).select(node, (F.col("rank") / F.col("_w")).alias("_x"))
            item_sum = layouts.from_nodes(x).groupBy(item).agg(F.sum("_x").alias("_s"))
            inflow = layouts.from_items(item_sum).groupBy(node).agg(F.sum("_s").alias("_in"))
            base = (1.0 - damping) / n + damping * float(unlinked or 0.0) / n
            own = F.when(F.col("_w") > 0, F.col("_items") * F.col("rank") / F.col("_w")).otherwise(0.0)
            nxt = ranks.join(inflow, node, "left").select(
                node, "_items", "_w", F.col("rank").alias("_old"),
                (F.lit(base) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) - own)).alias("rank"))
            nxt = state.advance(nxt)
            stats = nxt.agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")).alias("m"),
                            F.sum(F.when(F.col("_w") == 0, F.col("rank")).otherwise(0.0)).alias("d")).first()
            unlinked = stats["d"]
            ranks = nxt.drop("_old")
            if stats["m"] < tolerance:
                break
        return _cut(ranks.select(node, "rank"))
    finally:
        state.release()
        layouts.release()
