"""Iterative graph algorithms implemented with joins and aggregations.

Adjacency lists are never collected, so nodes of any degree are supported. Each pass is
checkpointed to shared scratch space, which truncates lineage and limits recomputation after an
executor failure to one pass. Loops run until the result is exact; there is no cap on path length.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.sqltext import exprs
from vigilake.operators.joins import skew_safe_join
from vigilake.storage.scratch import IterationCheckpointer, materialize

# Number of joins against the same table between checkpoints. They reuse one shuffle of that table.
_HOPS_PER_PASS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected edges ``(a, b)`` with the smallest node of their component.

    Returns ``node`` and ``component`` for every node that is linked to another. Uses alternating
    large-star and small-star steps (Kiveris et al., 2014), which take a number of passes that
    grows with the logarithm of a component's size, not with its diameter.
    """
    ordered = edges.where("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    current_edges = materialize(ordered.distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    centres = current_edges.selectExpr("low", "low AS component").distinct()
    return current_edges.selectExpr("high AS node", "low AS component").union(centres)


def _smallest_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.expr(f"high AS {node_alias}")).agg(
        F.expr("min(low) AS smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if any."""
    joined = skew_safe_join(edges, _smallest_neighbours(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = skew_safe_join(edges, _smallest_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.where("unsettled").isEmpty()


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following its ``parent`` pointers.

    Returns ``node``, ``root`` and ``depth``; nodes on or leading into a cycle are excluded. Every
    parent must itself be a node. Pointer jumping multiplies the distance covered in each pass.
    """
    paths = materialize(
        nodes.selectExpr(
            "node",
            "coalesce(parent, node) AS root",
            "bigint(parent IS NOT NULL) AS depth",
            "parent IS NULL AS done",
        )
    )
    resolved, max_depth = paths.where("done"), 0
    # Depths are contiguous: if no path resolves at max_depth, there is no longer path to a root.
    while not paths.where(f"done AND depth = {max_depth}").isEmpty():
        paths = paths.where("NOT done")
        next_hops = resolved.union(paths).toDF(
            "root", "next_root", "next_depth", "next_done"
        )
        for _ in range(_HOPS_PER_PASS):
            paths = skew_safe_join(
                paths, next_hops, ["root"], shuffle="walks"
            ).selectExpr(
                "node",
                "next_root AS root",
                "depth + next_depth AS depth",
                "next_done AS done",
            )
        paths = materialize(paths)
        resolved = resolved.union(paths.where("done"))
        max_depth += (max_depth + 1) * _HOPS_PER_PASS
    return resolved.drop("done")


def earliest_arrivals(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Traverse temporal edges ``(src, dst, at)``, starting from the ``src`` values in ``origins``.

    An edge can be traversed from an origin, or from a node that was reached strictly earlier.
    Returns each reached ``dst`` with the ``at`` and ``src`` of its earliest such edge. Each pass
    prunes the edges that can no longer improve an arrival.
    """
    edge_checkpointer = IterationCheckpointer()
    checkpointer = IterationCheckpointer()
    edges = edge_checkpointer.advance(edges.select("src", "dst", "at").distinct())

    def get_earliest(df: DataFrame) -> DataFrame:
        return df.groupBy("dst").agg(
            *exprs("min(struct(at, src)) AS arrival", "true AS fresh")
        )

    reached = checkpointer.advance(
        get_earliest(skew_safe_join(edges, origins, ["src"], "left_semi"))
    )
    while not (frontier := reached.where("fresh")).isEmpty():
        joined = skew_safe_join(edges, reached.drop("fresh"), ["dst"], "left")
        active_edges = joined.where(
            "arrival IS NULL OR struct(at, src) < arrival"
        ).drop("arrival")
        edges = edge_checkpointer.advance(active_edges)
        candidates = [reached.withColumn("fresh", F.lit(False))]
        for _ in range(_HOPS_PER_PASS):
            src_arrivals = frontier.selectExpr("dst AS src", "arrival.at AS since")
            outgoing_edges = skew_safe_join(
                edges, src_arrivals, ["src"], shuffle="moves"
            )
            frontier = get_earliest(outgoing_edges.where("at > since"))
            candidates.append(frontier)
        # On a tie the existing arrival sorts first, so only strict improvements join the frontier.
        best = F.expr("min(struct(arrival, fresh)) AS best")
        merged = reduce(DataFrame.union, candidates).groupBy("dst").agg(best)
        reached = checkpointer.advance(merged.selectExpr("dst", "best.*"))
    return reached.selectExpr("dst", "arrival.*")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over directed edges ``(src, dst)``.

    Returns ``node``, ``score``, ``sources`` (in-degree) and ``targets`` (out-degree).

    Dangling nodes distribute their score uniformly. Each node's gain from them and from
    teleportation is a single scalar per iteration. It is therefore enough to propagate unit mass
    from every node, with no global aggregation between steps, and to compute the scores as a
    weighted sum of the mass at each step.
    """
    edges = materialize(edges.select("src", "dst").distinct())
    nodes = materialize(
        edges.selectExpr("stack(2, src, true, dst, false) AS (node, outgoing)")
        .groupBy("node")
        .agg(
            *exprs("count_if(NOT outgoing) AS sources", "count_if(outgoing) AS targets")
        )
    )
    shares = nodes.where("targets > 0").selectExpr(
        "node AS src", f"{damping}D / targets AS share"
    )
    links = materialize(
        skew_safe_join(edges, shares, ["src"]).withColumnRenamed("src", "node")
    )

    mass_dfs = [nodes.selectExpr("node", "1D AS mass", "0 AS step")]
    for start_step in range(0, iterations, _HOPS_PER_PASS):
        mass_df = mass_dfs[-1].where(f"step = {start_step}")
        step_dfs = []
        for step in range(
            start_step + 1, min(start_step + _HOPS_PER_PASS, iterations) + 1
        ):
            contributions = skew_safe_join(links, mass_df, ["node"], shuffle="links")
            by_dst = contributions.groupBy(F.expr("dst AS node"))
            mass_df = by_dst.agg(*exprs("sum(mass * share) AS mass", f"{step} AS step"))
            step_dfs.append(mass_df)
        mass_dfs.append(materialize(reduce(DataFrame.union, step_dfs)))

    mass_df = reduce(DataFrame.union, mass_dfs)
    gains = _uniform_gains(
        dict(mass_df.groupBy("step").sum("mass").collect()), iterations
    )
    weight = f"array({', '.join(f'{gain!r}D' for gain in reversed(gains))})[step]"
    scores = mass_df.groupBy("node").agg(F.expr(f"sum(mass * {weight}) AS score"))
    return scores.join(nodes, "node")


def _uniform_gains(step_mass: dict[int, float], iterations: int) -> list[float]:
    """Return the score added to every node in each iteration so that the scores sum to one."""
    gains = []
    for _ in range(iterations + 1):
        retained = sum(
            g * step_mass.get(lag, 0) for lag, g in enumerate(reversed(gains), start=1)
        )
        gains.append((1 - retained) / step_mass.get(0, 1))
    return gains
