import random
from collections import Counter

import pytest

from tests.support import assert_same_rows, run_duckdb
from vigilake.crosscheck import prepend_shared_views
from vigilake.detections.queries import host_login_rank
from vigilake.operators.graph import (
    connected_components,
    earliest_arrivals,
    find_roots,
    page_rank,
)
from vigilake.storage import files
from vigilake.storage.scratch import IterationCheckpointer


def reference_page_rank(edges: set[tuple], iterations: int) -> list[tuple]:
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for src, dst in edges:
            next_scores[dst] += 0.85 * scores[src] / out_degree[src]
        scores = next_scores
    return [(node, scores[node], in_degree[node], out_degree[node]) for node in nodes]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((399, n) for n in range(300, 399))]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500), (600, 600), (601, None)]
    expected = [(n, 0) for n in range(200)] + [(n, 300) for n in range(300, 400)]
    expected += [(n, 500) for n in (500, 501, 502)]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


@pytest.mark.parametrize("depth", [0, 4, 5, 130])
def test_find_roots_handles_any_depth_and_excludes_cycles(spark, depth):
    nodes = [(n, n - 1 if n else None) for n in range(depth + 1)]
    nodes += [(-1, -1), (-2, -3), (-3, -2), (-4, -3)]
    result = find_roots(spark.createDataFrame(nodes, "node int, parent int"))
    assert_same_rows(result, [(n, 0, n) for n in range(depth + 1)])


def test_earliest_arrivals_follow_time_respecting_paths(spark):
    rng = random.Random(2)
    edges = [
        (rng.randrange(40), rng.randrange(40), rng.randrange(20, 60))
        for _ in range(150)
    ]
    # A longer path with an earlier arrival must replace the shorter paths found first.
    edges += [(n, n + 1, n) for n in range(15)] + [(15, 50, 14)]
    arrivals = {}
    for src, dst, time in sorted(edges, key=lambda edge: (edge[2], edge[0])):
        if src == 0 or (src in arrivals and arrivals[src][0] < time):
            arrivals.setdefault(dst, (time, src))
    result = earliest_arrivals(
        spark.createDataFrame(edges * 2, "src int, dst int, at int"),
        spark.createDataFrame([(0,)], "src int"),
    )
    assert_same_rows(result, [(dst, *arrival) for dst, arrival in arrivals.items()])


def test_each_iteration_prunes_edges_and_deletes_previous_checkpoint(
    spark, monkeypatch
):
    original_advance = IterationCheckpointer.advance
    checkpoints = []

    def spy_on_advance(checkpointer, df):
        checkpoint_df = original_advance(checkpointer, df)
        if "at" in checkpoint_df.columns:
            checkpoints.append((checkpoint_df.count(), checkpoint_df.inputFiles()[0]))
        return checkpoint_df

    monkeypatch.setattr(IterationCheckpointer, "advance", spy_on_advance)
    chain_df = spark.range(11).selectExpr("id AS src", "id + 1 AS dst", "id AS at")
    assert (
        earliest_arrivals(chain_df, chain_df.select("src").where("src = 0")).count()
        == 11
    )
    assert [count for count, _ in checkpoints] == [11, 10, 6, 2, 0]
    assert [files.exists(spark, path) for _, path in checkpoints] == [False] * 4 + [
        True
    ]


@pytest.mark.parametrize("iterations", [0, 1, 6])
def test_page_rank_with_dangling_nodes_and_duplicate_edges(spark, iterations):
    edges = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 4), (5, 4), (6, 7)]
    result = page_rank(spark.createDataFrame(edges, "src int, dst int"), iterations)
    assert_same_rows(result, reference_page_rank(set(edges), iterations))


def test_host_login_rank_matches_reference_page_rank(spark, hostile_dir):
    query = r"""
        SELECT DISTINCT src, hostip FROM log_fields
        WHERE activity = 'login_ok' AND src != hostip AND regexp_full_match(
          src || '.,' || hostip || '.,', '(((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4},){2}')"""
    _, edges = run_duckdb(hostile_dir, prepend_shared_views(query))
    assert_same_rows(
        host_login_rank(spark, hostile_dir), reference_page_rank(set(edges), 20)
    )
