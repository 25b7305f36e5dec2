import random

import pytest

from partnerledger.operators.graphs import chain_ends, component_roots
from tests.support import values


def test_long_and_merging_chains_resolve_to_terminal_nodes(spark):
    successors = (
        {node: node + 1 for node in range(70)}
        | {node: 35 for node in range(100, 130)}
        | {200: 201}
    )

    def find_chain_end(node, hops=0):
        return (
            find_chain_end(successors[node], hops + 1)
            if node in successors
            else (node, hops)
        )

    result_df = chain_ends(
        spark.createDataFrame(list(successors.items()), "node long, target long")
    )
    assert values(result_df, "node", "target", "hops") == [
        (node, *find_chain_end(node)) for node in sorted(successors)
    ]


def test_finds_connected_components_in_shuffled_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((node, 150) for node in range(100, 150))]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert values(component_roots(edges_df), "node", "root") == expected


@pytest.mark.parametrize(
    "follow, end", [(chain_ends, "target"), (component_roots, "root")]
)
def test_empty_graph_returns_no_rows(spark, follow, end):
    assert follow(spark.range(0).selectExpr("id AS node", f"id AS {end}")).isEmpty()
