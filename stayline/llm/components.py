"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from stayline.llm.tables import join_lookup_table, save
from stayline.operators.frames import aggregate


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component, given a two-column undirected edge list.

    Roots themselves are omitted. Each edge points from its larger node to a parent, and each step only rewires
    it to a smaller parent, so the edge count never grows. Even long chains converge in a few iterations.
    """
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    while True:
        edges = save(edges, "edges")
        parents = _parents(edges)
        grandparents = parents.selectExpr("node AS parent", "root AS grandparent")
        edges_with_grandparents = save(
            join_lookup_table(edges, grandparents, "parent", "left"), "edges"
        )
        if (
            edges_with_grandparents.filter("grandparent IS NOT NULL").isEmpty()
            and parents.filter("forks").isEmpty()
        ):
            return parents.drop("forks")

        # Large-star: rewire each edge to its parent's minimum parent. Small-star: link a node's parents to their minimum.
        edges = edges_with_grandparents.selectExpr(
            "node", "nvl(grandparent, parent) AS parent"
        )
        edges_with_roots = join_lookup_table(edges, _parents(edges), "node")
        edges = edges_with_roots.selectExpr(
            "if(parent = root, node, parent) AS node", "root AS parent"
        )


def _parents(edges: DataFrame) -> DataFrame:
    return save(
        aggregate(
            edges,
            ["node"],
            {"root": "min(parent)", "forks": "min(parent) != max(parent)"},
        ),
        "parents",
    )
