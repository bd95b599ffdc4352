"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillworth.operators.joins import attach_by_key
from tillworth.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `member` to the minimum node of its component as `root`. Input edges must have `root < member`.

    The number of iterations is logarithmic in the component size. Each iteration is materialized and computes
    minima by partial aggregation, so no task holds all the edges of a high-degree node.
    """
    while True:
        edges = materialize(edges.select("member", "root").distinct())
        symmetric_edges = edges.toDF("node", "other").union(
            edges.select("root", "member")
        )
        nodes = symmetric_edges.groupBy("node").agg(
            F.min("other").alias("least"), count("*").alias("degree")
        )
        if nodes.filter("least < node AND degree > 1").isEmpty():
            return edges
        # Large-star: connect each node's larger neighbors to its minimum neighbor.
        parents = nodes.filter("least < node").selectExpr("node AS root", "least")
        edges = attach_by_key(edges, parents, ["root"], "left").selectExpr(
            "member", "coalesce(least, root) AS root"
        )
        # Small-star: connect each node and its smaller neighbors to its minimum neighbor.
        edges_with_min = attach_by_key(
            edges, edges.groupBy("member").agg(F.min("root").alias("least")), ["member"]
        )
        edges = edges_with_min.selectExpr(
            "explode(array(member, root)) AS member", "least AS root"
        ).filter("member != root")
