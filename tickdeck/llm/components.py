"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickdeck.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its smallest node.

    In each step every node takes the smallest name among its neighbours' and
    then the name that its namesake has, so long chains shrink by doubling.
    Links and names stay in written tables, and joins on them can be split
    where one node has very many links.
    """
    both = saved(links.filter("a <> b").select("a", "b").union(links.filter("a <> b").select("b", "a")).distinct(), "links")
    names = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                  .select("node", F.least("node", "least").alias("component"), F.lit(True).alias("changed")), "components")
    while not names.filter("changed").isEmpty():
        heard = both.join(names.select(F.col("node").alias("b"), "component"), "b").groupBy(
            F.col("a").alias("node")).agg(F.min("component").alias("heard"))
        named = saved(names.join(heard, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "heard").alias("component")), "components")
        namesake = named.select(F.col("node").alias("component"), F.col("component").alias("next"))
        names = saved(named.join(namesake, "component").select(
            "node", F.col("next").alias("component"), (F.col("next") < F.col("before")).alias("changed")), "components")
    return names.select("node", "component")
