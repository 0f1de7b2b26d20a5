"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of the links ``a, b``; a component is named by its least node.

    Every round each node takes the least name among its neighbours and then the name of
    its own name, which doubles the reach; it ends when no name changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    names = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "names")
    while True:
        near = (both.join(names.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        closer = names.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        onward = names.select(F.col("node").alias("next"), F.col("component").alias("onward"))
        moved = stored(closer.join(onward, "next").select(
            "node", F.least("next", "onward").alias("component"),
            (F.least("next", "onward") < F.col("component")).alias("changed")), "names")
        names = moved.drop("changed")
        if moved.where("changed").isEmpty():
            return names
