"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import stage


def components(links: DataFrame) -> DataFrame:
    """links: (a, b), never null. Returns (id, component) for every id that has a link
    to another one; a component is named by its smallest id.

    Every node is merged into its smallest neighbour, links are renamed, and this
    repeats until no link is left: about log(length of the longest chain) times.
    """
    links = stage(links.where("a <> b").select("a", "b").distinct(), "links")
    names = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = stage(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).select(F.col("a").alias("id"), "to"),
                       "merged")
        if names is None:
            names = merged.withColumnRenamed("to", "component")
        else:
            step = merged.withColumnsRenamed({"id": "component", "to": "next"})
            names = names.join(step, "component", "left").select("id", F.coalesce("next", "component").alias("component"))
        names = stage(names, "names")
        to = merged.withColumnsRenamed({"id": "a", "to": "x"})
        links = links.join(to, "a").join(to.withColumnsRenamed({"a": "b", "x": "y"}), "b")
        links = stage(links.select(F.col("x").alias("a"), F.col("y").alias("b")).where("a <> b").distinct(), "links")
    return names if names is not None else links.select(F.col("a").alias("id"), F.col("b").alias("component"))
