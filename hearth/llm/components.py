"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.tables import written


def connect(links: DataFrame) -> DataFrame:
    """The root (smallest member) of every node that has a link.

    ``links`` has columns a and b of one type; returns node and root. In each step a node
    hears of its neighbours' roots and hands the smallest to its own root as well, so that
    whole groups join at once; then every node takes its root's root. So the steps grow with the
    logarithm of a chain's length. Nulls link nothing.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct(),
                   "links")
    roots = written(both.groupBy(F.col("a").alias("node"))
                    .agg(F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        heard = (both.join(roots, both["b"] == roots["node"]).groupBy("a")
                 .agg(F.min("root").alias("heard")))
        nearer = (roots.join(heard, roots["node"] == heard["a"])
                  .select("node", F.col("root").alias("before"), F.least("root", "heard").alias("root")))
        handed = nearer.filter("root != before").groupBy(F.col("before").alias("to")).agg(F.min("root").alias("handed"))
        joined = written(nearer.join(handed, nearer["node"] == handed["to"], "left")
                         .select("node", "before", F.least("root", "handed").alias("root")), "joined_roots")
        above = joined.select(F.col("node").alias("up"), F.col("root").alias("up_root"))
        step = written(joined.join(above, joined["root"] == above["up"])
                       .select("node", "before", F.least("root", "up_root").alias("root")), "roots")
        roots = step.select("node", "root")
        if step.filter("root != before").isEmpty():
            return roots
