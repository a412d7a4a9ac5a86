"""Connected components of an edge table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest one, then its smaller neighbours to the smallest
    one. Neighbours are only ever joined to a minimum, never gathered, and the
    number of steps grows with the logarithm of the table. Each round is
    written to the shared folder; the driver sees one count and one sum.
    """
    ordered = lambda x, y: [F.greatest(x, y).alias("a"), F.least(x, y).alias("b")]
    edges = stored(edges.filter("a <> b").select(*ordered("a", "b")).distinct(), "components")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b <> m").select(*ordered("b", "m"))
        edges = stored(small.union(least).distinct(), "components")
