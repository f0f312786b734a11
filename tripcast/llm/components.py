"""Connected components of a link table by alternating large-star and small-star.

Each round makes every node point at smaller nodes only: the large star links a
node's larger neighbours to its smallest one, the small star does the same for
the smaller neighbours. The links end as stars around each component's smallest
node. All steps are joins and partial aggregations, so a node with very many
links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.storage import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node ``u`` to the smallest node of its star."""
    if larger:
        around = links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        around = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    centre = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = around.join(centre, "u")
    if larger:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            centre.select("u", F.col("m").alias("v")))
    return moved.where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component_id`` of every node in ``links`` (its first two columns).

    ``component_id`` is the smallest node reachable. Links with a null end and
    links of a node with itself are ignored, repeated links count once, and a
    table without links gives an empty result.
    """
    a, b = links.columns[:2]
    now = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                 .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct(), "links")
    print_of = None
    while True:
        mark = now.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if mark["n"] == 0 or (mark["n"], mark["h"]) == print_of:
            return now.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
                now.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())
        print_of = (mark["n"], mark["h"])
        now = stored(_star(_star(now, larger=True), larger=False), "links")
