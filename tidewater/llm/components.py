"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import stored


def _hang(links: DataFrame, keep_larger: bool) -> DataFrame:
    """One star operation on links with ``node > root``.

    Each node finds its smallest neighbour (or itself). Its larger neighbours
    (``keep_larger``) or its smaller ones then link to that smallest node."""
    if keep_larger:
        links = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = links.groupBy("node").agg(F.least(F.col("node"), F.min("root")).alias("least"))
    near = links.join(least, "node")
    if keep_larger:
        moved = near.where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    else:
        moved = near.select(F.col("root").alias("node"), F.col("least").alias("root")).unionByName(
            least.select("node", F.col("least").alias("root")))
    return moved.where("node != root").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (two long columns) but the
    smallest of each component, which is the root. Alternates the two star
    operations until every component is a star; a node with very many links
    costs no more than its links, since neighbours are only minimised and
    joined. Null ends and links of a node to itself are left out."""
    left, right = links.columns
    links = stored(links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
                   .where(f"{left} != {right}").distinct(), "links")
    state = None
    while True:
        links = stored(_hang(_hang(links, keep_larger=True), keep_larger=False), "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
        if now == state:
            return links
        state = now
