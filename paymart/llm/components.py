"""Connected components of a link table, by minimum labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: ``node``, ``component`` (its smallest node).

    ``links`` has the columns a and b of one type; direction, repeats and links of a node
    to itself don't matter. Every round each node takes the smallest label around it and
    then that label's own label, so long chains shrink fast. Rounds are stored, and only
    a count of changed labels comes to the driver.
    """
    pairs = links.where("a != b")
    both = pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.distinct(), "links")
    labels = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
            "node", F.least("node", "near").alias("component")
        ),
        "labels",
    )
    while True:
        around = (
            both.join(labels.select(F.col("node").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        hooked = labels.join(around, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("label")
        )
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        new = stored(
            hooked.join(jump, "label").select("node", "old", F.least("label", "next").alias("component")),
            "labels",
        )
        labels = new.select("node", "component")
        if new.where("component != old").isEmpty():
            return labels
