"""PageRank on the graph in which items are neighbours if they share a group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelmart.operators.joins import lookup_join, repeated_lookup
from reelmart.operators.overlap import LargeGroups, Overlaps, symmetrize_pairs
from reelmart.sources.scratch import IterationCheckpointer, materialize

# Scores are stored this often, which bounds both the plan and what a lost executor costs.
_CHECKPOINT_INTERVAL = 5


def pagerank(
    items: DataFrame, overlaps: Overlaps, iterations: int, damping: float
) -> DataFrame:
    """Add ``degree`` and ``score`` to a stored table of each ``item``.

    Scores start even and add up to 1. Items without neighbours give theirs to everyone. They all
    have the same score at every step, so that part is one number and needs no job. Links are stored
    only for neighbours who share no giant group. Within those, totals pass from kind to kind.
    """
    giants = overlaps.giants
    links = materialize(
        symmetrize_pairs(overlaps.pairs.filter("giant = 0").select("item", "other"))
    )
    # An item's number of neighbours is what reaches it when everyone sends 1.
    ones = (rows.withColumn("value", lit(1)) for rows in (links, items))
    degrees = materialize(_arriving(*ones, giants).withColumnRenamed("value", "degree"))
    size = max(items.count(), 1)
    isolated = size - degrees.count()

    base, saved = 1 / size, IterationCheckpointer()
    scores = degrees.select("item", lit(base).alias("score"))
    share = col("score") / col("degree")
    with repeated_lookup(lookup_join(links, degrees, ["item"]), "item") as follow_links:
        for done in range(1, iterations + 1):
            senders = follow_links(scores), scores.join(degrees, "item")
            arrived = _arriving(
                *(rows.withColumn("value", share) for rows in senders), giants
            )
            base = (1 - damping + damping * isolated * base) / size
            scores = arrived.select(
                "item", (col("value") * damping + base).alias("score")
            )
            # With giants, an iteration reads the scores in three places.
            if giants or done % _CHECKPOINT_INTERVAL == 0 or done == iterations:
                scores = saved.materialize(scores)
    connected = degrees.join(scores, "item")
    return items.join(connected, "item", "left").fillna({"degree": 0, "score": base})


def _arriving(
    links: DataFrame, senders: DataFrame, giants: LargeGroups | None
) -> DataFrame:
    """Per item, the sum of its neighbours' ``value``, which both tables give for each ``item``."""
    received = links.select(col("other").alias("item"), "value")
    if giants:
        members = giants.members.join(senders, "item")
        own = members.select("item", -col("value"))
        received = received.union(giants.totals_met(members)).union(own)
    return received.groupBy("item").agg(F.sum("value").alias("value"))
