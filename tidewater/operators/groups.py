"""Groups of things that are tied together, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.storage import stored


def linked_groups(ties: DataFrame, member: str, tie: str) -> DataFrame:
    """``member, group`` for rows ``member, tie``: members with a tie in common, or a chain of them, share a group.

    A group is named by its smallest member. Members take on the smallest name among their ties, and ties the smallest name among
    their members, until no name changes. Names also jump to the name of the member they stand for, so the number of
    turns grows with the logarithm of the longest chain. Each turn is two partially aggregated
    group-bys, so a tie that a great many members share is no load for one task.
    """
    pairs = stored(ties.select(F.col(member).alias("m"), F.col(tie).alias("t")).filter("m is not null and t is not null").distinct(), "ties")
    names = pairs.select("m", F.col("m").alias("g")).distinct()
    while True:
        lowest = pairs.join(names, "m").groupBy("t").agg(F.min("g").alias("g"))
        reached = pairs.join(lowest, "t").groupBy("m").agg(F.min("g").alias("g"))
        # A name is itself a member, which may have found a smaller one.
        further = reached.select(F.col("m").alias("g"), F.col("g").alias("next"))
        after = stored(reached.join(further, "g").join(names.withColumnRenamed("g", "old"), "m").select("m", F.col("next").alias("g"), "old"), "groups")
        names = after.select("m", "g")
        if after.filter("g <> old").isEmpty():
            return names.select(F.col("m").alias(member), F.col("g").alias("group"))
