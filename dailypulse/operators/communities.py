"""Communities of messenger users that mostly write among themselves.

Communities grow by merging. At first every user is one. In each round a community looks for the
neighbour with which a merger adds most to the modularity: the share of messages that stay inside
communities, above what chance would give. About half of the communities, told by a hash that
changes with the round, may join; the others may be joined. Two communities only merge if messages
link them, so the members of each are always connected.

The graph shrinks with every round. No user's neighbours are gathered, also not those of an account
that everyone writes to: links are summed and compared by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse.sources.store import materialize


#: Merging ends when all mergers sought together would add less than this to the modularity.
LEAST_GAIN = 0.002


def _final_targets(moves: DataFrame) -> DataFrame:
    """Follow chains of ``moves`` (community, target) to their ends, twice as far each time."""
    while True:
        further = moves.select(F.col("community").alias("target"), F.col("target").alias("next"))
        moves = materialize(
            moves.join(further, "target", "left").select(
                "community",
                F.coalesce("next", "target").alias("target"),
                F.col("next").isNotNull().alias("moved"),
            )
        )
        if moves.where("moved").isEmpty():
            return moves.drop("moved")
        moves = moves.drop("moved")


def messenger_communities(messages: DataFrame) -> DataFrame:
    """``user_id, community`` for everyone who wrote to someone else or was written to.

    ``community`` is the smallest user id in it. Messages without a sender or receiver, or from a
    user to themselves, don't count; repeated rows all do. An empty log gives no rows.
    """
    pairs = messages.where("user_id <> receiver_id").groupBy("user_id", "receiver_id").count()
    # Both directions of every link, so a community's rows add up to all its members sent and received.
    sent = pairs.select(F.col("user_id").alias("a"), F.col("receiver_id").alias("b"), "count")
    links = sent.union(sent.select("b", "a", "count"))
    links = materialize(links.groupBy("a", "b").agg(F.sum("count").alias("n")))
    users = links.select(F.col("a").alias("user_id")).distinct()
    total = links.agg(F.sum("n")).first()[0]
    moves = []
    while total:
        sizes = links.groupBy("a").agg(F.sum("n").cast("double").alias("size"))
        other_sizes = sizes.select(F.col("a").alias("b"), F.col("size").alias("other_size"))
        gain = F.col("n") - F.col("size") * F.col("other_size") / total
        wishes = materialize(
            links.where("a <> b")
            .join(sizes, "a")
            .join(other_sizes, "b")
            .withColumn("gain", gain)
            .where("gain > 0")
            .groupBy(F.col("a").alias("community"))
            .agg(F.max(F.struct("gain", "b")).alias("best"))
            .select("community", F.col("best.b").alias("target"), "best.gain")
        )
        sought = wishes.agg(F.sum("gain")).first()[0]
        if not sought or 2 * sought < LEAST_GAIN * total:
            break

        def joins(community: str) -> Column:
            return F.xxhash64(F.col(community), F.lit(len(moves))).bitwiseAND(F.lit(1)) == 1

        moves.append(wishes.where(joins("community") & ~joins("target")).drop("gain"))
        for end in ("a", "b"):
            step = moves[-1].select(F.col("community").alias(end), "target")
            links = links.join(step, end, "left").withColumn(end, F.coalesce("target", end)).drop("target")
        links = materialize(links.groupBy("a", "b").agg(F.sum("n").alias("n")))
    if not moves:
        return users.withColumn("community", F.col("user_id"))
    every_move = moves[0]
    for step in moves[1:]:
        every_move = every_move.unionByName(step)
    # Each round left its own few partitions; without this every later step had all of them.
    found = _final_targets(every_move.repartition("community")).withColumnRenamed("community", "user_id")
    members = users.join(found, "user_id", "left").withColumn("target", F.coalesce("target", "user_id"))
    names = members.groupBy("target").agg(F.min("user_id").alias("community"))
    return members.join(names, "target").select("user_id", "community")
