"""Equal shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of positions. Every shard owns several virtual nodes on it, and a
document belongs to the first virtual node at or after its own position. A shard holds at most
its share of the rows. What exceeds that continues clockwise to virtual nodes of shards that
have room, so shards differ by one row at most and few documents leave their home shard.

Only counts per ring position decide where documents go, so the tables that place them have a
fixed number of rows whatever the size of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage, tidy


def ring_owners(spark: SparkSession, shards: int, virtual_nodes: int, positions: int) -> DataFrame:
    """``(position, home, node)``: the shard that owns each ring position.

    ``node`` is the shard whose virtual node lies exactly there, else null. Where two virtual
    nodes meet, the lower shard has the place.
    """
    nodes = (
        spark.range(shards * virtual_nodes)
        .select((F.col("id") % shards).cast("int").alias("node"), F.expr(f"id div {shards}").alias("copy"))
        .groupBy(F.pmod(F.xxhash64("node", "copy"), F.lit(positions)).alias("position"))
        .agg(F.min("node").alias("node"))
    )
    # These windows run over the ring's positions, a fixed number of rows.
    onward = Window.orderBy("position").rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        spark.range(positions)
        .select(F.col("id").alias("position"))
        .join(nodes, "position", "left")
        .select(
            "position",
            "node",
            F.coalesce(F.first("node", True).over(onward), F.first("node", True).over(whole)).alias("home"),
        )
    )


def ring_placement(counts: DataFrame, shards: int, virtual_nodes: int, positions: int) -> DataFrame:
    """``(position, low, high, shard, first_slot)``: where the rows of each ring position go.

    ``counts`` has ``(position, n)``. Rows ``low`` to ``high - 1`` of a position fill the slots
    of ``shard`` from ``first_slot`` on.
    """
    spark = counts.sparkSession
    ring = ring_owners(spark, shards, virtual_nodes, positions).join(counts, "position", "left").fillna(0, ["n"])
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    room = F.lit(total // shards) + F.when(F.col("home") < total % shards, 1).otherwise(0)
    before = Window.partitionBy("home").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    ring = ring.withColumn("capacity", room).withColumn("taken", F.coalesce(F.sum("n").over(before), F.lit(0)))
    kept = F.greatest(F.lit(0), F.least(F.col("n"), F.col("capacity") - F.col("taken")))
    ring = cut_lineage(ring.withColumn("kept", kept).withColumn("over", F.col("n") - F.col("kept")))

    # A shard's free room is divided evenly among its virtual nodes.
    free = ring.groupBy("home").agg((F.first("capacity") - F.sum("kept")).alias("free"))
    nth = Window.partitionBy("node").orderBy("position")
    nodes = (
        ring.where("node is not null")
        .select("position", "node", (F.row_number().over(nth) - 1).alias("i"),
                F.count(F.lit(1)).over(Window.partitionBy("node")).alias("k"))
        .join(free, F.col("node") == F.col("home"))
        .select("position", "node", F.expr("(free * (i + 1)) div k - (free * i) div k").alias("room"))
    )
    flow = ring.select("position", "over").join(nodes, "position", "left").fillna(0, ["room"])

    # Start behind the position where the least is waiting: nothing passes it going clockwise.
    waiting = F.sum(F.col("over") - F.col("room")).over(Window.orderBy("position"))
    start = flow.select("position", waiting.alias("w")).agg(F.min_by("position", F.struct("w", "position"))).first()[0]
    flow = flow.withColumn("step", F.pmod(F.col("position") - F.lit(start + 1), F.lit(positions)))
    so_far = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    flow = flow.withColumn("over_at", F.coalesce(F.sum("over").over(so_far), F.lit(0))).withColumn(
        "room_at", F.coalesce(F.sum("room").over(so_far), F.lit(0))
    )

    # The j-th row without a place takes the j-th free one. Both lists are runs; cut them at
    # every boundary, and each part lies in one run of either list.
    none = F.lit(None)
    cuts = (
        flow.where("over > 0")
        .select(F.col("over_at").alias("at"), "position", F.col("over_at").alias("began"), none.cast("int").alias("shard"))
        .unionByName(
            flow.where("room > 0").select(
                F.col("room_at").alias("at"), none.cast("long").alias("position"),
                none.cast("long").alias("began"), F.col("node").alias("shard"),
            )
        )
        .groupBy("at")
        .agg(F.max("position").alias("position"), F.max("began").alias("began"), F.max("shard").alias("shard"))
    )
    along = Window.orderBy("at")
    moved_total = flow.agg(F.coalesce(F.sum("over"), F.lit(0))).first()[0]
    moved = cuts.select(
        "at",
        F.coalesce(F.lead("at").over(along), F.lit(moved_total)).alias("end"),
        *[F.last(c, True).over(along).alias(c) for c in ("position", "began", "shard")],
    )
    moved = moved.join(ring.select("position", "kept"), "position").select(
        "position",
        (F.col("kept") + F.col("at") - F.col("began")).alias("low"),
        (F.col("kept") + F.col("end") - F.col("began")).alias("high"),
        "shard",
    )
    parts = (
        ring.where("kept > 0")
        .select("position", F.lit(0).cast("long").alias("low"), F.col("kept").alias("high"), F.col("home").alias("shard"))
        .unionByName(moved)
    )
    filled = Window.partitionBy("shard").orderBy("position", "low").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("first_slot", F.coalesce(F.sum(F.col("high") - F.col("low")).over(filled), F.lit(0)))


@tidy
def shard_documents(
    docs: DataFrame, shards: int = 24, virtual_nodes: int = 64, positions: int = 8192
) -> DataFrame:
    """Place every row of ``docs`` in one of ``shards`` shards whose row counts differ by one at most.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id, size`` (UTF-8 bytes of the text plus 8; a null text has no bytes),
    ``text_crc32`` (0 for a null text), ``home`` (the shard the ring names first), ``shard`` and
    ``slot`` (0, 1, ... without gaps in each shard). Repeated rows each have a slot of their
    own. No rows give no rows.
    """
    text = F.coalesce(F.encode(F.col("text"), "UTF-8"), F.lit(b""))
    rows = cut_lineage(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
        ).withColumn("position", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(positions)))
    )
    counts = rows.groupBy("position").agg(F.count(F.lit(1)).alias("n"))
    parts = ring_placement(counts, shards, virtual_nodes, positions)
    homes = ring_owners(docs.sparkSession, shards, virtual_nodes, positions).select("position", "home")
    rank = F.row_number().over(Window.partitionBy("position").orderBy("doc_id", "text_crc32", "size")) - 1
    return (
        rows.withColumn("rank", rank)
        .join(F.broadcast(parts.join(homes, "position")), "position")  # bounded by the ring's positions
        .where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
        .select(
            "doc_id", "size", "text_crc32", "home", "shard",
            (F.col("first_slot") + F.col("rank") - F.col("low")).alias("slot"),
        )
    )
