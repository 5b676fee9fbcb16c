"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each row hashes to a place on the ring and belongs to the next virtual node clockwise. A shard takes
its own rows up to its load bound; the rest continue clockwise and fill the room that other shards'
virtual nodes have left. Bounds add up to the number of rows, so shard sizes differ by one at most,
and only rows that overflow leave the shard that the ring gives them.

The ring is settled on counts per ring place. Rows are shuffled once, by place, and only with
their ids, sizes and checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.tables import read_table, text_or_empty
from tallyline.session import checkpointed

SHARDS = 40
VIRTUAL_NODES = 64
#: Ring places are doubled until one holds about this many rows.
ROWS_PER_PLACE = 100_000
LEAST_PLACE_BITS = 16
ROW_OVERHEAD_BYTES = 16


def _place(hashed: str, bits: int):
    return F.shiftrightunsigned(F.col(hashed), 64 - bits)


def ring_owners(spark: SparkSession, shards: int, virtual_nodes: int, bits: int) -> DataFrame:
    """The shard that owns each ring place (``place``, ``shard``) and whether a node stands there."""
    nodes = (
        spark.range(shards * virtual_nodes)
        .select((F.col("id") % shards).cast("int").alias("node_shard"), F.xxhash64(F.lit("virtual node"), "id").alias("h"))
        .groupBy(_place("h", bits).alias("place"))
        .agg(F.min_by("node_shard", "h").alias("node_shard"))
    )
    clockwise = Window.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_node = nodes.agg(F.min_by("node_shard", "place").alias("first_shard"))
    return (
        spark.range(1 << bits).withColumnRenamed("id", "place")
        .join(nodes, "place", "left")
        .withColumn("next_shard", F.last("node_shard", ignorenulls=True).over(clockwise))
        .join(F.broadcast(first_node))  # one row: the node behind the last place
        .select("place", F.coalesce("next_shard", "first_shard").alias("shard"), F.col("node_shard").isNotNull().alias("is_node"))
    )


def settle_loads(counts: DataFrame, owners: DataFrame, shards: int) -> DataFrame:
    """Where the rows of each ring place go: (place, from_rank, to_rank, shard, first_slot).

    ``counts`` holds (place, n). The tables have a row per ring place or virtual node, not per
    document, so their running sums may be taken in order around the whole ring.
    """
    in_order = Window.orderBy("place")
    by_shard = Window.partitionBy("shard")
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    bound = F.floor(F.col("total") / shards) + F.when(F.col("shard") < F.col("total") % shards, 1).otherwise(0)
    room = F.greatest(F.lit(0), F.col("bound") - F.col("own"))
    homes = (
        owners.join(counts, "place", "left").fillna(0, ["n"])
        .withColumn("total", F.sum("n").over(Window.partitionBy()))
        .withColumn("bound", bound)
        .withColumn("own", F.sum("n").over(by_shard))
        .withColumn("earlier", F.coalesce(F.sum("n").over(before(by_shard.orderBy("place"))), F.lit(0)))
        .withColumn("stay", F.greatest(F.lit(0), F.least("n", F.col("bound") - F.col("earlier"))))
        .withColumn("nodes", F.sum(F.col("is_node").cast("long")).over(by_shard))
        .withColumn("node", F.sum(F.col("is_node").cast("long")).over(before(by_shard.orderBy("place"))))
        .withColumn("node", F.coalesce("node", F.lit(0)))
        .withColumn("leave", F.col("n") - F.col("stay"))
        .withColumn(
            "room",
            F.when(
                F.col("is_node"),
                F.floor(room * (F.col("node") + 1) / F.col("nodes")) - F.floor(room * F.col("node") / F.col("nodes")),
            ).otherwise(0),
        )
    )
    # Start the walk where the ring has most spare room behind it; no room is then met before its rows.
    surplus = homes.withColumn("surplus", F.sum(F.col("leave") - F.col("room")).over(in_order))
    walk = surplus.withColumn("start", F.min(F.struct("surplus", "place")).over(Window.partitionBy())["place"]).withColumn(
        "lap", (F.col("place") <= F.col("start")).cast("int")
    )
    from_start = before(Window.orderBy("lap", "place"))
    walk = walk.withColumns({
        "left_before": F.coalesce(F.sum("leave").over(from_start), F.lit(0)),
        "room_before": F.coalesce(F.sum("room").over(from_start), F.lit(0)),
        "all_left": F.sum("leave").over(Window.partitionBy()),
    })
    leaving = walk.where("leave > 0").select(
        F.col("left_before").alias("at"), F.struct("place", "stay", "left_before").alias("source"),
        F.lit(None).cast("int").alias("target"), "all_left",
    )
    taking = walk.where("room > 0").select(
        F.col("room_before").alias("at"), F.lit(None).cast("struct<place:bigint,stay:bigint,left_before:bigint>").alias("source"),
        F.col("shard").alias("target"), "all_left",
    )
    line = Window.orderBy("at")
    moved = (
        leaving.unionByName(taking).groupBy("at").agg(*[F.max(c).alias(c) for c in ("source", "target", "all_left")])
        .select(
            "at",
            F.last("source", ignorenulls=True).over(line).alias("source"),
            F.last("target", ignorenulls=True).over(line).alias("shard"),
            F.coalesce(F.lead("at").over(line), "all_left").alias("until"),
        )
        .withColumn("rank", F.col("at") - F.col("source.left_before") + F.col("source.stay"))
        .select(
            F.col("source.place").alias("place"), F.col("rank").alias("from_rank"),
            (F.col("rank") + F.col("until") - F.col("at")).alias("to_rank"), "shard",
        )
    )
    stay = homes.where("stay > 0").select("place", F.lit(0).cast("long").alias("from_rank"), F.col("stay").alias("to_rank"), "shard")
    slots = before(Window.partitionBy("shard").orderBy("place", "from_rank"))
    return stay.unionByName(moved).withColumn(
        "first_slot", F.coalesce(F.sum(F.col("to_rank") - F.col("from_rank")).over(slots), F.lit(0))
    )


def spread(rows: DataFrame, shards: int = SHARDS, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 within the shard) to the rows.

    ``rows`` has a column ``ring`` with a 64-bit hash. Rows with equal hashes are told apart by their
    order alone, so they may share a shard or not. An empty table stays empty.
    """
    spark = rows.sparkSession
    total = rows.count()
    bits = max(LEAST_PLACE_BITS, (total // ROWS_PER_PLACE).bit_length())
    placed = rows.withColumn("place", _place("ring", bits))
    counts = placed.groupBy("place").agg(F.count("*").alias("n"))
    settled = checkpointed(settle_loads(counts, ring_owners(spark, shards, virtual_nodes, bits), shards))
    in_place = Window.partitionBy("place").orderBy("ring")
    ranked = placed.withColumn("rank", F.row_number().over(in_place).cast("long") - 1)
    return (
        ranked.join(settled, "place")
        .where((F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
        .withColumn("slot", F.col("first_slot") + F.col("rank") - F.col("from_rank"))
        .select(*rows.columns, "shard", "slot")
    )


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document with its size, checksum, shard and slot, under the law ``rows``.

    Size is the UTF-8 length of the text and a fixed overhead; a null text counts as empty. The ring
    hash covers id and text, so repeated ids with different texts spread. ``grown_shard`` is null:
    with exact bounds, one more shard also lowers the bounds of the others.
    """
    text = text_or_empty().cast("binary")
    narrow = documents.select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
    ).withColumn("ring", F.xxhash64("doc_id", "text_crc32", "size"))
    return spread(checkpointed(narrow), shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document to one of 40 shards of equal row counts."""
    return shard_documents(read_table(spark, folder, "documents"))
