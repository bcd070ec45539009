"""Mix document sources to target shares with equal blocks of words.

Sources get whole numbers of blocks by Sainte-Laguë's highest quotients, and each source's blocks
are dealt over its shards in the same way. Within a shard the documents lie end to end in a seeded
random order, cut into blocks; the mix takes the first blocks of that order and starts again at the
front when a source is taken more than once. No step gathers a source in one task: a source is cut
into ``shards`` parts by a hash of the document id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.common import read
from reelstat.session import checkpointed

WORD = r"[^\\x20\\x09-\\x0D]+"


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.expr(f"regexp_count({text}, '{WORD}')"), F.lit(0)).cast("long")


def apportion(parties: DataFrame, within: list[str], party: list[str], votes: str, seats: str) -> DataFrame:
    """Share ``seats`` among the parties of each group by highest quotients votes / (2k - 1).

    With V votes, S seats and n parties, a party's seats lie within half a seat of its exact share
    times 1 +- n / 2S. Seats below that range are certain, so only about 3n quotients are ranked.
    Ties go to the party that sorts first. Groups without votes get no seats.
    """
    group = Window.partitionBy(*(within or [F.lit(0)]))
    share = F.col(seats) * F.col(votes) / F.sum(votes).over(group)
    slack = F.count(F.lit(1)).over(group) / (2 * F.col(seats))
    ranged = parties.where((F.col(votes) > 0) & (F.col(seats) > 0)).withColumns({
        "sure": F.greatest(F.lit(0), F.ceil(share * (1 - slack) - 0.5) - 1),
        "most": F.floor(share * (1 + slack) + 0.5) + 1,
    })
    ranged = ranged.withColumn("open", F.col(seats) - F.sum("sure").over(group))
    seat = ranged.select(*within, *party, "sure", "open", votes,
                         F.explode(F.expr("sequence(sure + 1, most)")).alias("k"))
    order = group.orderBy(F.desc(F.col(votes) / (2 * F.col("k") - 1)), *party)
    return (seat.withColumn("won", (F.row_number().over(order) <= F.col("open")).cast("long"))
            .groupBy(*within, *party).agg((F.first("sure") + F.sum("won")).cast("long").alias("quota")))


def source_targets(sources: DataFrame, weights: list[int], most_repeats: int) -> DataFrame:
    """Add each source's target: all words shared by weight, none above its size times ``most_repeats``.

    Sorted by how soon a source reaches its limit, the level per unit of weight follows from two
    running sums. ``sources`` has one row per source, with the columns source_key and source_size.
    """
    every = Window.partitionBy()
    ranked = sources.withColumn("rank", F.row_number().over(Window.orderBy("source_key")))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") - 1) % len(weights) + 1)
    ranked = ranked.select("source_key", "source_size", weight.cast("double").alias("weight"),
                           (most_repeats * F.col("source_size")).cast("double").alias("limit"))
    before = Window.orderBy(F.col("limit") / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shared_by = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    ranked = ranked.withColumn("level", left / shared_by)
    free = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return ranked.withColumn("level", F.max(free).over(every)).select(
        "source_key", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def deal_words(shard_sizes: DataFrame, weights: list[int], most_repeats: int, block_words: int) -> DataFrame:
    """Add source_size, target and words, what the mix takes from each shard, to source_key, shard and shard_size.

    Blocks of ``block_words`` words go to the sources by highest quotients, and from each source to its shards.
    """
    sources = shard_sizes.groupBy("source_key").agg(F.sum("shard_size").alias("source_size"))
    targets = source_targets(sources, weights, most_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    quotas = apportion(targets.withColumn("blocks", blocks), [], ["source_key"], "target", "blocks")
    targets = targets.join(quotas, "source_key", "left").withColumn("quota", F.coalesce("quota", F.lit(0)))
    parts = shard_sizes.join(targets, "source_key")
    dealt = apportion(parts.withColumnRenamed("quota", "seats"), ["source_key"], ["shard"], "shard_size", "seats")
    words = F.least(F.coalesce("quota", F.lit(0)) * block_words, F.col("shard_size") * most_repeats)
    return (parts.drop("quota").join(dealt, ["source_key", "shard"], "left")
            .select("source_key", "shard", "shard_size", "source_size", "target", words.alias("words")))


def mix_sources(docs: DataFrame, weights: list[int] | None = None, most_repeats: int = 3,
                block_words: int = 16, shards: int = 1024, seed: int = 17) -> DataFrame:
    """Return doc_id, size, source_size, target and taken for every document.

    ``docs`` has doc_id, text and source. Sources in code point order, null last, weigh
    ``weights`` in turn (1, 2, 3 by default) and share as many words as all documents hold. ``taken``
    counts the words that the mix takes from a document, repeats included, at most ``most_repeats``
    times its size. Null and empty texts have size 0 and are never taken. Repeated rows count each.
    The same rows and seed give the same mix, whatever the partitioning.
    """
    key = F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), "source"))
    sized = checkpointed(docs.select(
        "doc_id", word_count("text").alias("size"), key.alias("source_key"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(shards)).alias("shard")))
    parts = deal_words(sized.groupBy("source_key", "shard").agg(F.sum("size").alias("shard_size")), weights or [1, 2, 3],
                       most_repeats, block_words)
    order = (Window.partitionBy("source_key", "shard")
             .orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
             .rowsBetween(Window.unboundedPreceding, 0))
    placed = sized.withColumn("start", F.sum("size").over(order) - F.col("size"))
    rounds = F.when(F.col("shard_size") > 0, F.expr("words div shard_size")).otherwise(0)
    rest = F.col("words") - rounds * F.col("shard_size")
    last_round = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    return placed.join(parts, ["source_key", "shard"]).select(
        "doc_id", "size", "source_size", "target", (rounds * F.col("size") + last_round).cast("long").alias("taken"))


def take_documents(docs: DataFrame, weights: list[int] | None = None, most_repeats: int = 3,
                   block_words: int = 16, shard_words: int = 4_000_000, seed: int = 17) -> DataFrame:
    """The mix as whole documents: the rows of ``docs`` (doc_id, text, source, ...), each as often as the mix takes it.

    Sources have the targets of ``mix_sources``, dealt as blocks to their shards. A source has one shard for every
    ``shard_words`` words. In a shard the documents lie end to end in a seeded order; the mix goes round it until
    the shard's words are taken, and takes a document in the last round if its middle is reached. So a source
    misses its target by at most half a document for each shard. Rows with the same id, text and source are taken
    together. Texts without words are never taken.
    """
    key = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))
    keyed = docs.withColumn("mix version", F.xxhash64("text", key))
    sized = checkpointed(keyed.select("doc_id", F.col("mix version").alias("version"), key.alias("source_key"), word_count("text").alias("size"))
                         .groupBy("doc_id", "version", "source_key").agg(F.sum("size").alias("size")).where("size > 0"))
    shards = sized.groupBy("source_key").agg(F.ceil(F.sum("size") / shard_words).alias("shards"))
    sized = sized.join(shards, "source_key").withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "version"), "shards"))
    parts = deal_words(sized.groupBy("source_key", "shard").agg(F.sum("size").alias("shard_size")), weights or [1, 2, 3],
                       most_repeats, block_words)
    order = (Window.partitionBy("source_key", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id", "version"), "doc_id", "version")
             .rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("end") - F.col("size") / 2
    rounds = F.expr("words div shard_size")
    last_round = (middle < F.col("words") - rounds * F.col("shard_size")).cast("int")
    times = (sized.withColumn("end", F.sum("size").over(order)).join(parts, ["source_key", "shard"])
             .select(F.col("doc_id").alias("taken_id"), "version", (rounds + last_round).cast("int").alias("times")).where("times > 0"))
    return (keyed.join(times, keyed["doc_id"].eqNullSafe(times["taken_id"]) & (keyed["mix version"] == times["version"]))
            .withColumn("mix round", F.explode(F.sequence(F.lit(1), times["times"]))).select(*[keyed[c] for c in docs.columns]))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mix_sources(read(spark, data_dir, "documents", "doc_id", "text", "source"))
