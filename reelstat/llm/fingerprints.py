"""SimHash fingerprints and a search for all fingerprints within a Hamming radius.

Every term of a text votes on 64 bits with its hash, weighted by its length, since long words tell
more about a text than short ones. The votes are plain sums: each sum holds the counts of two bits,
in its lower and upper 32 bits, so 32 sums count all 64 and terms never leave the task that reads
their text.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.common import read, shuffle_partitions
from reelstat.session import checkpointed

RUN = 2047  # terms whose votes, with weights up to 16, fit into 15 bits, so that the highest quarter of a long never reaches its sign
FOUR = 0x0001000100010001  # the lowest bit of each quarter of a long
TWO = 0x0000FFFF0000FFFF  # every other quarter


def term_votes() -> list[Column]:
    """The sums to aggregate over a run of terms: 16 times four bit votes, and the total weight.

    Reads the columns hashed and weight. Weights are 1 to 16, so whole texts may have 134 million terms.
    """
    votes = [F.expr(f"sum((shiftrightunsigned(hashed, {i}) & {FOUR}L) * weight) as q{i}") for i in range(16)]
    return [*votes, F.sum("weight").alias("weight")]


def run_votes() -> list[Column]:
    """The sums to aggregate over the runs of a text: 32 times two bit votes, and the total weight."""
    votes = [F.expr(f"sum(shiftrightunsigned(q{i % 16}, {i // 16 * 16}) & {TWO}L) as v{i}") for i in range(32)]
    return [*votes, F.sum("weight").alias("weight")]


def signed_bits() -> Column:
    """The fingerprint from the sums of ``run_votes``: a bit is 1 if over half the weight voted so."""
    low = [f"if(2 * (v{i} & 4294967295L) > weight, shiftleft(1L, {i}), 0L)" for i in range(32)]
    high = [f"if(2 * shiftrightunsigned(v{i}, 32) > weight, shiftleft(1L, {i + 32}), 0L)" for i in range(32)]
    return F.expr(" | ".join(low + high))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64.0


def hex_text(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def block_tables(fingerprint: str, radius: int, blocks: int) -> Column:
    """Keys of the permuted tables: for each choice of ``blocks - radius`` blocks, their bits.

    Fingerprints within ``radius`` bits differ in at most ``radius`` blocks, so they agree in a table.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in kept)
             for kept in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.expr(f"array({', '.join(f'struct({t} as table, {fingerprint} & {m}L as bits)' for t, m in enumerate(signed))})")


def within_radius(fingerprints: DataFrame, queries: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """All pairs of distinct fingerprints (fingerprint, asked) within ``radius`` bits, asked being a query's.

    ``fingerprints`` has the column fingerprint; ``queries`` has query_id and fingerprint. Equal
    fingerprints are searched once; joined with both tables, the pairs give every document near every
    query. Each pair also has query_id and queries: the smallest id and the number of queries with ``asked``.
    """
    keys = lambda column: F.explode(block_tables(column, radius, blocks)).alias("key")
    wanted = (queries.where("fingerprint is not null").groupBy(F.col("fingerprint").alias("asked"))
              .agg(F.min("query_id").alias("query_id"), F.count(F.lit(1)).alias("queries")))
    wanted = wanted.select("*", keys("asked")).select("asked", "query_id", "queries", "key.*")
    stored = fingerprints.where("fingerprint is not null").select("fingerprint").distinct()
    stored = stored.select("fingerprint", keys("fingerprint")).select("fingerprint", "key.*")
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("asked"))) <= radius
    return stored.join(wanted, ["table", "bits"]).where(near).select("fingerprint", "asked", "query_id", "queries").distinct()


def with_next_document(docs: DataFrame, groups: int) -> DataFrame:
    """Put each document beside the next one by doc_id; the first follows the last.

    Ids are cut into ranges of about equal row counts. The document that opens a range also stands
    at the end of the range before it, marked as a guest, so each range can be ordered by itself.
    Returns range, place, guest, doc_id, text and next_text. Documents with a null id come first,
    those with equal ids are in the order of their texts.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("sort_id"), "doc_id",
                       F.coalesce("text", F.lit("")).alias("text"))
    cuts = docs.agg(F.min("sort_id").alias("first"),
                    F.expr(f"percentile_approx(sort_id, array({','.join(f'{i / groups}D' for i in range(1, groups))}))")
                    .alias("cuts")).first()
    bounds = sorted({cuts["first"], *(cuts["cuts"] or [])} - {None}) or [0]
    step = max(1, round(len(bounds) ** 0.5))  # ranges are found in two steps, as in a shallow tree
    ids = lambda values: F.from_json(F.lit(str(values)), "array<long>")
    below = lambda values: F.size(F.filter(values, lambda b: b <= F.col("sort_id")))
    page = docs.withColumn("page", below(ids(bounds[::step])) - 1)
    ranged = page.withColumn("range", F.col("page") * step + below(F.slice(ids(bounds), F.col("page") * step + 1, F.lit(step))) - 1)
    own = F.struct(F.col("range"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(F.col("range") - 1, F.lit(len(bounds))).alias("range"), F.lit(True).alias("guest"))
    opens = F.element_at(ids(bounds), F.col("range") + 1) == F.col("sort_id")
    placed = ranged.select("sort_id", "doc_id", "text", F.explode(
        F.when(opens, F.array(own, before)).otherwise(F.array(own))).alias("at")).select("at.*", "sort_id", "doc_id", "text")
    order = Window.partitionBy("range").orderBy("guest", "sort_id", "text")
    return placed.select("range", F.row_number().over(order).alias("place"), "guest", "doc_id", "text",
                         F.coalesce(F.lead("text").over(order), F.lit("")).alias("next_text"))


def fingerprint_edits(docs: DataFrame, radius: int = 3, query_every: int = 50) -> DataFrame:
    """Fingerprint every text, and again after its last half gave way to the next document's start.

    ``docs`` has doc_id and text. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (shares of equal bits with the edited text's and
    the next document's fingerprint), near_query and near_queries: of the documents with a doc_id
    divisible by ``query_every`` and a fingerprint within ``radius`` bits, the smallest id, if any, and
    the number. ``within_radius`` lists them all. Null texts count as empty; texts without a term have fingerprint zero. Repeated rows are returned each.
    """
    n, half = F.length("text"), F.expr("length(text) div 2")
    edited = F.concat(F.expr("left(text, length(text) - length(text) div 2)"), F.substring(F.col("next_text"), F.lit(1), half))
    pairs = with_next_document(docs, 4 * shuffle_partitions(docs)).select(
        "range", "place", "guest", "doc_id", n.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    texts = pairs.select(
        "range", "place", "guest", "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        F.explode(F.array(F.struct(F.lit(0).alias("version"), F.col("text").alias("body")),
                          F.struct(F.lit(1).alias("version"), F.col("edited").alias("body")))).alias("t"))
    # only the first term carries what belongs to the document, so the others have short keys
    about, text = ["guest", "doc_id", "n_chars", "edited_sha256"], ["range", "place", "version"]
    terms = texts.select("*", "t.version", F.posexplode(F.split("t.body", "[ \\t-\\r]+")).alias("at", "term"))
    terms = terms.select(*text, F.expr(f"at div {RUN}").alias("run"), F.xxhash64("term").alias("hashed"),
                         F.expr("if(length(term) > 0, greatest(1, least(16, length(term) - 2)), 0)").cast("long").alias("weight"),
                         *[F.when(F.col("at") == 0, F.col(c)).alias(c) for c in about])
    runs = terms.groupBy(*text, "run", *about).agg(*term_votes())
    prints = runs.groupBy(*text).agg(*run_votes(), *[F.max(c).alias(c) for c in about])
    prints = prints.select(*text, *about, signed_bits().alias("bits"))
    of = lambda version: F.max(F.when(F.col("version") == version, F.col("bits")))
    both = prints.groupBy("range", "place", *about).agg(of(0).alias("fingerprint"), of(1).alias("edited_fingerprint"))
    order = Window.partitionBy("range").orderBy("place")
    done = checkpointed(both.withColumn("next", F.coalesce(F.lead("fingerprint").over(order), "fingerprint"))
                        .where("not guest"))
    queries = done.where(F.col("doc_id") % query_every == 0).select(F.col("doc_id").alias("query_id"), "fingerprint")
    near = (within_radius(done, queries, radius).groupBy("fingerprint")
            .agg(F.min("query_id").alias("near_query"), F.sum("queries").alias("near_queries")))
    return done.join(near, "fingerprint", "left").select(
        "doc_id", "n_chars", "edited_sha256", hex_text(F.col("fingerprint")).alias("fingerprint"),
        hex_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"), "near_query",
        F.coalesce("near_queries", F.lit(0)).alias("near_queries"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_edits(read(spark, data_dir, "documents", "doc_id", "text"))
