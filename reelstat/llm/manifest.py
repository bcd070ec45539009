"""A Merkle manifest of a document table: digests that prove each row's content and place.

Every language has a tree over its documents by id, and one more tree joins the languages' roots. A
tampered document doesn't change its tree but starts a version of it: a new leaf and new ancestors, which share
every other node with the original. Trees are cut into aligned blocks. A task holds one block; the tops of
blocks are the leaves of the next tree up, and versions go on from there, so tasks stay small whatever
the number of documents.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.common import read
from reelstat.operators.ranking import global_rank
from reelstat.session import saved

HEIGHT = 10  # levels of a block, which so has up to 1,024 leaves


def digest(*parts: str) -> str:
    """SHA-256 of digests one after the other, as lowercase hex digits."""
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(columns: list[str], replaced: dict[str, Column] | None = None) -> Column:
    """SHA-256 of a row: each column as its length in bytes, a colon and its value, or '-' for null."""
    parts = []
    for name in columns:
        value = (replaced or {}).get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def block_levels(leaves: list[str], height: int) -> list[list[str]]:
    """The nodes of a block, leaves first, ``height`` levels above them; a node without a neighbour is hashed alone."""
    levels = [leaves]
    for _ in range(height):
        below = levels[-1]
        levels.append([digest(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """For each level below the top, the other node of the pair on the way up from leaf ``at``.

    A node on the left is marked '<', one on the right '>'; '' means that there is none.
    """
    way = []
    for nodes in levels[:-1]:
        other = at ^ 1
        way.append("" if other >= len(nodes) else f"<{nodes[other]}" if other < at else f">{nodes[other]}")
        at >>= 1
    return way


def copy_path(leaf: Column, way: Column) -> Column:
    """The root of the version that has ``leaf`` at the start of ``way``: only its ancestors are made anew."""
    return F.aggregate(way, leaf, lambda node, other: F.sha2(F.when(
        other.startswith("<"), F.concat(F.substring(other, 2, 64), node)).otherwise(F.concat(node, F.substring(other, 2, 64))), 256))


def in_blocks(nodes: DataFrame) -> DataFrame:
    """Add to nodes (tree, place, size of the tree, digest) their block and how many levels it has above them."""
    levels = F.when(F.col("size") == 1, 0).otherwise(F.length(F.bin(F.col("size") - 1)))
    return nodes.withColumns({"block": F.shiftright("place", HEIGHT), "levels": F.least(levels, F.lit(HEIGHT))})


def block_tops(nodes: DataFrame) -> DataFrame:
    """The top of every block, as nodes of the tree above."""
    def top(table: pa.Table) -> pa.Table:
        rows = table.sort_by("place")
        found = block_levels(rows.column("digest").to_pylist(), rows.column("levels")[0].as_py())[-1][0]
        return rows.slice(0, 1).select(["tree", "block", "size"]).append_column("digest", pa.array([found]))

    tops = in_blocks(nodes).groupBy("tree", "block").applyInArrow(top, "tree long, block long, size long, digest string")
    return saved(tops.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / (1 << HEIGHT)).alias("size"), "digest"),
                 "manifest-blocks")


def ways_up(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Return tree, place and way (see ``siblings``) for all nodes; ``above`` has the ways of their blocks' tops."""
    def descend(block: pa.Table, top: pa.Table) -> pa.Table:
        rows = block.sort_by("place")
        levels = block_levels(rows.column("digest").to_pylist(), rows.column("levels")[0].as_py())
        rest = top.column("way")[0].as_py()
        return rows.select(["tree", "place"]).append_column(
            "way", pa.array([siblings(levels, i) + rest for i in range(len(rows))], pa.list_(pa.string())))

    blocks = in_blocks(nodes).select("tree", "place", "digest", "block", "levels").groupBy("tree", "block")
    return blocks.cogroup(above.withColumnRenamed("place", "block").groupBy("tree", "block")).applyInArrow(
        descend, "tree long, place long, way array<string>")


def build_manifest(docs: DataFrame, columns: list[str], tree: str, order: str,
                   tampered: dict[str, Column] | None = None, when: Column | None = None) -> DataFrame:
    """Digest every row of ``docs`` over ``columns`` and prove it against the root of all rows.

    Rows with the same ``tree`` form one tree, in the order of ``order``, nulls first. Repeated rows are leaves
    of their own; rows that share only their ``order`` stand by digest. Returns ``order``, leaf, subroot (of the
    row's tree), root, proof (the siblings from the leaf to the root), and version_root: the root of the version
    in which this row alone has the ``tampered`` columns, if ``when`` holds for it.
    """
    leaves = saved(docs.select(
        F.col(order).alias("id"), F.col(tree).cast("string").alias("name"), leaf_digest(columns).alias("leaf"),
        F.when(F.lit(False) if when is None else when, leaf_digest(columns, tampered)).alias("changed"),
        F.monotonically_increasing_id().alias("copy")), "manifest-leaves")
    ranked = global_rank(leaves, [F.asc_nulls_first("name"), F.asc_nulls_first("id"), F.asc("leaf"), F.asc("copy")], "rank")
    by_name = Window.orderBy(F.asc_nulls_first("name"))  # one row for each tree
    trees = saved(leaves.groupBy("name").agg(F.count(F.lit(1)).alias("size")).select(
        "name", "size", (F.row_number().over(by_name) - 1).cast("long").alias("tree"),
        (F.sum("size").over(by_name) - F.col("size") + 1).alias("first")), "manifest-trees")
    placed = saved(ranked.join(trees, ranked["name"].eqNullSafe(trees["name"])).select(
        "id", "leaf", "changed", "tree", (F.col("rank") - F.col("first")).alias("place"), "size"), "manifest-places")

    stages = [placed.select("tree", "place", "size", F.col("leaf").alias("digest"))]
    joint = None  # the stage whose nodes are the roots of the trees
    while not stages[-1].isEmpty():
        tops = block_tops(stages[-1])
        if not tops.where("size > 1").isEmpty():
            stages.append(tops)
        elif joint is None:
            subroots, joint = tops.select("tree", F.col("digest").alias("subroot")), len(stages)
            stages.append(tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                      F.lit(trees.count()).cast("long").alias("size"), "digest"))
        else:
            break
    if joint is None:
        subroots, tops = placed.select("tree", F.col("leaf").alias("subroot")), stages[0]
    root = tops.select("digest").first()
    ways = tops.select("tree", "place", F.array().cast("array<string>").alias("way"))
    for number in reversed(range(len(stages))):
        ways = ways_up(stages[number], ways)
        if number == joint:
            ways = ways.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "way")
        if number:
            ways = saved(ways, "manifest-ways")
    proof = F.transform(F.filter("way", lambda other: other != ""), lambda other: F.substring(other, 2, 64))
    return placed.join(ways, ["tree", "place"]).join(subroots, "tree").select(
        F.col("id").alias(order), "leaf", "subroot", F.lit(root and root["digest"]).alias("root"), proof.alias("proof"),
        copy_path(F.coalesce("changed", "leaf"), F.col("way")).alias("version_root"))


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests and proofs of all documents, checked against rows of which a seventh claim one character more."""
    docs = read(spark, data_dir, "documents", "doc_id", "source", "lang", "n_chars", "text")
    whole = {"n_chars": F.col("n_chars").cast("long")}
    proved = build_manifest(docs.withColumns(whole), ["doc_id", "source", "lang", "n_chars", "text"], "lang", "doc_id",
                            {"n_chars": F.col("n_chars") + 1}, F.crc32(F.col("doc_id").cast("string")) % 7 == 0)
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
                         F.col("version_root").alias("folded_root"), (F.col("version_root") == F.col("root")).alias("verified"))
