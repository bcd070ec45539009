"""A text corpus pipeline: quality filter, line dedup, near-duplicates, source mix, tokens.

Each stage takes (spark, docs, data_dir), works on all rows that the stage before it kept, and returns
the columns of documents; the last one returns token ids. Between stages the rows are written as
Parquet, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import line_dedup, quality, simhash_dedup, source_mix, tokens
from reelstat.llm.common import read
from reelstat.session import scratch_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier scores 0.3 or more; nulls count as empty texts."""
    model = quality.fit_quality(quality.quality_labels(docs, read(spark, data_dir, "labels", "doc_id", "quality")))
    return quality.score_quality(docs, model, COLUMNS).where("score >= 0.3").select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages that earlier documents have; documents that lose all their text go."""
    cleaned = line_dedup.delete_repeated_lines(docs.select(*COLUMNS))
    return (cleaned.where("lines_deleted = 0 or text != ''")
            .withColumn("n_chars", F.when(F.col("lines_deleted") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
            .select(*COLUMNS))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document, by doc_id, of each group of near-duplicates (runs of 4 words, 4 bits).

    Rows without a doc_id, and different texts that share one, are documents of their own.
    """
    return simhash_dedup.first_of_each_group(docs.select(*COLUMNS), words=4, radius=4)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them, whole; small sources repeat up to three times."""
    return source_mix.take_documents(docs.select(*COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, pieces, n_pieces and exact (decoding gives the text again) for every document."""
    return tokens.encode_and_check(docs, tokens.default_model())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_passages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("source mix", mix),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents of ``data_dir``; their results stay in the shared checkpoint folder."""
    folder = scratch_dir(spark, "corpus")
    docs = read(spark, data_dir, "documents", *COLUMNS)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
