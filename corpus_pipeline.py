"""From raw documents to token ids for training, in five stages.

    from corpus_pipeline import run
    run(spark, "/path/to/tables").write.parquet("/path/to/tokens")

The folder holds `documents` and `labels` as Parquet. Every stage is stored
before the next one starts, so a stage never repeats the work of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.credentials import redact_secrets
from ledgerline.llm.jobs import LABELLED_ROWS, labelled_documents
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.piece_encoding import PieceEncoder, encode_texts, model_path
from ledgerline.llm.quality import learn_quality, quality_score
from ledgerline.session import materialize, passing_tables
from ledgerline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below one half."""
    model = learn_quality(labelled_documents(docs, read_table(spark, sf_dir, "labels"), LABELLED_ROWS))
    return docs.where(quality_score(model, F.col("text")) >= 0.5)


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("not kept").hint("merge"), "doc_id", "left_anti")


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secret values in texts by their kind; other texts stay as they are."""
    return docs.withColumn("text", redact_secrets(F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until sources have their target shares of all words."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode texts to piece ids, each document ending with an end id."""
    ids = encode_texts(PieceEncoder.load(model_path()), F.col("text"))
    return docs.select("doc_id", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_first_of_near_duplicates),
    ("secret scan", blank_secrets),
    ("source mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`: doc_id, source, ids and n_tokens of the mixed corpus."""
    docs = read_table(spark, sf_dir, "documents")
    with passing_tables(spark):  # only the last stage's result stays
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), passing=name != STAGES[-1][0])
    return docs
