"""Jobs over the documents, embeddings and conversations of a corpus folder.

Each is a function (spark, folder of Parquet tables) -> DataFrame that applies
one operator to a whole table and returns compact results, with digests in
place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import mixing
from ledgerline.llm.chat import format_conversations, learned_text, read_turns
from ledgerline.llm.credentials import GUESSED, secret_spans
from ledgerline.llm.host_rules import COUNTS, REPETITIVE, SHORT, judge_by_host
from ledgerline.llm.languages import infer_languages, learn_languages
from ledgerline.llm.near_duplicates import Similarity, near_duplicates
from ledgerline.llm.piece_encoding import PieceEncoder, encode_and_decode, model_path
from ledgerline.llm.quality import learn_quality, quality_score
from ledgerline.llm.repeated_passages import remove_held_passages
from ledgerline.llm.texts import id_remainder
from ledgerline.llm.top_vectors import top_vectors
from ledgerline.llm.vector_links import link_vectors
from ledgerline.session import materialize
from ledgerline.sources.tables import read_table

# Labelled documents that the quality classifier learns from, at most.
LABELLED_ROWS = 6000


def digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The main language of every document, learned from the labelled documents of three folds of four."""
    documents = read_table(spark, tables, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = learn_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), infer_languages(model, F.col("text")).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), "found.languages"
    )


def labelled_documents(documents: DataFrame, labels: DataFrame, most_rows: int) -> DataFrame:
    """Up to `most_rows` labelled documents outside the held-out fold, with their quality.

    The bound makes the labels small enough to meet the texts where those lie.
    """
    learn = labels.where((id_remainder(F.col("doc_id"), 3) != 1) & F.col("quality").isNotNull())
    some = learn.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    return documents.select("doc_id", "text").join(F.broadcast(some), "doc_id")


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learned from the labels of two folds of three."""
    documents = read_table(spark, tables, "documents")
    model = learn_quality(labelled_documents(documents, read_table(spark, tables, "labels"), LABELLED_ROWS))
    scored = documents.select(
        "doc_id",
        (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out"),
        quality_score(model, F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def scan_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts by form, a digest of those spans, and all spans, with guessed passwords."""
    found = read_table(spark, tables, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    forms = F.filter("found", lambda s: s["kind"] != GUESSED)

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        digest(written(forms)).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document to piece ids and decode them again: token counts and digests of both."""
    encoder = PieceEncoder.load(model_path())
    both = encode_and_decode(encoder, F.col("text"))
    return read_table(spark, tables, "documents").select("doc_id", both.alias("both")).select(
        "doc_id",
        F.size("both.ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("both.ids").cast("array<string>"), " ")).alias("ids_sha256"),
        digest(F.col("both.decoded")).alias("decoded_sha256"),
    )


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all documents to source weights 5, 2, 1: how many words the mix takes of each document."""
    documents = read_table(spark, tables, "documents")
    sized = materialize(
        documents.select(
            "doc_id",
            "source",
            mixing.word_count(F.col("text")).alias("size"),
            mixing.document_hash(F.col("doc_id"), F.col("text")).alias("hash"),
        )
    )
    plan = mixing.mixing_plan(sized, mixing.MixingRule())
    mixed = mixing.with_copies(sized, plan, F.col("source"), F.col("hash"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of their turns and of the text that training learns."""
    read = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    learned = learned_text(F.col("formatted"), F.col("loss_spans"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        digest(learned).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def search_top_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 vectors with the largest integer inner product for every 20th vector."""
    embeddings = read_table(spark, tables, "embeddings")
    return top_vectors(embeddings, embeddings.where("vec_id % 20 = 0"))


def link_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate embeddings of equal label, with cosine 0.93 or more: link counts and components."""
    return link_vectors(read_table(spark, tables, "embeddings"), 0.93)


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Documents whose sets of 4-word shingles have a Jaccard similarity of 0.8 or more, as components."""
    return near_duplicates(read_table(spark, tables, "documents"), Similarity(words=4, percent=80))


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove every 50-byte string that a document with a smaller id holds: counts and a digest of what is left."""
    cleaned = remove_held_passages(read_table(spark, tables, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def judge_documents_by_host(spark: SparkSession, tables: str) -> DataFrame:
    """Traits of every document, and whether it is kept: not short or repetitive, and from a host with few failures."""
    documents = read_table(spark, tables, "documents")
    judged = judge_by_host(documents, F.col("source")).withColumn("base_failed", F.expr(f"{SHORT} or {REPETITIVE}"))
    kept = ~F.col("base_failed") & F.col("host_kept")
    return judged.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "host_rate")
