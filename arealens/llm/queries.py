"""The operators applied to whole tables, each returning its result per document or vector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.llm import (
    chat,
    decontamination,
    language,
    licenses,
    lines,
    minhash,
    negatives,
    pieces,
    quality,
    repeats,
    toxicity,
    trie,
    vectors,
)
from arealens.llm.stages import stored


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on five-word shingles, similarity 0.75 or more."""
    return minhash.near_duplicates(_table(spark, root, "documents"))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    cut = repeats.without_repeats(_table(spark, root, "documents"))
    return cut.select(
        "row.doc_id",
        (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in ``benchmark``, in windows of 13 words."""
    hits = decontamination.benchmark_hits(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return hits.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the languages of four fifths of them."""
    documents = _table(spark, root, "documents")
    model = language.train(documents.filter(~language.held_out()))
    found = language.predict(documents.select("doc_id", "text"), model)
    return found.select("row.doc_id", "lang_pred", "score", "ambiguous").select(
        "doc_id", language.held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation that no longer one continues, as one chat text."""
    return chat.format_conversations(_table(spark, root, "conversations"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the later copies of repeated line runs; emptied ones stay, empty."""
    return lines.without_repeated_lines(_table(spark, root, "documents"), drop_emptied=False)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labelled ones."""
    documents, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = toxicity.train(documents, labels.filter(~language.held_out()))
    return toxicity.score(documents.select("doc_id", "text"), model).select(
        "row.doc_id", language.held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def encoded_documents(documents: DataFrame) -> DataFrame:
    """Piece ids of every text, and whether decoding them gives the same text back.

    The ids are stored before they are decoded, so a task runs one Python worker, not two. A digest
    stands for the text, which need not be stored with them.
    """
    encoded = pieces.encode(documents.select("doc_id", "text")).select("row.doc_id", F.sha2("row.text", 256).alias("said"), "ids")
    restored = pieces.decode(stored(encoded, "pieces"))
    return restored.select(
        "row.doc_id",
        F.coalesce(F.size("row.ids"), F.lit(0)).cast("long").alias("n_pieces"),
        "row.ids",
        F.sha2("text", 256).eqNullSafe(F.col("row.said")).alias("restored"),
    )


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document."""
    return encoded_documents(_table(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of ``embeddings``, with a cosine of 0.95 or more."""
    return vectors.near_duplicates(_table(spark, root, "embeddings"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The perplexity of every document under a model of those labelled good, and the verdict."""
    return quality.classify(_table(spark, root, "documents"), _table(spark, root, "labels").filter("quality = 1"))


def conversation_prefixes(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """Every prefix that conversations share or end with, and a digest of those that end there."""
    tree = trie.prefix_trie(conversations, ids)
    return tree.nodes.join(trie.end_digests(tree.ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector."""
    return negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


# Wordings whose exact places are counted apart.
COUNTED_NOTICES = ["under the mit license", "apache license version 2", "cc by nc"]


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document, and where the three most common wordings stand word for word."""
    found = licenses.license_notices(_table(spark, root, "documents").select("doc_id", "text"))
    exact = F.filter("found", lambda f: (f["errors"] == 0) & f["notice"].isin(COUNTED_NOTICES))
    return found.withColumn("exact", exact).select(
        "row.doc_id",
        "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min("exact.word").alias("first_word"),
        F.array_max("exact.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("exact.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct("found.label")), ",").alias("labels"),
        F.coalesce(F.array_max("found.score"), F.lit(0.0)).alias("score"),
    )
