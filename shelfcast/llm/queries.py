"""Predefined queries over the ``documents``, ``labels``, ``embeddings`` and ``pages`` tables in a data directory.

Each query applies one operator to a full table and returns its row-level results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, monotonically_increasing_id

from shelfcast.llm.bpe import Tokenizer, encode_documents
from shelfcast.llm.extraction import extract_main_text
from shelfcast.llm.jaccard import similarity_classes
from shelfcast.llm.language import LanguageIdentifier
from shelfcast.llm.mixing import cyclic_weights, mix_sources, plan_mix, word_count
from shelfcast.llm.multi_index import MultiIndex
from shelfcast.llm.quality import evaluate_quality, fit_profiles
from shelfcast.llm.repeats import find_repeats
from shelfcast.llm.templates import infer_templates
from shelfcast.llm.toxicity import ToxicityModel
from shelfcast.sources.tables import table_path


def standard_mix(documents: DataFrame, keep_skipped: bool = False) -> DataFrame:
    """Resample to 150% of the total word count, with source weights cycling 3, 1, 2 and at most two copies per row."""
    plan = plan_mix(
        documents, word_count(), cyclic_weights([3, 1, 2]), total=1.5, max_rate=2
    )
    return mix_sources(documents, word_count(), plan, keep_skipped=keep_skipped)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, with its source's size and target."""
    documents = _read_table(spark, data_dir, "documents").withColumn(
        "row_no", monotonically_increasing_id()
    )
    copies = standard_mix(documents, keep_skipped=True).groupBy(
        "row_no", "doc_id", "size", "source_size", "target"
    )
    return copies.agg(
        expr("size * count(copy_no) AS taken"), expr("count(copy_no) AS n_copies")
    ).drop("row_no")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity of at least 0.8 on five-word shingles."""
    return similarity_classes(_read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    documents = _read_table(spark, data_dir, "documents")
    encoded = encode_documents(
        documents, Tokenizer.from_rank_file(), packed_as="<u4", decode_again=True
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify at a threshold of 0.7. A third are ``held_out`` from training."""
    documents = _read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = ToxicityModel.fit(
        documents, _read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = expr("int(score >= 0.7D) AS predicted")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth id, with the measured recall."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    result = MultiIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )
    return result.neighbours.withColumn("measured_recall", lit(result.recall))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its host's template boilerplate."""
    pages = _read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, infer_templates(pages)).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats 50-byte substrings of earlier documents, with a digest of the rest."""
    return find_repeats(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, distances from the nearest language profile, and ``kept`` flag."""
    documents = _read_table(spark, data_dir, "documents")
    return evaluate_quality(
        documents.select("doc_id", "text"), fit_profiles(documents)
    ).drop("text")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    documents = _read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    identifier = LanguageIdentifier.fit(documents.filter("NOT held_out"))
    return identifier.identify(documents.select("doc_id", "held_out", "text")).drop(
        "text"
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
