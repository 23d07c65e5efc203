"""Build a deduplicated, mixed and tokenised training corpus from raw documents.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve their input
columns, which include ``doc_id, text, lang, source, n_chars``. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, length, struct, when

from shelfcast.llm.bpe import Tokenizer, encode_documents
from shelfcast.llm.jaccard import drop_near_duplicates
from shelfcast.llm.language import identify_out_of_fold
from shelfcast.llm.queries import standard_mix
from shelfcast.llm.repeats import remove_repeats
from shelfcast.llm.tables import unpack_row_struct
from shelfcast.session import session_builder
from shelfcast.sources.storage import new_work_path
from shelfcast.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language ID on the documents' own labels, drop rejected rows, and set ``lang`` to the prediction.

    Texts that are null or contain no letters are rejected, as is every text if no document has a label. Unlabelled
    documents are classified like any other, and duplicate rows are preserved.
    """
    predictions = identify_out_of_fold(
        docs.select("text", "lang", struct("*").alias("row"))
    )
    relabelled = col("row").withField("lang", col("lang_pred"))
    # Use explode instead of filter so that the optimizer does not evaluate the models twice.
    return unpack_row_struct(
        predictions.select(
            explode(when(~col("rejected"), array(relabelled))).alias("row")
        )
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id (nulls last) in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that also occur in a document with a smaller id, and recompute ``n_chars``.

    Documents whose entire text is removed are dropped. Null text becomes an empty string.
    """
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the standard source mix, emitting each row zero, one or two times. Copies keep their ``doc_id``.

    A null source is treated as its own source, and a null text has size 0.
    """
    mixed = standard_mix(
        docs.select("doc_id", "source", "text", struct("*").alias("document"))
    )
    return mixed.select("document.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, lang, source, n_tokens, token_ids`` for every row. A null or empty text has no tokens."""
    encoded = encode_documents(docs, Tokenizer.from_rank_file())
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_target_weights),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage is written as Parquet under ``output_dir`` (by default a new path in the shared work directory) and
    read back by the next stage. A stage's directory must not already exist.
    """
    output_dir = output_dir or new_work_path(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the final document and token counts per source."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the stages' tables")
    args = parser.parse_args()
    tokens = run(
        session_builder("corpus pipeline").getOrCreate(), args.data_dir, args.output
    )
    tokens.groupBy("source").agg(
        count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    ).show()


if __name__ == "__main__":
    main()
