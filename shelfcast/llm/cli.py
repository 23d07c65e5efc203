"""Run one corpus operator on Parquet tables. Outputs and models are written to directories that must not exist yet."""

from __future__ import annotations

import json
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from inspect import signature

from pyspark.sql import SparkSession

from shelfcast.llm import token_files
from shelfcast.llm.bpe import Tokenizer, encode_documents
from shelfcast.llm.extraction import extract_main_text
from shelfcast.llm.jaccard import JaccardSettings, drop_near_duplicates
from shelfcast.llm.language import LanguageIdentifier
from shelfcast.llm.mixing import mix_sources, named_weights, plan_mix, word_count
from shelfcast.llm.multi_index import IndexSettings, MultiIndex
from shelfcast.llm.quality import (
    evaluate_quality,
    fit_profiles,
    load_profiles,
    save_profiles,
)
from shelfcast.llm.repeats import RepeatSettings, remove_repeats
from shelfcast.llm.templates import infer_templates
from shelfcast.llm.token_files import TokenFormat
from shelfcast.llm.toxicity import FtrlSettings, ToxicityModel
from shelfcast.session import session_builder

Command = Callable[..., None]

COMMANDS: dict[str, Command] = {}


def command(run: Command) -> Command:
    """Register a command. Its parameters after the session become options, required unless they have a default."""
    COMMANDS[run.__name__.replace("_", "-")] = run
    return run


@command
def extract(spark: SparkSession, pages: str, output: str) -> None:
    """Replace each page's HTML with its extracted article text."""
    pages_df = spark.read.parquet(pages)
    extract_main_text(pages_df, infer_templates(pages_df)).write.parquet(output)


@command
def fit_languages(spark: SparkSession, documents: str, model: str) -> None:
    """Train a character-level model for each language."""
    LanguageIdentifier.fit(spark.read.parquet(documents)).save(spark, model)


@command
def tag_languages(spark: SparkSession, documents: str, model: str, output: str) -> None:
    """Add the predicted language and a rejection flag to each document."""
    LanguageIdentifier.load(spark, model).identify(
        spark.read.parquet(documents)
    ).write.parquet(output)


@command
def fit_quality(spark: SparkSession, documents: str, model: str) -> None:
    """Fit a profile of typical character classes and common words for each language."""
    save_profiles(spark, model, fit_profiles(spark.read.parquet(documents)))


@command
def tag_quality(spark: SparkSession, documents: str, model: str, output: str) -> None:
    """Add quality metrics and a pass/fail flag to each document."""
    evaluate_quality(
        spark.read.parquet(documents), load_profiles(spark, model)
    ).write.parquet(output)


@command
def fit_toxicity(
    spark: SparkSession,
    documents: str,
    labels: str,
    model: str,
    max_examples: int = FtrlSettings.max_examples,
) -> None:
    """Train a toxicity classifier on the labelled documents."""
    settings = FtrlSettings(max_examples=max_examples)
    ToxicityModel.fit(
        spark.read.parquet(documents), spark.read.parquet(labels), settings
    ).save(spark, model)


@command
def tag_toxicity(spark: SparkSession, documents: str, model: str, output: str) -> None:
    """Add a toxicity score to each document."""
    ToxicityModel.load(spark, model).score(spark.read.parquet(documents)).write.parquet(
        output
    )


@command
def deduplicate(
    spark: SparkSession,
    documents: str,
    output: str,
    width: int = JaccardSettings.width,
    threshold: float = JaccardSettings.threshold,
) -> None:
    """Keep one document from each cluster of near duplicates."""
    drop_near_duplicates(
        spark.read.parquet(documents), JaccardSettings(width, threshold)
    ).write.parquet(output)


@command
def cut_repeats(
    spark: SparkSession,
    documents: str,
    output: str,
    window: int = RepeatSettings.window,
) -> None:
    """Remove passages that also occur in an earlier document."""
    remove_repeats(spark.read.parquet(documents), RepeatSettings(window)).write.parquet(
        output
    )


@command
def mix(
    spark: SparkSession,
    documents: str,
    weights: str,
    output: str,
    total: float = 1.0,
    max_rate: float = 2.0,
    seed: int = 0,
) -> None:
    """Resample documents to source weights such as '{"books": 3, "web": 1}'. Unlisted sources are dropped."""
    documents_df = spark.read.parquet(documents)
    plan = plan_mix(
        documents_df, word_count(), named_weights(json.loads(weights)), total, max_rate
    )
    mix_sources(documents_df, word_count(), plan, seed).write.parquet(output)


@command
def encode(
    spark: SparkSession,
    documents: str,
    output: str,
    rank_file: str = "",
    kind: str = TokenFormat.kind,
) -> None:
    """Write flat token files, using the first id after the vocabulary as the end-of-document token."""
    tokenizer = Tokenizer.from_rank_file(rank_file)
    encoded = encode_documents(spark.read.parquet(documents), tokenizer, packed_as=kind)
    token_files.write_token_files(
        encoded, output, TokenFormat(kind, tokenizer.n_tokens)
    )


@command
def count_tokens(
    spark: SparkSession,
    tokens: str,
    output: str,
    kind: str = TokenFormat.kind,
    separator: int = TokenFormat.separator,
) -> None:
    """List the start offset and length of each document in flat token files."""
    token_files.count_tokens(spark, tokens, TokenFormat(kind, separator)).write.parquet(
        output
    )


@command
def build_index(spark: SparkSession, embeddings: str, index: str) -> None:
    """Index vectors for nearest-neighbour search."""
    MultiIndex.build(spark.read.parquet(embeddings)).save(index)


@command
def search(
    spark: SparkSession,
    queries: str,
    index: str,
    output: str,
    k: int = 20,
    recall: float = IndexSettings.target_recall,
) -> None:
    """Find the top-k indexed vectors by inner product for each query."""
    vector_index = MultiIndex.load(spark, index, IndexSettings(target_recall=recall))
    vector_index.search(spark.read.parquet(queries), k).neighbours.write.parquet(output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = ArgumentParser(prog="shelfcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for param in list(signature(handler).parameters.values())[1:]:
            optional_kwargs = {
                "default": param.default,
                "type": type(param.default),
                "help": "default: %(default)r",
            }
            kwargs = (
                {"required": True} if param.default is param.empty else optional_kwargs
            )
            subparser.add_argument(f"--{param.name.replace('_', '-')}", **kwargs)
    options = vars(parser.parse_args(argv))
    name = options.pop("command")
    COMMANDS[name](
        SparkSession.getActiveSession()
        or session_builder(f"corpus {name}").getOrCreate(),
        **options,
    )
