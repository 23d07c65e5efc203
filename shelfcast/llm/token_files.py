"""Write flat token files and count the tokens in each of their documents.

A token file is a sequence of fixed-width token ids with an end-of-document id after each document. It has no header or
index, so document boundaries are found by scanning for that id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelfcast.llm.arrays import list_column
from shelfcast.sources.storage import materialize
from shelfcast.sources.task_files import make_file_system_factory, to_file_system_path

BLOCK_TOKENS = 1 << 22

# The prefix scan has two levels: within each group of this many blocks, then across the groups of a file.
_BLOCKS_PER_SCAN_GROUP = 256
_BLOCKS_PER_TASK = 32


@dataclass(frozen=True)
class TokenFormat:
    """Token file format: the NumPy dtype of a token id, and the end-of-document id."""

    kind: str = "<u2"
    separator: int = 50256

    @property
    def separator_bytes(self) -> bytes:
        """The separator id in its on-disk encoding."""
        return np.array(self.separator, self.kind).tobytes()


def write_token_files(
    encoded_df: DataFrame, path: str, token_format: TokenFormat = TokenFormat()
) -> None:
    """Write packed ``token_ids`` to a new folder, one flat file per partition. Nulls become empty documents."""
    # The text writer emits each value's bytes unchanged, followed by the line separator, which can be arbitrary bytes.
    writer = encoded_df.select(col("token_ids").cast("string")).write.option(
        "encoding", "ISO-8859-1"
    )
    writer.text(
        path, compression="none", lineSep=token_format.separator_bytes.decode("latin-1")
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    token_format: TokenFormat = TokenFormat(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``file, doc_no, start, n_tokens, is_terminated`` for each document in the files at ``path``.

    ``doc_no`` is zero-based within each file, ``start`` is the offset of the first token, and ``n_tokens`` excludes the
    separator. Files are read once, in blocks, so documents can be any length and a single file can hold all the data.
    Consecutive separators delimit an empty document. Tokens after a file's last separator form an unterminated
    document. Trailing bytes that do not form a complete id are ignored, and an empty file or folder produces no rows.
    """
    blocks = materialize(
        _find_separators(spark, path, token_format, block_tokens), "separators"
    )
    blocks_with_carry = blocks.join(_compute_block_carry(blocks), ["file", "block_no"])
    # Only a block's first document can begin in an earlier block.
    terminated = blocks_with_carry.selectExpr(
        "file",
        "n_before",
        "open_start",
        "first_token",
        "posexplode(arrays_zip(starts, ends)) AS (no, span)",
    ).selectExpr(
        "file",
        "n_before + no AS doc_no",
        "if(no = 0, open_start, first_token + span.starts) AS start",
        "first_token + span.ends AS end",
        "true AS is_terminated",
    )
    unterminated = blocks_with_carry.filter(
        "first_token + n_block_tokens = n_file_tokens"
    ).selectExpr(
        "file",
        "n_before + n_ends",
        "greatest(open_start, next_start) AS start",
        "n_file_tokens AS end",
        "false",
    )
    documents = terminated.union(unterminated.filter("start < end"))
    return documents.selectExpr(
        "file", "doc_no", "start", "end - start AS n_tokens", "is_terminated"
    )


def _find_separators(
    spark: SparkSession, path: str, token_format: TokenFormat, block_tokens: int
) -> DataFrame:
    """Return one row per block with the block-relative start and end offsets of its documents."""
    token_bytes = np.dtype(token_format.kind).itemsize
    file_system_factory = make_file_system_factory(spark, path)
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files = listing.selectExpr(
        "_metadata.file_path AS file", f"length DIV {token_bytes} AS n_file_tokens"
    )
    blocks = (
        files.filter("n_file_tokens > 0")
        .selectExpr(
            "*",
            f"explode(sequence(0, (n_file_tokens - 1) DIV {block_tokens})) AS block_no",
        )
        .selectExpr("*", f"block_no * {block_tokens} AS first_token")
        .selectExpr(
            "*", f"least(n_file_tokens - first_token, {block_tokens}) AS n_block_tokens"
        )
    )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = file_system_factory()
        for batch in batches:
            for row_idx, block in enumerate(batch.to_pylist()):
                with file_system.open_input_file(
                    to_file_system_path(block["file"])
                ) as file:
                    content = file.read_at(
                        block["n_block_tokens"] * token_bytes,
                        block["first_token"] * token_bytes,
                    )
                ends = np.flatnonzero(
                    np.frombuffer(content, token_format.kind) == token_format.separator
                )
                starts = np.concatenate([[0], ends + 1])[:-1]
                list_offsets = np.array([0, len(ends)])
                block_row = batch.slice(row_idx, 1).append_column(
                    "starts", list_column(starts, list_offsets)
                )
                yield block_row.append_column("ends", list_column(ends, list_offsets))

    n_tasks = max(
        spark.sparkContext.defaultParallelism, blocks.count() // _BLOCKS_PER_TASK
    )
    schema = f"{blocks.schema.toNullable().toDDL()}, starts array<bigint>, ends array<bigint>"
    scanned = blocks.repartition(n_tasks, "file", "block_no").mapInArrow(
        scan_blocks, schema
    )
    return scanned.selectExpr(
        "*", "size(ends) AS n_ends", "first_token + array_max(ends) + 1 AS next_start"
    )


def _compute_block_carry(blocks: DataFrame) -> DataFrame:
    """Compute the state carried into each block from the preceding blocks of its file.

    ``n_before`` is the number of completed documents, and ``open_start`` is the start offset of the current document.
    """
    block_summaries = blocks.selectExpr(
        "file",
        f"block_no DIV {_BLOCKS_PER_SCAN_GROUP} AS stretch",
        "block_no",
        "n_ends",
        "next_start",
    )
    group_summaries = block_summaries.groupBy("file", "stretch").agg(
        F.sum("n_ends").alias("n_ends"), F.max("next_start").alias("next_start")
    )
    block_scan = _prefix_scan(block_summaries, ["file", "stretch"], "block_no").alias(
        "near"
    )
    group_scan = _prefix_scan(group_summaries, ["file"], "stretch").alias("far")
    return block_scan.join(group_scan, ["file", "stretch"]).selectExpr(
        "file",
        "block_no",
        "near.n_before + far.n_before AS n_before",
        "greatest(near.open_start, far.open_start) AS open_start",
    )


def _prefix_scan(
    summaries: DataFrame, partition_cols: list[str], order_col: str
) -> DataFrame:
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return summaries.select(
        *partition_cols,
        order_col,
        coalesce(F.sum("n_ends").over(preceding_rows), lit(0)).alias("n_before"),
        coalesce(F.max("next_start").over(preceding_rows), lit(0)).alias("open_start"),
    )
