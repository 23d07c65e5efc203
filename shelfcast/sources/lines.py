"""Parse CSV text into numbered lines, resolving fields against each file's own header.

Spark's CSV reader maps fields by position using one schema for all files, and does not report the line number of
a malformed record. Incoming files have varying columns, so they are read as lines instead.

Both readers return the same columns:

* ``line_no``: the 1-based physical line number. Empty lines are counted but dropped.
* ``line``: the text, without the line terminator or a byte-order mark.
* ``is_header``: true for exactly one row per file: the first non-empty line, or an empty line if there is none.
* ``layout``: the 1-based header position of each requested column, or 0 if it is missing.
* ``n_columns``: the number of columns in the header.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_replace,
    size,
    split,
    transform,
    trim,
)
from pyspark.sql.streaming import DataStreamReader

from shelfcast.functions.text import header_names, split_fields, unquote
from shelfcast.session import cached

_FILE_SPLIT_KEYS = ["file", "split_start"]

# Session defaults for scanning many small input files, most of them only a few kilobytes.
SMALL_FILES_CONF = {
    # The default open cost is 4 MB per file, which limits a task to 32 files.
    "spark.sql.files.openCostInBytes": "32k",
    # Otherwise file listing fetches the block locations of every file and sends them to the driver.
    "spark.sql.sources.ignoreDataLocality": "true",
}


def explode_csv_lines(
    df: DataFrame, content_column: str, names: Sequence[str]
) -> DataFrame:
    """Explode a column containing one whole CSV file per row into lines, repeating the other columns."""
    passthrough_columns = [name for name in df.columns if name != content_column]
    text = regexp_replace(coalesce(content_column, lit("")), r"^\x{FEFF}|\r\z", "")
    files = df.select(*passthrough_columns, split(text, r"\r?\n").alias("lines"))
    # The generator blocks predicate pushdown, which would inline the split into later filters and evaluate it many times.
    files = files.withColumn(
        "header", expr("explode(array(coalesce(get(array_remove(lines, ''), 0), '')))")
    )
    files = files.select(
        *passthrough_columns,
        "lines",
        expr("array_position(lines, header) AS header_no"),
        *_parse_header_layout(names),
    )
    lines = files.select("*", posexplode_outer("lines").alias("index", "line"))
    return _clean_lines(
        lines.withColumn("line_no", expr("index + 1L")), passthrough_columns
    )


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read raw lines from a CSV file or directory, as a batch or a stream. Large files are read in parallel splits."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_block_start AS split_start",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )


@contextmanager
def lines_of_files(
    scanned: DataFrame, names: Sequence[str], **per_file: Column
) -> Iterator[DataFrame]:
    """Yield the numbered lines of a :func:`scan_lines` batch with their ``file``, for use inside the context.

    ``per_file`` adds columns derived from ``file`` and ``modified_at``. No task has to hold a whole file: each
    split is aggregated to its line count and first non-empty line, and only those summaries are shuffled by file.
    """
    # Repartitioning compacts small files into full partitions. Caching keeps splits and ids stable across both reads.
    with cached(
        scanned.withColumn("id", monotonically_increasing_id()).repartition(
            *_FILE_SPLIT_KEYS
        )
    ) as lines:
        splits = lines.groupBy(*_FILE_SPLIT_KEYS, "modified_at").agg(
            count("*").alias("n_lines"),
            F.min("id").alias("first_id"),
            expr("min(struct(id, line)) FILTER (WHERE line != '') AS first_text"),
        )
        file_window = Window.partitionBy("file")
        line_offset = F.sum("n_lines").over(file_window.orderBy("split_start")) - col(
            "n_lines"
        )
        splits = splits.withColumn("id_to_line_no", line_offset - col("first_id") + 1)
        first_non_empty_line_no = expr("first_text.id + id_to_line_no")
        splits = splits.withColumns(
            {
                "header_no": coalesce(
                    F.min(first_non_empty_line_no).over(file_window), lit(1)
                ),
                "header": min_by("first_text.line", first_non_empty_line_no).over(
                    file_window
                ),
                **per_file,
            }
        )
        splits = splits.select(
            *_FILE_SPLIT_KEYS,
            "id_to_line_no",
            "header_no",
            *per_file,
            *_parse_header_layout(names),
        )
        numbered_df = lines.join(splits, _FILE_SPLIT_KEYS).withColumn(
            "line_no", expr("id + id_to_line_no")
        )
        yield _clean_lines(numbered_df, ["file", *per_file])


def with_fields(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``n_fields`` and one column per name containing the unquoted, trimmed value, or null if it is missing."""
    tokenized_df = lines.withColumn("fields", split_fields(col("line")))
    fields_df = tokenized_df.selectExpr(
        *lines.columns,
        "size(fields) AS n_fields",
        *[
            f"get(fields, layout[{index}] - 1) AS {name}"
            for index, name in enumerate(names)
        ],
    )
    return fields_df.withColumns({name: trim(unquote(col(name))) for name in names})


def _parse_header_layout(names: Sequence[str]) -> list[Column]:
    header = header_names(col("header"))
    positions = transform(
        lit(list(names)), lambda name: array_position(header, name).cast("int")
    )
    return [positions.alias("layout"), size(header).alias("n_columns")]


def _clean_lines(lines: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    flagged_df = lines.selectExpr(
        *passthrough_columns,
        "line_no",
        "line",
        "line_no = header_no AS is_header",
        "layout",
        "n_columns",
    )
    return flagged_df.filter("is_header OR line != ''")
