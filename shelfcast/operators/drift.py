"""Distribution drift of sales and derived features relative to the training data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from shelfcast.functions.series import SERIES_DAY
from shelfcast.operators.blocks import SeriesBlocks, numbers, places
from shelfcast.operators.history import history_arrays, is_before_cutoff
from shelfcast.operators.ordering import with_global_offset
from shelfcast.session import register_module_by_value
from shelfcast.settings import DEFAULT_FEATURE_SETTINGS, FeatureSettings
from shelfcast.sources.storage import materialize

register_module_by_value(__name__)

# A value must exceed a bin edge by more than this tolerance, so rounding errors cannot change its bin.
_EDGE_TOLERANCE = 1e-6

# Quantizes doubles into cells by their leading bits, with 256 cells between consecutive powers of two.
_CELL_MASK = -1 << 44

_FeatureArrays = dict[str, np.ndarray]


def feature_drift(
    panel: DataFrame,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
    n_bins: int = 10,
) -> DataFrame:
    """Compute the population stability index (``psi``) per ``feature`` and month from the cutoff onwards.

    Bin edges are the exact quantiles of the training rows. Each count is smoothed by adding 0.5 so that PSI stays
    finite for empty bins. A common rule is to retrain above 0.25. The result includes the training and monthly row
    counts, and is empty if no rows precede the cutoff.

    Features are recomputed in three passes rather than stored, and tasks emit only counts. The first pass locates the
    quantization cell of each quantile, the second finds its exact value, and the third builds the histograms.
    """
    blocks = SeriesBlocks.of(panel.select(*SERIES_DAY, "sales"))
    quantile_cells = _quantiles(blocks, settings, n_bins, {})
    histograms_df = _histograms(
        blocks, settings, n_bins, _quantiles(blocks, settings, n_bins, quantile_cells)
    )
    proportions = expr(f"transform(counts, n -> (n + 0.5D) / (n_rows + {n_bins / 2}D))")
    histograms_df = materialize(
        histograms_df.withColumn("shares", proportions), "drift-counts"
    )
    expected_df = histograms_df.filter("month_start IS NULL").selectExpr(
        "feature", "n_rows AS n_train_rows", "shares AS usual"
    )
    psi = "aggregate(zip_with(shares, usual, (a, b) -> (a - b) * ln(a / b)), 0D, (sum, term) -> sum + term) AS psi"
    monthly_df = histograms_df.filter("month_start IS NOT NULL").join(
        expected_df, "feature"
    )
    return monthly_df.selectExpr(
        "feature", "month_start", "n_train_rows", "n_rows", psi
    )


def _quantiles(
    blocks: SeriesBlocks,
    settings: FeatureSettings,
    n_bins: int,
    exact_cells: _FeatureArrays,
) -> _FeatureArrays:
    """Compute training quantiles per feature, truncating values outside ``exact_cells`` to their cell boundary."""

    def count_values(bucket: pa.Table) -> pa.Table:
        tables = []
        for name, values in _feature_values(
            bucket, settings, is_before_cutoff(bucket, settings)
        )[1].items():
            cells = (values.view(np.int64) & _CELL_MASK).view(np.float64)
            is_exact = np.isin(cells, exact_cells.get(name, []))
            unique_values, counts = np.unique(
                np.where(is_exact, values, cells), return_counts=True
            )
            tables.append(
                pa.table(
                    {
                        "feature": pa.repeat(name, len(counts)),
                        "value": unique_values,
                        "n": counts,
                    }
                )
            )
        return pa.concat_tables(tables)

    grouped_counts = blocks.map(
        count_values, "feature string, value double, n bigint"
    ).groupBy("feature", "value")
    ranked_df, n_values = with_global_offset(
        grouped_counts.agg(F.sum("n").alias("n")), ["feature", "value"], "n"
    )
    feature_names = ["sales", *settings.history_columns]
    n_train = max(1, n_values // len(feature_names))
    quantile_ranks = array(
        [lit((k * n_train - 1) // n_bins) for k in range(1, n_bins)]
    ).cast("array<bigint>")
    first_rank = col("offset") % n_train
    matching_ranks = F.filter(
        quantile_ranks, lambda rank: rank.between(first_rank, first_rank + col("n") - 1)
    )
    quantile_rows = ranked_df.select(
        "feature", "value", explode(matching_ranks)
    ).collect()
    return {
        name: np.sort([row.value for row in quantile_rows if row.feature == name])
        for name in feature_names
    }


def _histograms(
    blocks: SeriesBlocks, settings: FeatureSettings, n_bins: int, edges: _FeatureArrays
) -> DataFrame:
    """Compute ``n_rows`` and bin ``counts`` per ``feature`` and ``month_start`` (null for training rows)."""

    def count_by_bin(bucket: pa.Table) -> pa.Table:
        indices, features = _feature_values(bucket, settings, True)
        months = (
            bucket["date"]
            .to_numpy()[indices]
            .astype("datetime64[M]")
            .astype("datetime64[D]")
        )
        months[is_before_cutoff(bucket, settings)[indices]] = np.datetime64("NaT")
        unique_months, month_indices = np.unique(
            months.view(np.int64), return_inverse=True
        )
        key_columns = {
            "month_start": pa.array(
                np.repeat(unique_months, n_bins).view(months.dtype), from_pandas=True
            ),
            "bin": np.tile(np.arange(n_bins), len(unique_months)),
        }
        tables = []
        for name, values in features.items():
            bin_indices = month_indices * n_bins
            for edge in edges[name]:
                bin_indices += values - edge > _EDGE_TOLERANCE
            counts = np.bincount(bin_indices, minlength=len(unique_months) * n_bins)
            tables.append(
                pa.table(
                    {
                        "feature": pa.repeat(name, len(counts)),
                        **key_columns,
                        "n": counts,
                    }
                )
            )
        return pa.concat_tables(tables)

    counts_df = blocks.map(
        count_by_bin, "feature string, month_start date, bin bigint, n bigint"
    )
    histogram = array([expr(f"sum(n) FILTER (WHERE bin = {i})") for i in range(n_bins)])
    return counts_df.groupBy("feature", "month_start").agg(
        F.sum("n").alias("n_rows"), histogram.alias("counts")
    )


def _feature_values(
    bucket: pa.Table, settings: FeatureSettings, mask: np.ndarray | bool
) -> tuple[np.ndarray, _FeatureArrays]:
    """Return the indices of rows in ``mask`` that are past the warm-up, along with their sales and features."""
    sales = numbers(bucket, "sales")
    positions = places(bucket)
    indices = np.flatnonzero((positions >= settings.warmup_rows) & mask)
    return indices, {
        "sales": sales[indices].astype(np.float64),
        **history_arrays(sales, positions, indices, settings),
    }
