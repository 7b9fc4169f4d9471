"""How much saved forecasters rely on each of their input features."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.operators.forecast import CHUNK_ROWS, model_chunks, model_outputs, scaled_matrix
from tickweave.operators.indicators import FEATURE_ORDER, feature_rows
from tickweave.sources.bars import daily_bars_load
from tickweave.sources.tables import read_table

_SUMS = "symbol string, version int, feature string, n long, squares double, squares_without double"


def _chunk_errors(rows: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
    """Summed squared errors of each model over a chunk's windows, as they are and without each feature."""
    found = []
    if len(rows) and len(models):
        rows = rows.sort_values("_i")
        own, number, close = ~rows["_halo"].to_numpy(), rows["_i"].to_numpy(), rows["close"].to_numpy(dtype=np.float64)
        for _, model in models.iterrows():
            length, ahead = int(model["sequence_length"]), int(model["prediction_horizon"])
            ends = np.arange(length - 1, len(rows) - ahead)
            ends = ends[own[ends] & (number[ends] >= length) & (close[ends + ahead] > 0)]
            if not len(ends):
                continue
            matrix, scale, offset = scaled_matrix(rows, model)
            scaler = {entry["feature"]: entry for entry in model["scaler"]}

            def squares(values: np.ndarray) -> float:
                windows = np.lib.stride_tricks.sliding_window_view(values, (length, values.shape[1]))[:, 0]
                price = (model_outputs(windows[ends - length + 1], model) - offset) / scale
                return float(((price - close[ends + ahead]) ** 2).sum())

            whole = squares(matrix)
            for column, feature in enumerate(model["feature_columns"]):
                silent = matrix.copy()
                silent[:, column] = model["means"][feature] * scaler[feature]["scale"] + scaler[feature]["offset"]
                found.append((model["symbol"], int(model["version"]), feature, len(ends), whole, squares(silent)))
    return pd.DataFrame(found, columns=["symbol", "version", "feature", "n", "squares", "squares_without"])


def feature_reliance(features: DataFrame, ckpts: DataFrame, chunk: int = CHUNK_ROWS) -> DataFrame:
    """Each forecaster's root mean squared error over all windows with a known outcome, and that without each feature.

    A feature is silenced by its mean over the symbol's feature rows. Chunks of a series return
    sums, so a long history spreads over many tasks.
    """
    means = features.groupBy("symbol").agg(F.struct(*[F.avg(c).alias(c) for c in FEATURE_ORDER]).alias("means"))
    grouped = model_chunks(features, ckpts, chunk, outcomes=True, extra=means)
    if grouped is None:
        return features.sparkSession.createDataFrame([], "symbol string, version int, feature string, n long, rmse double, rmse_without double")
    sums = grouped.applyInPandas(_chunk_errors, _SUMS).groupBy("symbol", "version", "feature")
    error = lambda squares: F.sqrt(F.sum(squares) / F.sum("n"))
    return sums.agg(F.sum("n").alias("n"), error("squares").alias("rmse"), error("squares_without").alias("rmse_without"))


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Error of every saved forecaster when one of its features tells it nothing."""
    return feature_reliance(feature_rows(daily_bars_load(spark, folder)), read_table(spark, folder, "checkpoints"))
