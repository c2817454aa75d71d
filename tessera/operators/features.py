"""ML feature preparation with ``pyspark.ml``: weekday category, index, one-hot code and the
assembled vector.  Fitting computes label counts with a distributed aggregate; only the label
list (one entry per category) reaches the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.columns import col
from tessera.functions.calendar import weekday_name


def with_weekday(df: DataFrame, ts: str = "InvoiceDate", name: str = "day_of_week") -> DataFrame:
    return df.withColumn(name, weekday_name(ts))


def fill_numeric_nulls(df: DataFrame, value: float = 0) -> DataFrame:
    """NULL (and NaN) in every numeric column become ``value``."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    return df.fillna(value, subset=numeric)


def category_indexer(input_col: str, output_col: str,
                     handle_invalid: str = "keep") -> StringIndexer:
    """Most frequent category first, ties alphabetical; unseen categories get the next index
    with ``handle_invalid="keep"``."""
    return StringIndexer(inputCol=input_col, outputCol=output_col, handleInvalid=handle_invalid,
                         stringOrderType="frequencyDesc")


def one_hot(input_col: str, output_col: str, handle_invalid: str = "error") -> OneHotEncoder:
    """One-hot code with the last category dropped (encoded as all zeros)."""
    return OneHotEncoder(inputCols=[input_col], outputCols=[output_col], dropLast=True,
                         handleInvalid=handle_invalid)


def weekday_pipeline(numeric: Sequence[str], *, handle_invalid: str = "keep",
                     category: str = "day_of_week") -> Pipeline:
    """Index and one-hot encode the category, then assemble ``numeric`` plus the code.

    With ``handle_invalid="keep"`` the indexer reserves one extra index for categories unseen
    in fitting; the encoder then drops that last slot, so unseen categories code as all zeros
    and the code has one slot per fitted category.
    """
    index, code, vec = f"{category}_index", f"{category}_code", "__features"
    return Pipeline(stages=[
        category_indexer(category, index, handle_invalid),
        one_hot(index, code, "error"),
        VectorAssembler(inputCols=[*numeric, code], outputCol=vec, handleInvalid="keep"),
    ])


def as_array(vector_col: str, name: str) -> F.Column:
    return vector_to_array(F.col(vector_col)).alias(name)


def split_by_time(df: DataFrame, ts: str, cutoff) -> tuple[DataFrame, DataFrame]:
    """Rows before ``cutoff`` and rows at or after it; NULL times fall in neither."""
    return df.where(col(ts) < cutoff), df.where(col(ts) >= cutoff)


def fit_and_apply(train: DataFrame, test: DataFrame, pipeline: Pipeline,
                  save_to: str | None = None) -> tuple[DataFrame, PipelineModel]:
    """Fit on ``train`` only, transform ``test``; optionally save the fitted model in a new
    folder, from where ``PipelineModel.load`` reads it again."""
    model = pipeline.fit(train)
    if save_to:
        model.save(save_to)
    return model.transform(test), model
