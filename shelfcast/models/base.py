"""Shared base classes and helpers for forecasters: settings, DataFrame scoring and persistence."""

import math
import threading
from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, Pipeline, Predictor, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import defaults
from shelfcast.columns import MODEL_FEATURES, PREDICTION, TARGET
from shelfcast.functions.numbers import ColumnOrName, as_column
from shelfcast.sources.files import require_path, require_safe_to_overwrite

# Maps a matrix of shape (n_samples, n_features) to one prediction per row.
PredictFn = Callable[[np.ndarray], np.ndarray]

POSITIVE_RANGE = (0, math.inf)
FRACTION_RANGE = (0, 1)

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"

# Feature batches of up to this many rows are small enough not to need a byte limit.
_SMALL_BATCH_ROWS = 100_000
_BATCH_LOCK = threading.RLock()


@contextmanager
def batches_by_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches by row count only, holding a lock for thread safety.

    With a byte limit, Spark measures the batch after every row, which costs more than filling it.
    """
    with _BATCH_LOCK:
        previous_limit = spark.conf.get(MAX_BATCH_BYTES_KEY)
        try:
            if 0 < int(spark.conf.get(MAX_BATCH_ROWS_KEY)) <= _SMALL_BATCH_ROWS:
                spark.conf.set(MAX_BATCH_BYTES_KEY, 2**31 - 1)
            yield
        finally:
            spark.conf.set(MAX_BATCH_BYTES_KEY, previous_limit)


def to_float_array(columns: Iterable[ColumnOrName]) -> Column:
    """Combine columns into one float32 array, which transfers faster than separate columns."""
    return F.array(*[as_column(column).cast("float") for column in columns])


def feature_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack Arrow columns into a float32 matrix, mapping null to NaN."""
    arrays = [column.to_numpy(zero_copy_only=False) for column in columns]
    return np.stack(arrays, axis=1, dtype=np.float32)


def list_column_to_matrix(column: pa.Array, list_size: int) -> np.ndarray:
    """Convert an Arrow column of fixed-size lists to a matrix, mapping null to NaN."""
    return (
        column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), list_size)
    )


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one list per row, mapping NaN to null."""
    values = matrix.ravel()
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(values, mask=np.isnan(values)))


@dataclass(eq=False, kw_only=True)
class SalesRegressor(Estimator):
    """Base estimator that predicts ``sales`` from ``features``.

    Fit it on the output of ``features.filter_labelled_rows``.
    """

    # Valid range of each numeric setting: (exclusive lower bound, inclusive upper bound).
    limits: ClassVar[dict[str, tuple[float, float]]] = {}

    features: tuple[str, ...] = MODEL_FEATURES
    seed: int = defaults.SEED

    def __post_init__(self) -> None:
        super().__init__()
        for name, (low, high) in self.limits.items():
            if not low < getattr(self, name) <= high:
                raise ValueError(f"{name} must be above {low} and at most {high}.")

    @property
    def settings(self) -> dict:
        """All settings as a dict. They are stored on the fitted model and saved with it."""
        return {**asdict(self), "features": list(self.features)}


class Forecaster(Model, MLReadable, MLWritable):
    """A fitted model backed by a few arrays whose sizes depend only on its settings.

    ``transform`` adds a non-negative ``predicted_sales`` column, null where a feature is missing.
    """

    def __init__(self, settings: Mapping, arrays: Mapping[str, np.ndarray]):
        super().__init__()
        self.settings = dict(settings)
        self.arrays = dict(arrays)
        self.features = tuple(settings["features"])

    @abstractmethod
    def _raw_predictor(self) -> PredictFn:
        """Return a serialisable function that computes the model's raw predictions."""

    def predictor(self) -> PredictFn:
        """Return a serialisable predictor that clips at 0 and gives NaN if a feature is missing."""
        predict_raw = self._raw_predictor()

        def predict(matrix: np.ndarray) -> np.ndarray:
            valid_mask = np.isfinite(matrix).all(axis=1)
            sales = np.full(len(matrix), np.nan)
            sales[valid_mask] = np.maximum(predict_raw(matrix[valid_mask]), 0.0)
            return sales

        return predict

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predict = self.predictor()
        feature_count = len(self.features)

        @F.arrow_udf("double")
        def predict_sales(features: pa.Array) -> pa.Array:
            sales = predict(list_column_to_matrix(features, feature_count))
            return pa.array(sales, mask=np.isnan(sales))

        return dataset.withColumn(
            PREDICTION, predict_sales(to_float_array(self.features))
        )

    def write(self) -> MLWriter:
        return _ForecasterWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForecasterReader(cls)


class _ForecasterWriter(MLWriter):
    def __init__(self, model: Forecaster):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        arrays = self._model.arrays
        table = {
            "name": list(arrays),
            "type": [array.dtype.name for array in arrays.values()],
            "shape": [list(array.shape) for array in arrays.values()],
            "values": [array.astype(np.float64).ravel() for array in arrays.values()],
        }
        self.sparkSession.createDataFrame(pa.table(table)).coalesce(1).write.parquet(
            f"{path}/data"
        )
        # Metadata is read first on load, so write it last to prevent loading a partial save.
        settings = {"settings": self._model.settings}
        DefaultParamsWriter.saveMetadata(self._model, path, self.sparkSession, settings)


class _ForecasterReader(MLReader):
    def __init__(self, model_class: type[Forecaster]):
        super().__init__()
        self._model_class = model_class

    def load(self, path: str) -> Forecaster:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        arrays = {
            row["name"]: np.array(row["values"])
            .astype(row["type"])
            .reshape(row["shape"])
            for row in self.sparkSession.read.parquet(f"{path}/data")
            .toArrow()
            .to_pylist()
        }
        return self._model_class(metadata["settings"], arrays)


def save_model(model: MLWritable, path: str) -> None:
    """Save a fitted model, overwriting any existing model at ``path``."""
    require_safe_to_overwrite(
        SparkSession.active(), path, own_names="metadata|data|stages"
    )
    model.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str) -> Transformer:
    """Load a saved model of any type from ``path``, raising a clear error if none exists."""
    require_path(spark, f"{path}/metadata", "a saved model")
    return DefaultParamsReader.loadParamsInstance(path, spark)


def get_estimator_params(estimator: Estimator | Transformer) -> dict:
    """Return an estimator's params as plain values. Identical configurations compare equal."""
    if isinstance(estimator, SalesRegressor):
        return estimator.settings
    if isinstance(estimator, Pipeline):
        return {
            type(stage).__name__: get_estimator_params(stage)
            for stage in estimator.getStages()
        }
    explicit_params = [param for param in estimator.params if estimator.isSet(param)]
    return {param.name: estimator.getOrDefault(param) for param in explicit_params}


def from_mllib(
    regressor: Predictor, features: Sequence[str] = MODEL_FEATURES
) -> Pipeline:
    """Wrap an MLlib regressor in a pipeline usable by any job that takes an estimator."""
    column_params = {
        regressor.featuresCol: "feature_vector",
        regressor.labelCol: TARGET,
        regressor.predictionCol: "raw_prediction",
    }
    clip = f"SELECT *, greatest(raw_prediction, 0) AS {PREDICTION} FROM __THIS__"
    assembler = VectorAssembler(inputCols=list(features), outputCol="feature_vector")
    return Pipeline(
        stages=[
            assembler,
            regressor.copy(column_params),
            SQLTransformer(statement=clip),
        ]
    )
