"""Model registry that tracks training runs, their saved models and the model used for scoring."""

import datetime
import json
import uuid
from collections.abc import Mapping

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.base import load_model, save_model, get_estimator_params
from shelfcast.operators.accuracy import (
    SEASONAL_NAIVE,
    forecast_error,
    mean_absolute_error,
)
from shelfcast.operators.split import TimeSplit
from shelfcast.sources import schemas
from shelfcast.sources.files import RecordLog
from shelfcast.sources.literal import create_local_dataframe

_RUN_SCHEMA = {
    "model": "string",
    "settings": "string",
    "train_rows": "bigint",
    "holdout_rows": "bigint",
    "naive_mae": "double",
    "holdout_mae": "double",
    "holdout_rmse": "double",
    "holdout_bias": "double",
}
