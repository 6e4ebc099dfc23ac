"""Jobs that combine the wear and lap-time models, reading from a directory of input tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.wheels import per_wheel
from kerbline.lake.layout import LAP_KEY, TIME_ORDER
from kerbline.lake.silver import MEASURES, read_silver, bronze_to_silver
from kerbline.ml.laps import models as lap_models
from kerbline.ml.regression import TREE_SETTINGS
from kerbline.ml.split import filter_train_rows
from kerbline.ml.wear import models as wear_models
from kerbline.operators.reshape import create_small_table
from kerbline.session import concurrently, tuned
from kerbline.sources.folders import materialize, create_temp_folder
from kerbline.sources.tables import read_table, table_path

_MODEL_INPUT_COLUMNS = (
    *LAP_KEY,
    *TIME_ORDER,
    "driver_id",
    "struct(tires.tire_wear, tires.tire_temp) AS tires",
    *MEASURES,
)
_FORECAST_COLUMNS = (
    *per_wheel("current_wear"),
    *per_wheel("predicted_delta"),
    *per_wheel("predicted_wear"),
    "predicted_lap_time_sec",
)
