"""Save and load a fitted model (a dataclass of JSON-serializable values) as a single line of JSON."""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import Any, TypeVar

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from dialweave.sinks.folders import write_text

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    model_json = lit(json.dumps(asdict(model))).alias("model")
    write_text(spark.range(1, numPartitions=1).select(model_json), path, verbatim=True)


def load_model(spark: SparkSession, kind: type[Model], path: str) -> Model:
    return kind(**json.loads(spark.read.text(path).first().value))
