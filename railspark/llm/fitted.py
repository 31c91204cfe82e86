"""Persistence for models fitted on a corpus, so later runs transform new rows consistently.

A model is a dataclass of numbers and NumPy arrays, such as `Codebooks` or `WhiteningModel`. It is
serialized losslessly to one JSON file named after its class, on any file system Spark can access.
"""

import json
from typing import Any, TypeVar

import numpy as np
from pyspark.sql import SparkSession

from railspark.sources.files import Folder

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: Any, folder: str) -> None:
    """Save a model to a folder. An existing model of the same class is not overwritten."""
    fields = {
        name: _serialize_array(np.asarray(value)) for name, value in vars(model).items()
    }
    Folder(spark, folder).create_text(_file_name(type(model)), json.dumps(fields))


def load_model(spark: SparkSession, model_cls: type[Model], folder: str) -> Model:
    """Load a saved model of type `model_cls` from a folder."""
    fields = json.loads(Folder(spark, folder).read_text(_file_name(model_cls)))
    return model_cls(
        **{name: _deserialize_array(**field) for name, field in fields.items()}
    )


def _file_name(model_cls: type) -> str:
    return f"{model_cls.__name__.lower()}.json"


def _serialize_array(array: np.ndarray) -> dict[str, Any]:
    return {
        "dtype": array.dtype.name,
        "shape": array.shape,
        "values": array.ravel().tolist(),
    }


def _deserialize_array(dtype: str, shape: list[int], values: list) -> Any:
    return np.array(values, dtype).reshape(shape) if shape else values[0]
