"""Base class and persistence for this package's ``pyspark.ml`` stages.

A stage is a dataclass whose fields hold its parameters or fitted state. Stages can be combined
with built-in MLlib stages in a ``Pipeline``, and are saved and loaded with it.
"""

import dataclasses
import importlib
import itertools
import json
from collections.abc import Iterator, Mapping
from typing import Any

import numpy as np
from pyspark.ml.param import Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from hearthmart.sources import folders

_METADATA_FILE = "metadata/part-00000"
_ALLOWED_PACKAGES = ("hearthmart.", "pyspark.ml.")


class Stage(MLWritable, MLReadable):
    """Mixin for a dataclass that is also an ``Estimator``, ``Transformer`` or ``Model``."""

    def __post_init__(self) -> None:
        Params.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader()


def _get_class_name(value: Any) -> str:
    return f"{type(value).__module__}.{type(value).__name__}"


def _import_class(qualified_name: str) -> type:
    if not qualified_name.startswith(_ALLOWED_PACKAGES):
        raise ValueError(f"A saved stage may not name the class {qualified_name}.")
    module_name, _, class_name = qualified_name.rpartition(".")
    return getattr(importlib.import_module(module_name), class_name)


class _StageWriter(MLWriter):
    """Writes stage fields as JSON, DataFrames as Parquet, and MLlib models in native format."""

    def __init__(self, stage: Stage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        part_paths = (f"parts/{index}" for index in itertools.count())
        metadata = json.dumps(self._encode(self._stage, path, part_paths))
        folders.write_text(self.sparkSession, f"{path}/{_METADATA_FILE}", metadata)

    def _encode(self, value: Any, path: str, part_paths: Iterator[str]) -> Any:
        def encode(item: Any) -> Any:
            return self._encode(item, path, part_paths)

        if isinstance(value, DataFrame):
            part_path = next(part_paths)
            value.write.parquet(f"{path}/{part_path}")
            return {"table": part_path}
        if dataclasses.is_dataclass(value):
            fields = {
                f.name: encode(getattr(value, f.name))
                for f in dataclasses.fields(value)
            }
            return {"class": _get_class_name(value), "fields": fields}
        if isinstance(value, MLWritable):
            part_path = next(part_paths)
            value.save(f"{path}/{part_path}")
            return {"class": _get_class_name(value), "saved": part_path}
        if isinstance(value, np.ndarray):
            return {"array": value.tolist()}
        if isinstance(value, Mapping):
            return {"items": [[key, encode(item)] for key, item in value.items()]}
        if isinstance(value, (list, tuple)):
            return [encode(item) for item in value]
        return value


class _StageReader(MLReader):
    def load(self, path: str) -> Stage:
        metadata = folders.read_text(self.sparkSession, f"{path}/{_METADATA_FILE}")
        return self._decode(json.loads(metadata), path)

    def _decode(self, value: Any, path: str) -> Any:
        match value:
            case {"table": part_path}:
                return self.sparkSession.read.parquet(f"{path}/{part_path}")
            case {"class": name, "fields": fields}:
                return _import_class(name)(
                    **{k: self._decode(v, path) for k, v in fields.items()}
                )
            case {"class": name, "saved": part_path}:
                return _import_class(name).load(f"{path}/{part_path}")
            case {"array": elements}:
                return np.array(elements)
            case {"items": items}:
                return {key: self._decode(item, path) for key, item in items}
            case list():
                return [self._decode(item, path) for item in value]
        return value
