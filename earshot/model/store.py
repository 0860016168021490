"""Versioned model storage. Trees depend on their encoder, so both are published atomically."""

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from earshot.features.table import Encoder
from earshot.model.classifier import SkipModel
from earshot.storage import files


@dataclass(frozen=True)
class ModelVersion:
    """Paths to a model's trees and category encoder, relative to the store root."""

    trees: str
    codes: str


@dataclass(frozen=True)
class ModelStore:
    """An append-only directory of model versions.

    Encoders and trees are always saved to new directories, and the latest complete manifest in
    `live` points to the active pair. An interrupted run therefore leaves the previous pair intact.
    """

    spark: SparkSession
    folder: str

    def new_codes_folder(self) -> str:
        return f"{self.folder}/codes-{uuid.uuid4().hex}"

    def save(self, model: SkipModel, encoder_dir: str) -> ModelVersion:
        """Save a model fitted with the encoder in `encoder_dir`, a `new_codes_folder` path."""
        version = ModelVersion(
            f"trees-{uuid.uuid4().hex}", encoder_dir.rpartition("/")[2]
        )
        model.save(self.spark, f"{self.folder}/{version.trees}")
        return version

    def publish(self, version: ModelVersion) -> None:
        sequence_number = max(self._notes(), default=0) + 1
        files.write_json(
            self.spark, f"{self.folder}/live/{sequence_number}.json", asdict(version)
        )

    def live(self) -> ModelVersion | None:
        for _, path in sorted(self._notes().items(), reverse=True):
            try:
                return ModelVersion(**files.read_json(self.spark, path))
            except json.JSONDecodeError:
                continue
        return None

    def load(self, version: ModelVersion | None = None) -> tuple[SkipModel, Encoder]:
        """Load a model and its encoder, defaulting to the live version."""
        if (version := version or self.live()) is None:
            raise ValueError(
                f"the run that writes the model in {self.folder} has not finished"
            )
        return (
            SkipModel.load(self.spark, f"{self.folder}/{version.trees}"),
            Encoder.load(self.spark, f"{self.folder}/{version.codes}"),
        )

    def _notes(self) -> dict[int, str]:
        paths = files.glob_paths(self.spark, f"{self.folder}/live/*.json")
        return {
            int(path.rpartition("/")[2].removesuffix(".json")): path for path in paths
        }
