"""Completion markers for job steps, which let an interrupted job resume."""

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from earshot.storage import files

log = logging.getLogger(__name__)


def compute_input_signature(spark: SparkSession, *paths: str) -> str:
    """Hash the paths, sizes and modification times of all files at or under `paths`."""
    listing = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return str(
        listing.coalesce(spark.sparkContext.defaultParallelism).agg(digest).first()[0]
    )


@dataclass(frozen=True)
class Progress:
    """Tracks which steps of a job have completed for a given set of inputs and settings.

    A step recorded under a different `signature` is treated as incomplete, so stale results are
    never reused after the inputs change.
    """

    spark: SparkSession
    folder: str
    signature: str = ""

    def depending_on(self, *settings: Any) -> "Progress":
        """Return a tracker for downstream steps that must also rerun when `settings` change."""
        digest = hashlib.sha256(repr((self.signature, settings)).encode()).hexdigest()
        return replace(self, signature=digest)

    def has_finished(self, step: str) -> bool:
        return (
            self._read_note(f"{self.folder}/{step}.json").get("signature")
            == self.signature
        )

    def once(self, step: str, action: Callable[[], Any]) -> Any:
        """Run `action` unless the step already completed, and return its JSON-serializable result."""
        path = f"{self.folder}/{step}.json"
        marker = self._read_note(path)
        if marker.get("signature") == self.signature:
            log.info("step %s has finished before", step)
            return marker["result"]
        if marker:
            # Invalidate the old marker first, because the step's output is about to be overwritten.
            files.write_json(self.spark, path, {})
        result = action()
        files.write_json(
            self.spark, path, {"signature": self.signature, "result": result}
        )
        return result

    def _read_note(self, path: str) -> dict:
        if not files.exists(self.spark, path):
            return {}
        try:
            return files.read_json(self.spark, path)
        except json.JSONDecodeError:
            log.warning("%s was cut off by a stop; its step is redone", path)
            return {}
