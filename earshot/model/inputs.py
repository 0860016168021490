"""Feature vector assembly for the classifier."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cache

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.features.context import add_labels
from earshot.features.enrichment import Catalogs
from earshot.features.history import add_history_features
from earshot.features.holdout import Holdout
from earshot.features.skip_history import SKIP_HISTORY_FEATURES, add_skip_history
from earshot.features.table import (
    SCALAR_FEATURES,
    OS_INDEX_COLUMN,
    Encoder,
    build_features,
)
from earshot.operators.one_hot import FEW_VALUES
from earshot.schemas import PLAY_ID
from earshot.session import run_concurrently
from earshot.storage.workspace import stage

# The estimator rejects nulls. Features are non-negative, so a tree can split off this sentinel.
MISSING = -1.0

VECTOR = "_features"


@dataclass(frozen=True)
class ModelInputs:
    """Feature vector layout: scalar features sorted by name, then the one-hot operating system."""

    scalars: tuple[str, ...]
    systems: tuple[str, ...]

    @classmethod
    def of(cls, encoder: Encoder) -> "ModelInputs":
        """Select all features, excluding the ID and label columns."""
        return cls(tuple(sorted(SCALAR_FEATURES)), encoder.systems.names)

    @property
    def names(self) -> tuple[str, ...]:
        """The feature names in vector order."""
        return (*self.scalars, *self.systems)

    @property
    def columns(self) -> tuple[str, ...]:
        """The feature table columns needed to build the vector."""
        return (*self.scalars, OS_INDEX_COLUMN)

    def without(self, features: Iterable[str]) -> "ModelInputs":
        return replace(self, scalars=tuple(sorted(set(self.scalars) - set(features))))

    def plus(self, features: Iterable[str]) -> "ModelInputs":
        return replace(self, scalars=tuple(sorted({*self.scalars, *features})))

    def array(self) -> Column:
        """Return the feature vector as a dense array column."""
        indices_sql = f"sequence(0, {len(self.systems) - 1})"
        one_hot_sql = (
            f"transform({indices_sql}, place -> double(place <=> {OS_INDEX_COLUMN}))"
        )
        return F.concat(self._scalar_array(), F.expr(one_hot_sql))

    def with_vector(self, rows: DataFrame) -> DataFrame:
        """Add the `VECTOR` column. With many operating systems it is sparse, to bound its size."""
        metadata = _numeric_vector_metadata(len(self.names))
        if len(self.systems) <= FEW_VALUES:
            return rows.select(
                "*", array_to_vector(self.array()).alias(VECTOR, metadata=metadata)
            )
        # An unknown operating system maps to an extra last category, which the encoder drops.
        os_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": len(self.systems) + 1}
        }
        os_index = F.coalesce(OS_INDEX_COLUMN, F.lit(len(self.systems))).alias(
            "_place", metadata=os_metadata
        )
        df = rows.select(
            "*", os_index, array_to_vector(self._scalar_array()).alias("_scalars")
        )
        df = OneHotEncoder(inputCol="_place", outputCol="_system").fit(df).transform(df)
        df = df.withMetadata("_scalars", _numeric_vector_metadata(len(self.scalars)))
        assembler = VectorAssembler(inputCols=["_scalars", "_system"], outputCol=VECTOR)
        assembled_df = assembler.transform(df).drop("_place", "_scalars", "_system")
        return assembled_df.withMetadata(VECTOR, metadata)

    def scalar_columns(self) -> list[Column]:
        """Return one double column per scalar feature, with nulls replaced by `MISSING`."""
        return [
            F.expr(f"coalesce(double({name}), {MISSING}D)") for name in self.scalars
        ]

    def _scalar_array(self) -> Column:
        scalars_sql = ", ".join(f"double({name})" for name in self.scalars)
        # `transform` keeps this wide expression out of whole-stage codegen, where the generated
        # loop would grow too large for the JVM to compile.
        return F.expr(
            f"transform(array({scalars_sql}), value -> coalesce(value, {MISSING}D))"
        )


def _numeric_vector_metadata(size: int) -> dict:
    """Return numeric vector metadata, so MLlib does not have to infer the size from the data."""
    return {"ml_attr": {"num_attrs": size}}


@dataclass(frozen=True)
class Examples:
    """Feature rows with their `split` assignment, and the features selected as model inputs."""

    rows: DataFrame
    holdout: Holdout
    inputs: ModelInputs
    catalogs: Catalogs

    @classmethod
    def build(
        cls, plays: DataFrame, tracks: DataFrame, episodes: DataFrame, encoder_dir: str
    ) -> "Examples":
        features, holdout = run_concurrently(
            plays.sparkSession,
            [
                lambda: build_features(plays, tracks, episodes, encoder_dir),
                lambda: Holdout.of(add_labels(plays)),
            ],
        )
        inputs = ModelInputs.of(features.encoder)
        return cls(holdout.assign(features.rows), holdout, inputs, features.catalogs)

    @classmethod
    def build_with_skip_history(
        cls, plays: DataFrame, tracks: DataFrame, episodes: DataFrame, encoder_dir: str
    ) -> "Examples":
        """Like `build`, but add `SKIP_HISTORY_FEATURES` as inputs without an extra shuffle."""
        get_holdout = cache(lambda: Holdout.of(add_labels(plays)))

        def add_history(df: DataFrame) -> DataFrame:
            return add_skip_history(get_holdout().assign(df), add_history_features)

        features = build_features(
            plays, tracks, episodes, encoder_dir, add_history=add_history
        )
        inputs = ModelInputs.of(features.encoder).plus(SKIP_HISTORY_FEATURES)
        return cls(features.rows, get_holdout(), inputs, features.catalogs)

    def without(self, features: Iterable[str]) -> "Examples":
        return replace(self, inputs=self.inputs.without(features))

    def staged(self, *extra_columns: str) -> "Examples":
        """Materialize the input features for reuse, also keeping `extra_columns`."""
        staged_df = stage(
            self.rows.select(
                PLAY_ID, "target", "is_test", *self.inputs.columns, *extra_columns
            )
        )
        return replace(self, rows=self.holdout.assign(staged_df))

    def split(self, *names: str) -> DataFrame:
        return self.rows.filter(F.col("split").isin(*names))

    def matrix(self) -> DataFrame:
        """Return `obs_id`, `split`, `label` and `features`, with feature names in its metadata."""
        inputs = self.inputs
        features = inputs.array().alias(
            "features", metadata={"names": list(inputs.names)}
        )
        label = F.expr("IF(is_test, NULL, target) AS label")
        return self.rows.select(PLAY_ID, "split", label, features)
