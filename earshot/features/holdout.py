"""Train, validation and test splits.

Unlabeled plays form the test split. The 10% of labeled plays with the highest ids are held out for
validation. Ids increase as plays are logged, so the model is evaluated on later plays.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.selection import nth_lowest
from earshot.schemas import PLAY_ID

log = logging.getLogger(__name__)

TRAIN, VALID, TEST = "train", "valid", "test"
HOLDOUT_ONE_IN_N = 10


@dataclass(frozen=True)
class Holdout:
    """The first play id of the validation split, and the row count of each split."""

    first_valid_id: int
    sizes: dict[str, int]

    @classmethod
    def of(cls, plays: DataFrame, one_in_n: int = HOLDOUT_ONE_IN_N) -> "Holdout":
        """Find the exact cutoff without sorting. Requires `obs_id` and `is_test`."""
        stats = (
            plays.selectExpr(f"IF(is_test, NULL, {PLAY_ID}) AS id")
            .selectExpr(
                "count(id) AS rows",
                "min(id) AS low",
                "max(id) AS high",
                "count(*) AS total",
            )
            .first()
        )
        valid_size = stats.rows // one_in_n
        if valid_size == 0:
            raise ValueError(
                f"a holdout needs at least {one_in_n} labeled plays, but there are {stats.rows}"
            )
        sizes = {
            TRAIN: stats.rows - valid_size,
            VALID: valid_size,
            TEST: stats.total - stats.rows,
        }
        log.info("split sizes: %s", sizes)
        first_valid_row = nth_lowest(
            plays.filter("NOT is_test"), [PLAY_ID], sizes[TRAIN] + 1, stats
        )
        return cls(first_valid_row[PLAY_ID], sizes)

    def split(self) -> Column:
        return F.expr(
            f"""CASE WHEN is_test THEN '{TEST}'
            WHEN {PLAY_ID} < {self.first_valid_id}L THEN '{TRAIN}' ELSE '{VALID}' END"""
        )

    def assign(self, plays: DataFrame) -> DataFrame:
        """Add the `split` column."""
        return plays.withColumn("split", self.split())


def add_split(plays: DataFrame) -> DataFrame:
    """Compute the holdout cutoff for `plays` and add the `split` column."""
    return Holdout.of(plays).assign(plays)
