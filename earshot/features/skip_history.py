"""Candidate features derived from a listener's prior skips.

These are the only features that use labels, so they are excluded from the feature table. To prevent
target leakage, each play uses only earlier plays from the train split, so neither its own label nor
a held-out label reaches the model (ordered target statistics, Prokhorenkova et al. 2018).
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.features.history import nullify_if_no_listener, scan_histories
from earshot.features.holdout import TRAIN
from earshot.operators.ordered import PriorOccurrences, sum_preceding
from earshot.schemas import ARTIST, TRACK

SKIP_HISTORY_FEATURES = (
    "user_skips",
    "user_skip_rate",
    "user_track_skips",
    "user_artist_skips",
)


def add_skip_history(
    plays: DataFrame, scan_fn: Callable[..., DataFrame] = scan_histories
) -> DataFrame:
    """Add `SKIP_HISTORY_FEATURES`. Requires `split` and `target`.

    The features count the listener's prior skips overall, per title and per artist. The skip rate
    is null until the listener has a prior training label, and all four are null for a null
    listener. Pass `add_history_features` as `scan_fn` to compute both feature sets in one shuffle.
    """
    with_train_labels = plays.withColumn(
        "_outcome", F.when(F.col("split") == TRAIN, F.col("target"))
    )
    with_skip_counts = scan_fn(
        with_train_labels,
        {
            "_known": sum_preceding("int(_outcome IS NOT NULL)"),
            "user_skips": sum_preceding("_outcome"),
        },
        user_track_skips=PriorOccurrences(TRACK, weight="_outcome"),
        user_artist_skips=PriorOccurrences(ARTIST, weight="_outcome"),
    )
    with_skip_rate = with_skip_counts.withColumn(
        "user_skip_rate", F.try_divide("user_skips", "_known")
    )
    return nullify_if_no_listener(with_skip_rate, SKIP_HISTORY_FEATURES).drop(
        "_outcome", "_known"
    )
