"""Batch scoring of new plays, and a per-user baseline to compare the model against."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.features.context import add_context, add_labels
from earshot.features.enrichment import Catalogs
from earshot.features.history import add_history_features
from earshot.features.holdout import TEST, TRAIN, add_split
from earshot.model.store import ModelStore
from earshot.operators.lookup import (
    Lookup,
    attach,
    skew_safe_semi_join,
    exclude_existing_keys,
)
from earshot.operators.reshape import union_all
from earshot.schemas import ARTIST, PLAY_COLUMNS, PLAY_ID, TRACK, USER
from earshot.storage.workspace import stage


def predict_listener_baseline(plays: DataFrame) -> DataFrame:
    """Predict each test play as its user's train positive rate, falling back to the global rate."""
    split_df = add_split(add_labels(plays))
    train_df = split_df.filter(F.col("split") == TRAIN)
    counts = F.count("*").alias("plays"), F.sum("target").alias("positives")
    user_counts = Lookup.of(train_df.groupBy(USER).agg(*counts), USER)
    global_rate = user_counts.rows.selectExpr("sum(positives) / sum(plays)").scalar()
    test_df = split_df.filter(F.col("split") == TEST)
    return attach(test_df, user_counts, spread_by=[PLAY_ID]).select(
        PLAY_ID,
        F.coalesce(F.expr("positives / plays"), global_rate).alias("pred_proba"),
    )


def score_export(
    export_df: DataFrame, existing_df: DataFrame, catalogs: Catalogs, store: ModelStore
) -> DataFrame:
    """Score the plays in `export_df` that are not in `existing_df`, with the live model and encoder.

    History features are computed over the union of existing and new plays. Only the history of
    users with a new play is shuffled.
    """
    new_df = exclude_existing_keys(
        stage(export_df.select(*PLAY_COLUMNS).distinct()), existing_df, PLAY_ID
    )
    history_df = existing_df.select(PLAY_ID, "ts", USER, "conn_country", TRACK, ARTIST)
    affected_history_df = skew_safe_semi_join(
        history_df, new_df.select(USER), spread_by=[PLAY_ID]
    )
    combined_df = add_context(
        stage(
            union_all([new_df.withColumn("is_new", F.lit(True)), affected_history_df])
        )
    )
    features_df = add_history_features(combined_df).filter("is_new")
    model, encoder = store.load()
    encoded_df = encoder.encode(features_df, catalogs, combined_df.filter("is_new"))
    return model.score(add_labels(encoded_df))
