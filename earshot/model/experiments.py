"""Retraining experiments: feature ablation, added features and time-based backtesting."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.features.context import DAYPART_COUNTS
from earshot.features.dictionary import CATALOG_CATEGORIES, code_column
from earshot.features.history import REPEAT_COUNTS
from earshot.features.holdout import TRAIN, VALID
from earshot.features.skip_history import SKIP_HISTORY_FEATURES, add_skip_history
from earshot.features.table import CATALOG_NUMERIC_COLUMNS, SESSION_FEATURES
from earshot.functions.clock import utc_date
from earshot.model.classifier import Settings, fit, training_set
from earshot.model.evaluation import overall_auc
from earshot.model.inputs import Examples, ModelInputs
from earshot.session import create_local_df, run_concurrently

FEATURE_GROUPS = {
    "none": (),
    "session": SESSION_FEATURES,
    "repetition": tuple(REPEAT_COUNTS),
    "profile": DAYPART_COUNTS,
    "catalog": (*CATALOG_NUMERIC_COLUMNS, *map(code_column, CATALOG_CATEGORIES)),
}
BACKTEST_MONTHS = 3


def run_ablation(examples: Examples, settings: Settings) -> DataFrame:
    """Return the validation AUC and the AUC loss after dropping each of the `FEATURE_GROUPS`."""
    variants = {
        name: examples.inputs.without(group) for name, group in FEATURE_GROUPS.items()
    }
    aucs = _valid_aucs(examples, variants, settings)
    rows = [
        (
            group,
            len(FEATURE_GROUPS[group]),
            auc,
            None if auc is None else aucs["none"] - auc,
        )
        for group, auc in aucs.items()
    ]
    schema = "dropped_group string, n_dropped int, valid_auc double, auc_loss double"
    return create_local_df(examples.rows.sparkSession, rows, schema)


def evaluate_skip_history_gain(examples: Examples, settings: Settings) -> DataFrame:
    """Return the validation AUC without and with `SKIP_HISTORY_FEATURES`, and the AUC gain.

    If `examples` lacks these features, it must include the user, timestamp, title and artist
    columns so that they can be computed.
    """
    inputs = examples.inputs.plus(SKIP_HISTORY_FEATURES)
    if not set(SKIP_HISTORY_FEATURES) <= set(examples.inputs.scalars):
        examples = replace(
            examples, rows=add_skip_history(examples.rows), inputs=inputs
        ).staged()
    variants = {"none": inputs.without(SKIP_HISTORY_FEATURES), "skip_history": inputs}
    aucs = _valid_aucs(examples, variants, settings)
    rows = [
        (name, auc, None if auc is None else auc - aucs["none"])
        for name, auc in aucs.items()
    ]
    schema = "added_group string, valid_auc double, auc_gain double"
    return create_local_df(examples.rows.sparkSession, rows, schema)


def _valid_aucs(
    examples: Examples, variants: Mapping[str, ModelInputs], settings: Settings
) -> dict[str, float | None]:
    """Return each feature subset's validation AUC, fitting concurrently on one training set."""
    with training_set(examples.split(TRAIN), examples.inputs, settings) as train_set:

        def fit_and_evaluate(inputs: ModelInputs) -> float | None:
            model = replace(train_set, inputs=inputs).fit(settings)
            return overall_auc(model, examples.split(VALID))

        tasks = [partial(fit_and_evaluate, inputs) for inputs in variants.values()]
        return dict(zip(variants, run_concurrently(examples.rows.sparkSession, tasks)))


def backtest(
    examples: Examples,
    settings: Settings,
    months: int = BACKTEST_MONTHS,
    max_concurrency: int = 3,
) -> DataFrame:
    """Return the AUC for each of the latest UTC months, training on all earlier labeled plays.

    `examples` must include `ts`. The AUC is null if the training or evaluation data lacks a class.
    """
    spark = examples.rows.sparkSession
    labeled_df = examples.rows.filter("NOT is_test AND ts IS NOT NULL").withColumn(
        "month", F.trunc(utc_date("ts"), "month")
    )
    # Safe to collect: one row per calendar month.
    monthly_totals = (
        labeled_df.groupBy("month").agg(F.count("*"), F.sum("target")).collect()
    )
    play_counts = {month: count for month, count, _ in monthly_totals}
    positive_counts = {month: count for month, _, count in monthly_totals}

    def evaluate_month(month: date) -> tuple:
        train_plays = sum(
            count for other, count in play_counts.items() if other < month
        )
        train_positives = sum(
            count for other, count in positive_counts.items() if other < month
        )
        auc = None
        if (
            0 < train_positives < train_plays
            and 0 < positive_counts[month] < play_counts[month]
        ):
            model = fit(
                labeled_df.filter(F.col("month") < month), examples.inputs, settings
            )
            auc = overall_auc(model, labeled_df.filter(F.col("month") == month))
        return month, train_plays, play_counts[month], positive_counts[month], auc

    eval_months = sorted(play_counts)[-months:]
    rows = run_concurrently(
        spark,
        [partial(evaluate_month, month) for month in eval_months],
        max_concurrency,
    )
    schema = "month date, train_plays bigint, eval_plays bigint, positives bigint, auc double"
    return create_local_df(spark, rows, schema)
