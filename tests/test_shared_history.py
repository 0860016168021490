"""Tests that skip history is computed in the same pass as the other history features."""

from earshot.features.skip_history import SKIP_HISTORY_FEATURES, add_skip_history
from earshot.model import experiments, inputs
from earshot.model.inputs import Examples
from earshot.plans import models
from earshot.schemas import ARTIST, TRACK, USER
from earshot.sources.catalogs import read_stored_catalogs
from earshot.sources.stored import read_all_plays
from earshot.storage.workspace import new_staging_path
from tests.helpers import assert_same_rows, get_physical_plan


def test_single_pass_matches_two_pass_result(either_way, awkward_dir):
    spark = either_way
    input_dfs = read_all_plays(spark, awkward_dir), *read_stored_catalogs(
        spark, awkward_dir
    )
    single_pass = Examples.build_with_skip_history(
        *input_dfs, new_staging_path(spark, "codes")
    )
    base_examples = Examples.build(*input_dfs, new_staging_path(spark, "codes"))
    two_pass_df = add_skip_history(base_examples.staged(USER, "ts", TRACK, ARTIST).rows)
    columns = (
        "obs_id",
        "split",
        "target",
        *base_examples.inputs.plus(SKIP_HISTORY_FEATURES).columns,
    )
    assert_same_rows(
        single_pass.staged().rows.select(*columns),
        two_pass_df.select(*columns).toArrow(),
    )


def test_skip_history_gain_uses_one_shuffle_and_three_sorts(
    spark, awkward_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        inputs, "stage", lambda df: plans.append(get_physical_plan(df)) or df
    )
    monkeypatch.setattr(experiments, "_valid_aucs", lambda *_: {})
    models.skip_history_gain(spark, awkward_dir)
    assert [(plan.count("- Exchange"), plan.count("Sort [")) for plan in plans] == [
        (1, 3)
    ]
