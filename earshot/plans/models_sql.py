"""DuckDB SQL for the baseline. Queries that depend on a fitted model have no SQL equivalent."""

from earshot.plans.features_sql import SPLITS, with_all_plays_cte

BASELINE_PREDICTIONS = with_all_plays_cte(f"""
    SELECT obs_id, coalesce(
        if(username IS NULL, NULL,
            avg(target) FILTER (split = 'train') OVER (PARTITION BY username)),
        avg(target) FILTER (split = 'train') OVER ()) AS pred_proba
    FROM plays JOIN ({SPLITS}) USING (obs_id) QUALIFY split = 'test'""")
