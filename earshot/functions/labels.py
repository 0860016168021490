"""Labels derived from the outcome of a play.

There are two labels. The model predicts only forward-button skips (`target`), while the reports
also count an unexplained stop as a skip (`skipped`). A null outcome is 0 for both.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.schemas import OUTCOME

# The values of `reason_end` that count as positive, for the model and for the reports.
TARGET_OUTCOMES = ("fwdbtn",)
SKIP_OUTCOMES = ("fwdbtn", "unknown")


def outcome_indicator(outcomes: Sequence[str]) -> Column:
    """Return 1 if the outcome exactly matches one of `outcomes`, else 0."""
    return F.when(F.col(OUTCOME).isin(*outcomes), 1).otherwise(0)


def target() -> Column:
    return outcome_indicator(TARGET_OUTCOMES)


def skipped() -> Column:
    return outcome_indicator(SKIP_OUTCOMES)


def is_labeled() -> Column:
    return F.isnotnull(OUTCOME)


def is_test() -> Column:
    """Flag plays with a null outcome as test rows, regardless of their source log."""
    return F.isnull(OUTCOME)
