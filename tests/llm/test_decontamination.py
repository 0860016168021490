import random

import pytest

from earshot.llm import queries
from earshot.llm.decontamination import MatchConfig, decontaminate, flag_contaminated
from earshot.llm.edit_matching import ItemMatcher, normalised, substring_edit_distance
from earshot.session import create_local_df
from tests.helpers import collect_by_key, get_physical_plan
from tests.llm.samples import (
    documents,
    has_conflicting_columns_intact,
    sort_rows,
    make_prose,
    read_stored_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(item: str, text: str) -> int:
    """Return the minimum edit distance from `item` to any substring of `text` by textbook DP."""
    row = [0] * (len(text) + 1)
    for item_char in item:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (item_char != text_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "x", "é"]) + text[pos + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize("error_rate", [0, 0.01, 0.1, 0.25, 0.6])
def test_matcher_agrees_with_reference_edit_distance(error_rate):
    rng = random.Random(error_rate)

    def random_text(length: int) -> str:
        return "".join(rng.choices("abcá😀", k=length))

    items = [random_text(length) for length in (1, 7, 20, 41, 64, 65, 130)]
    texts = ["", random_text(300)] + [
        random_text(rng.choice([0, 90]))
        + apply_random_edits(item, num_edits, rng)
        + random_text(rng.choice([0, 30]))
        for item in items
        for num_edits in [
            int(error_rate * len(item)) + extra_edits for extra_edits in (0, 0, 1, 2, 4)
        ]
    ]
    distances = {
        (t, i): reference_edit_distance(item, text)
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    assert all(
        substring_edit_distance(items[i], texts[t]) == d
        for (t, i), d in distances.items()
    )
    expected = {
        (t, i): d
        for (t, i), d in distances.items()
        if d <= int(error_rate * len(items[i]))
    }
    assert ItemMatcher(items, error_rate).search(texts) == expected


@pytest.mark.parametrize("block_chars", [300, 1_000_000])
def test_flags_contaminated_edge_case_documents_for_any_block_size(
    either_way, block_chars
):
    first_item = make_prose(1, 40)
    second_item = make_prose(2, 40)
    items = [(7, first_item), (7, first_item), (5, first_item), (None, second_item)]
    items += [(8, None), (9, "ba"), (3, " " * 40)]
    benchmark_df = create_local_df(either_way, items, ITEM_SCHEMA)
    rows = [
        (1, make_prose(3) + "\n" + first_item.upper().replace(" ", " \n ")),
        (2, make_prose(4, 200_000) + second_item[:50] + "###" + second_item[50:]),
        (2, make_prose(5)),
        (None, first_item),
        (None, first_item),
        (3, first_item[: len(first_item) // 2]),
        (4, None),
        (5, ""),
    ]
    docs_df = with_conflicting_columns(documents(either_way, rows))
    result_df = flag_contaminated(
        docs_df, benchmark_df, MatchConfig(block_chars=block_chars)
    )
    clean_rows = [(doc_id, False, 0, None, None) for doc_id in (2, 3, 4, 5)]
    contaminated_rows = [
        (1, True, 2, 5, 0),
        (2, True, 1, None, 3),
        *[(None, True, 2, 5, 0)] * 2,
    ]
    columns = "doc_id", "contaminated", "n_items", "item_id", "distance"
    assert collect_sorted_tuples(result_df, *columns) == sort_rows(
        clean_rows + contaminated_rows
    )
    assert has_conflicting_columns_intact(result_df)


def test_single_block_benchmark_uses_one_scan_and_no_join(strained, sample_dir):
    docs_df, benchmark_df = (
        strained.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    for operator in flag_contaminated, decontaminate:
        plan = get_physical_plan(operator(docs_df, benchmark_df))
        assert plan.count("ArrowEvalPython") == plan.count("Scan parquet") == 1
        assert "Exchange" not in plan and "Join" not in plan


def test_handles_empty_tables(spark):
    docs_df = documents(spark, [(1, make_prose(1))])
    benchmark_df = create_local_df(spark, [(1, make_prose(1))], ITEM_SCHEMA)
    assert decontaminate(docs_df, benchmark_df).isEmpty()
    assert decontaminate(docs_df.limit(0), benchmark_df).isEmpty()
    assert collect_sorted_tuples(
        decontaminate(docs_df, benchmark_df.limit(0))
    ) == collect_sorted_tuples(docs_df)


def test_only_verbatim_leaks_have_zero_distance_on_sample_data(spark, sample_dir):
    items = [
        normalised(text)
        for (text,) in read_stored_rows(sample_dir, "benchmark", "text")
    ]
    texts = dict(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    distances = collect_by_key(
        queries.detect_benchmark_leaks(spark, sample_dir), "doc_id", "distance"
    )
    verbatim_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(i in normalised(text) for i in items)
    }
    assert distances.keys() == texts.keys()
    assert verbatim_ids and verbatim_ids == {
        doc_id for doc_id, distance in distances.items() if distance == 0
    }
