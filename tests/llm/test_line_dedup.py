import random
import re
from collections import Counter

from pyspark.sql import functions as F

from earshot.llm import queries
from earshot.llm.line_dedup import drop_boilerplate_lines, extract_visible_lines
from earshot.llm.settings import read_table
from earshot.llm.urls import url_host
from earshot.session import create_local_df
from tests.helpers import collect_by_key, get_physical_plan
from tests.llm.samples import (
    documents,
    has_conflicting_columns_intact,
    sort_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def run_line_dedup(
    rows: list[tuple], max_ratio: float = 0.1, min_pages: int = 3
) -> list[tuple]:
    """Return (id, cleaned text, dropped line count) for each (id, text, site) row by brute force."""
    pages_per_site = Counter(site for *_, site in rows)
    pages_per_line = Counter(
        (site, line)
        for _, text, site in rows
        for line in {line.strip(" \t\r") for line in (text or "").split("\n")}
        if site and line
    )
    boilerplate = {
        key
        for key, n in pages_per_line.items()
        if n >= min_pages and n / pages_per_site[key[0]] > max_ratio
    }
    result = []
    for page_id, text, site in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if (site, line.strip(" \t\r")) not in boilerplate
        ]
        result.append(
            (page_id, "\n".join(retained_lines), len(lines) - len(retained_lines))
        )
    return sort_rows(result)


def test_matches_brute_force_on_edge_case_pages(either_way):
    rng = random.Random(0)
    lines = [
        "",
        " ",
        "footer",
        " footer\r",
        "Footer",
        *[f"line {i}" for i in range(40)],
    ]
    sites = ["hot"] * 8 + ["a", "b", "", None]
    rows = [
        (i, "\n".join(rng.choices(lines, k=5)), rng.choice(sites)) for i in range(300)
    ]
    long_text = "\n".join(f"long {i}" for i in range(30_000))
    rows += [(None, None, "a"), (300, "", "a"), (301, "footer\n" * 9, "tiny")]
    rows += [(302, long_text, "c")] * 3
    pages_df = with_conflicting_columns(documents(either_way, rows))
    result_df = drop_boilerplate_lines(pages_df, site=F.col("source"))
    assert collect_sorted_tuples(
        result_df, "doc_id", "text", "n_dropped"
    ) == run_line_dedup(rows)
    assert has_conflicting_columns_intact(result_df)
    assert drop_boilerplate_lines(pages_df.limit(0), site=F.col("source")).isEmpty()


def test_drops_only_lines_exceeding_ratio_per_host(spark):
    rows = [
        (f"http://A.test/{i}", "half\nmore" if i < 3 else "more" * (i < 4))
        for i in range(6)
    ]
    rows += [("http://b.test/", "more")]
    result = drop_boilerplate_lines(
        create_local_df(spark, rows, "url string, text string"), 0.5
    )
    result = collect_by_key(result, "url", "text", "n_lines")
    expected = [("half", 2), ("", 1), ("", 0), ("", 0), ("more", 1)]
    assert [result[url] for url, _ in rows[2:]] == expected


def test_extracts_visible_lines(spark):
    expected = {
        None: None,
        "": "",
        "<title>t</title><script>'</p>'</script><!-- <p> -->": "",
        "<li> a<B>b</B> <li>1 < 2<br>": "ab\n1 < 2",
        "&amp;lt; &copy;&#65;&#x1F600; &unknown; &#xD800; & &": "&lt; ©A😀 &unknown; &#xD800; & &",
    }
    pages_df = create_local_df(spark, zip(expected), "html string").repartition(1)
    result_df = pages_df.withColumn("text", extract_visible_lines(F.col("html")))
    assert collect_by_key(result_df, "html", "text") == expected


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    pages_df = read_table(spark, sample_dir, "pages")
    expected = run_line_dedup(
        collect_sorted_tuples(
            pages_df.select("page_id", extract_visible_lines(F.col("html")), url_host())
        )
    )
    result_df = queries.strip_page_boilerplate(spark, sample_dir)
    assert collect_sorted_tuples(result_df, "page_id", "text", "n_dropped") == expected
    assert any(n_dropped for *_, n_dropped in expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
