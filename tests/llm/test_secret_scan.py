"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

import pytest

from earshot.llm import queries
from earshot.llm.trigrams import extract_required_trigrams
from tests.llm.samples import sort_rows, make_prose

EDGE_CASE_TEXTS = [
    None,
    "",
    "😀é PassWord = 'made-up1' and API_KEY:madeup/2",
    "token:token:abcdefgh secret=short passwd=exact6",
    f'token = "{"0a" * 12}" {"0a" * 11} {"1b" * 30}',
    f"AKIA{'X' * 15} AKIAAKIA{'X' * 12} akia{'x' * 16}",
    "İİ ſecret=notfound to\u212aen=notfound\nsecret=isfound",
    "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----",
    f"ghp_{'x' * 36} xoxb-{'0' * 10} eyJtYWRl.eyJ1cA.c2ln ftp://user:madeup@host.test/",
    make_prose(1, 100_000) + " token=at-the-end",
    "token=madeup " * 5000,
]


def collect_secrets(df) -> list[tuple]:
    return sort_rows(
        (doc_id, list(map(tuple, secrets))) for doc_id, secrets in df.collect()
    )


@pytest.mark.parametrize(
    "pattern, trigrams",
    [
        ("AKIA[A-Z0-9]+", {"aki", "kia"}),
        ("ab[cd]e?", {"abc", "abd", "bce", "bde"}),
        ("(one.*two|six)+", {"one", "two", "six"}),
        ("[0-9a-f]{24,}", None),
        ("abc|d", None),
        ("(abc)*", None),
        (r"\Qabc\E", None),
        ("[a-z&&[^b]]cde", None),
    ],
)
def test_extract_required_trigrams(pattern, trigrams):
    query = extract_required_trigrams(pattern)
    assert (query and query.trigrams()) == trigrams


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(0)
    fragments = "a b c ab bca [ab] [^a] . a? b* c+ ^".split()
    fragments += "(ab|c) (abc)+ (a|bc){2} (?=ab) (?!c) (abc.*|ca)".split()
    texts = ["".join(rng.choices("abcB", k=12)) for _ in range(200)]
    pruned_count = 0
    for _ in range(500):
        pattern = rng.choice(["", "(?i)"]) + "".join(rng.choices(fragments, k=4))
        if query := extract_required_trigrams(pattern):
            excluded = [
                text for text in texts if not query.holds(text.lower().__contains__)
            ]
            assert not any(re.search(pattern, text) for text in excluded), pattern
            pruned_count += len(excluded)
    assert pruned_count > 10_000
