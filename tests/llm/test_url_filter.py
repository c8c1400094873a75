"""Test URL rules on hand-written cases and boosted trees on held-out data. URLs are synthetic."""

import random
import string

import pyarrow as pa
import pytest

from sparkmarts.llm.boosting import train_boosted_trees
from sparkmarts.llm.queries import URL_RULES, url_verdicts
from sparkmarts.llm.url_filter import (
    classify_urls,
    label_by_host_words,
    train_url_model,
)
from tests.llm.corpus import (
    PAGES_SCHEMA,
    create_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset

LABELLED_URLS_SCHEMA = pa.schema(
    {"page_id": "int64", "url": "string", "blocked": "bool"}
)
CASES = [
    ("http://org/", "org", "/", "org/"),
    ("http://a.org", "a.org", "", None),
    ("http://a.org?/es/", "a.org", "", None),
    ("http://cyborg/", "cyborg", "/", None),
    ("HTTP://É.Example.ORG/es/X?a#b", "É.example.org", "/es/X", "example.org/es/"),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/"),
    ("http://example.org/en/17#/", "example.org", "/en/17", "example.org/en/1"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None),
    ("x?y=://a.com/de/\n://b.org/", "a.com", "/de/\n://b.org/", "com/de/"),
    ("://a.com/fr/" + "x🙂" * 20_000, "a.com", "/fr/" + "x🙂" * 20_000, "com/fr/"),
    ("example.org/es/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def labelled_url(number: int) -> tuple:
    """Generate a labelled URL row. Each blocked category is distinguished by a different feature."""
    rng = random.Random(number)
    domain = generate_text(number, 1)
    path = f"/{generate_text(-number, 1)}"
    query = ""
    suffix = "org"
    category = number % 10
    if category == 0:
        domain = "".join(rng.choices(string.ascii_lowercase + string.digits * 2, k=12))
    elif category == 1:
        query = "?" + "&".join(
            f"{letter}=x" for letter in "abcdef"[: rng.randint(4, 6)]
        )
    elif category == 2:
        suffix = "bad"
    elif category == 3:
        path = "/a" * rng.randint(5, 7)
    elif category == 4:
        query = f"?q={generate_text(number, 3).replace(' ', '+')}"
    return number, f"https://{domain}.{suffix}{path}{query}", category < 4


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(labelled_url, range(1_000)),
        (None, None, True),
        (None, "http://a.org/", None),
    ]
    return train_url_model(
        add_conflicting_columns(create_df(spark, rows, LABELLED_URLS_SCHEMA), "suffix")
    )


def test_classifies_held_out_urls_accurately(spark, model):
    held_out_df = create_df(
        spark, map(labelled_url, range(1_000, 2_000)), LABELLED_URLS_SCHEMA
    )
    classified_df = classify_urls(held_out_df, model, {}).join(held_out_df, "page_id")
    assert classified_df.filter("blocked = (verdict = 'block')").count() >= 990


def test_uses_longest_matching_rule_with_model_fallback(spark, model):
    pages = [(n or None, case[0]) for n, case in enumerate(CASES)] * 2
    classified_df = classify_urls(
        add_conflicting_columns(create_df(spark, pages, PAGES_SCHEMA), "host"),
        model,
        URL_RULES,
    )
    expected = [(n or None, *case[1:]) for n, case in enumerate(CASES)] * 2
    assert to_multiset(classified_df, "page_id", "host", "path", "rule") == to_multiset(
        expected
    )
    for row in classified_df.collect():
        assert row.verdict == URL_RULES.get(
            row.rule, "block" if row.block_score > 0.5 else "allow"
        )


def test_trees_learn_feature_interaction_and_converge_to_true_rates(spark):
    train_df = spark.range(8_000).selectExpr(
        "id % 10 AS x", "id div 10 % 10 AS y", "id div 100 AS z"
    )
    train_df = train_df.selectExpr(
        "*", "if(x > 6 AND y < 5, 0.75, 0.125) AS rate", "z / 80 < rate AS yes"
    )
    trees = train_boosted_trees(train_df, ["x", "y"], "yes", depth=2)
    predictions = train_df.select("rate", trees.probability()).distinct().collect()
    assert all(
        probability == pytest.approx(float(rate), abs=0.01)
        for rate, probability in predictions
    )


@pytest.mark.parametrize("labels", [[], [False], [True]])
def test_empty_or_single_class_training_data_gives_constant_verdict(spark, labels):
    trained_model = train_url_model(
        create_df(
            spark, [(1, "http://a/", label) for label in labels], LABELLED_URLS_SCHEMA
        )
    )
    classified_df = classify_urls(
        create_df(spark, [(1, "http://b/")], PAGES_SCHEMA), trained_model, {}
    )
    assert classified_df.first().verdict == ("block" if any(labels) else "allow")


def test_weak_labels_match_whole_words_in_host(spark):
    urls = {
        "http://m.Ads-x.example/": True,
        "http://roads.example/ads": False,
        None: False,
    }
    assert to_multiset(
        label_by_host_words(create_df(spark, enumerate(urls), PAGES_SCHEMA))
    ) == to_multiset(urls.items())


def test_query_blocks_spam_hosts_when_no_rule_matches(spark, medium_data):
    unmatched_rows = url_verdicts(spark, medium_data).filter("rule IS NULL").collect()
    outcomes = {(row.verdict, "-" in row.host) for row in unmatched_rows}
    assert outcomes == {("allow", False), ("block", True)}
