"""All URLs in this module are synthetic test data."""

from __future__ import annotations

import random

import pytest

from dinertrail.llm import queries, url_filter
from dinertrail.llm.url_filter import (
    UrlModel,
    classify_urls,
    lexical_features,
    train_url_model,
)
from dinertrail.operators.reshape import constant_table
from tests.llm.texts import make_random_text, with_clashing_columns
from tests.support import assert_rows, records, to_tuples


def make_pages_df(spark, rows):
    return with_clashing_columns(
        constant_table(spark, rows, "page_id bigint, url string")
    )


def make_labelled_urls_df(spark, rows):
    return constant_table(spark, rows, "url string, blocked boolean")


def made_up_url(number: int) -> tuple[str, bool]:
    """Return a (url, blocked) pair with a unique host. Blocked URLs differ by suffix, digits or query parameters."""
    rng, (host, page) = random.Random(number), make_random_text(number, 2).split()
    blocked_urls = [
        f"http://{host}.bad/{page}",
        f"http://{host}{rng.getrandbits(30)}.net/{page}",
        f"https://{host}.edu/{page}?a={page}&b=&c={host}&d=",
    ]
    allowed_url = f"https://{host}.{rng.choice(['net', 'edu'])}/{page}{rng.choice(['', '/2020', '?page=2'])}"
    return (rng.choice(blocked_urls), True) if number % 4 == 0 else (allowed_url, False)


@pytest.fixture(scope="module")
def model(spark) -> UrlModel:
    rows = [
        *map(made_up_url, range(2000)),
        (None, False),
        ("http://unlabelled.net", None),
    ]
    return train_url_model(
        make_labelled_urls_df(spark, rows), rows_per_class=600, n_trees=5
    )


def test_classifies_unseen_hosts_before_and_after_model_reload(
    spark, model, tmp_path, monkeypatch
):
    holdout = dict(enumerate(map(made_up_url, range(5000, 5600))))
    pages_df = make_pages_df(
        spark, [(page_id, url) for page_id, (url, _) in holdout.items()]
    )
    verdicts_table = classify_urls(pages_df, model).toArrow()
    assert (
        sum(
            (row["verdict"] == "block") == holdout[row["page_id"]][1]
            for row in records(verdicts_table)
        )
        >= 0.98 * 600
    )

    model.save(str(tmp_path / "model"))
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_SUFFIXES", 0)
    assert_rows(
        classify_urls(pages_df, UrlModel.load(spark, str(tmp_path / "model"))),
        to_tuples(verdicts_table),
    )


def test_suffix_statistics_cover_all_labelled_rows(model):
    assert sum(row["suffix_urls"] for row in records(model.suffixes)) == 2001
    assert model.block_rate == 500 / 2001


def test_longest_matching_rule_overrides_model(spark, model):
    long_path = "/fr/" + "x" * 200_000
    cases = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
        ),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None),
        "x://com/de/#": ("com", "/de/", "com/de/"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None),
        f"http://a\nb.com{long_path}": ("a\nb.com", long_path, "com/fr/"),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = [*enumerate(cases), (None, "x://com/de/#"), (None, "x://com/de/#")]
    verdicts_table = classify_urls(
        make_pages_df(spark, rows), model, queries.URL_RULES
    ).toArrow()
    assert_rows(
        verdicts_table.select(range(4)),
        [(page_id, *cases[url]) for page_id, url in rows],
    )
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    for row in records(verdicts_table):
        assert row["verdict"] == verdict_by_rule.get(
            row["rule"], "block" if row["block_score"] >= 0.5 else "allow"
        )


def test_extracts_lexical_features(spark):
    row = ("a://ab-1/x/y/?p=1&utm_id=%2", "ab-1", "/x/y/", "p=1&utm_id=%2")
    url_parts_df = constant_table(
        spark, [row], "url string, host string, path string, query string"
    )
    (features,) = records(url_parts_df.withColumns(lexical_features()))
    expected = {"path_depth": 2, "digit_ratio": 3 / 27, "host_entropy": 2}
    expected |= {"n_parameters": 2, "n_tracking_parameters": 1}
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_handles_empty_input_and_single_class_labels(spark, model):
    assert classify_urls(make_pages_df(spark, []), model).isEmpty()
    pages_df = make_pages_df(spark, [(1, "http://a.net/")])
    for rows, verdict in (([], "allow"), ([("http://b.net/", True)], "block")):
        assert (
            queries.url_verdicts(pages_df, make_labelled_urls_df(spark, rows)).first()[
                "verdict"
            ]
            == verdict
        )
