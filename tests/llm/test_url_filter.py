import random
import re

import pyarrow.compute as pc
import pytest

from rowtide.llm import queries
from rowtide.llm.queries_sql import SITE_VERDICTS
from rowtide.llm.url_filter import UrlRule, UrlAction, classify_urls
from rowtide.llm.wildcards import WildcardAutomaton, escape
from tests.jobs.support import assert_equals_sql
from tests.llm.support import PAGE_SCHEMA, write_tables, make_pages_df, sample, table

# Maps each glob fragment to its equivalent regex.
GLOB_TO_REGEX = {
    **{char: re.escape(char) for char in "ab/.é😀"},
    **{
        "*a": "[^/]*a",
        "**b": ".*b",
        "?": "[^/]",
        "[a-c]": "[a-c]",
        "[!a]": "[^a]",
        r"\*": r"\*",
    },
}
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?next=/en/",
    "HTTP://WWW.Example.COM/en/#top",
    "http://a.www.example.com/en/x",
    "http://awww.example.com/en/x",
    "http://notexample.com/en/",
    "http://example.com/EN/",
    "http://example.com:8080/en/",
    "http://a.org/b.net/es/?to=http://example.com/en/",
    "http://net/fr/\nÉ😀%zz",
    "http://É.net/es/" + "x" * 20_000,
]


def test_url_verdicts_query_applies_site_rules_with_glob_fallback(
    spark, corpus_dir, tmp_path
):
    fallback_verdicts = {
        "http://my-casino.org": "block",
        "http://a.org/Login?x": "block",
    }
    fallback_verdicts |= {
        "http://roads.org/logins": "allow",
        "http://a.org/casino.html": "allow",
    }
    urls = (
        [url for (url,) in sample(corpus_dir, "pages", "url")]
        + EDGE_CASE_URLS
        + list(fallback_verdicts)
    )
    input_dir = write_tables(tmp_path, pages=table(enumerate(urls), PAGE_SCHEMA))
    result = queries.url_verdicts(spark, input_dir).toArrow().sort_by("page_id")
    site_verdicts = pc.if_else(result["rule"].is_valid(), result["verdict"], None)
    actual = result.select(range(4)).append_column("verdict", site_verdicts)
    assert_equals_sql(actual, SITE_VERDICTS, input_dir)
    assert result["verdict"].to_pylist()[-4:] == list(fallback_verdicts.values())


def test_automaton_matches_regex_across_multiple_machine_words():
    rng = random.Random(0)
    suffix_to_regex = {"": "", "*": "[^/]*", "**": ".*"}
    fragment_lists = [
        rng.choices(list(GLOB_TO_REGEX), k=rng.randint(3, 7)) for _ in range(99)
    ]
    rules = [
        (fragments, rng.choice(list(suffix_to_regex))) for fragments in fragment_lists
    ]
    rules += [(["a"] * 150, "*"), ([], "")]
    texts = [
        "".join(rng.choices("ab/.é😀*z", k=rng.randint(0, 9))) for _ in range(3_000)
    ]
    texts += ["a" * 149, "a" * 151]
    globs = ["".join(fragments) + suffix for fragments, suffix in rules]
    patterns = [
        re.compile("".join(map(GLOB_TO_REGEX.get, fragments)) + suffix_to_regex[suffix])
        for fragments, suffix in rules
    ]
    for start in (0, 50, 99):
        indexed_patterns = list(enumerate(patterns[start:]))
        expected = [
            next((i for i, pattern in indexed_patterns if pattern.fullmatch(text)), -1)
            for text in texts
        ]
        assert WildcardAutomaton(globs[start:]).first_match(texts).tolist() == expected


def test_escaped_text_matches_literally():
    automaton = WildcardAutomaton([escape(r"a*[b]?\c")])
    assert automaton.first_match([r"a*[b]?\c", r"aab!c"]).tolist() == [0, -1]


def test_urls_are_canonicalized_before_classification():
    canonical_urls = {
        "https://user:pw@A.Example.org.:443/private/x#y": "a.example.org/private/x",
        "http://example.org//open/../%70rivate/./": "example.org/private/",
        "http://example.org/../PRIVATE/x/..?Q=%41+b": "example.org/private/?q=a+b",
        "http://example.org": "example.org/",
        None: "/",
    }
    rules = [UrlRule.site(UrlAction.BLOCK, "example.org", "/private/")]
    classified = (
        classify_urls(make_pages_df(enumerate(canonical_urls)), rules)
        .orderBy("page_id")
        .collect()
    )
    assert [row.canonical_url for row in classified] == list(canonical_urls.values())
    assert [row.verdict for row in classified] == ["block"] * 3 + ["allow"] * 2


def test_block_rule_wins_ties_and_all_rows_are_classified():
    rules = [
        UrlRule.glob(UrlAction.ALLOW, "a.*/"),
        UrlRule.glob(UrlAction.BLOCK, "*.b/"),
    ]
    rows = [(None, "x://a.b"), (None, "x://a.b"), (1, "x://a.c"), (1, "x://c.c")]
    classified = (
        classify_urls(make_pages_df(rows), rules, default=UrlAction.BLOCK)
        .orderBy("host")
        .collect()
    )
    assert [(row.rule, row.verdict) for row in classified] == [
        ("*.b/", "block"),
        ("*.b/", "block"),
        ("a.*/", "allow"),
        (None, "block"),
    ]
    assert classify_urls(make_pages_df([]), []).collect() == []


def test_site_rule_requires_absolute_path():
    with pytest.raises(ValueError, match="slash"):
        UrlRule.site(UrlAction.BLOCK, "example.org", "private")
