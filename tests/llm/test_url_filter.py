"""Test URL filtering against brute-force rule matching. All hosts are fictitious."""

import random
from fnmatch import fnmatchcase

from doorpin.llm.queries import URL_RULES
from doorpin.llm.url_filter import index_rules, apply_url_rules
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, get_physical_plan, tuples

RULES_SCHEMA = "pattern string, verdict string"


def run_url_filter(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, Host int", list(enumerate(urls)))
    )
    return apply_url_rules(pages_df, create_df(spark, RULES_SCHEMA, rules), **options)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://Example.ORG/es/1?q=/x#y": (
            "example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://a.b.example.org/en/17": (
            "a.b.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "block"),
        "http://example.org?/es/": ("example.org", "", None, "block"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "block"),
        "http://example.net/a.com/de/": ("example.net", "/a.com/de/", None, "block"),
        "x://É\n.com/de/\n://org/": ("É\n.com", "/de/\n://org/", "com/de/", "block"),
        "://com/fr/"
        + "a" * 100_000: ("com", "/fr/" + "a" * 100_000, "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    result_df = run_url_filter(spark, cases, URL_RULES, default="block")
    assert {
        url: tuple(rest)
        for url, *rest in tuples(result_df, "url", "host", "path", "rule", "verdict")
    } == cases
    assert tuples(result_df.select("_digest", "token", "page").distinct()) == [
        ("extra",) * 3
    ]


def test_wildcard_rules_match_brute_force(cluster_like):
    rng = random.Random(1)

    def generate_string(parts: list[str], max_parts: int) -> str:
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))

    targets = [
        (
            generate_string(["a", "b", ".", "-"], 5),
            "/" + generate_string(["a", "b", "/", "+", "\\E"], 4),
        )
        for _ in range(400)
    ]
    patterns = [
        (
            generate_string(["a", "b", ".", "-", "*"], 3),
            "/" + generate_string(["a", "b", "/", "+", "\\E", "*"], 3),
        )
        for _ in range(150)
    ]
    rules = [
        (*pattern, rng.choice(["allow", "block"]))
        for pattern in patterns + patterns[:40]
    ]
    expected = []
    for host, path in targets:
        matching_rules = [
            (len(rule_host + rule_path), verdict, rule_host + rule_path)
            for rule_host, rule_path, verdict in rules
            if fnmatchcase(f".{host}", f"*.{rule_host}")
            and fnmatchcase(path, f"{rule_path}*")
        ]
        expected.append(
            (len(expected), *max(matching_rules, default=(0, "allow", None))[1:])
        )

    urls = [f"http://{host}{path}" for host, path in targets]
    result_df = run_url_filter(
        cluster_like, urls, [(host + path, verdict) for host, path, verdict in rules]
    )
    assert tuples(result_df, "page_id", "verdict", "rule") == expected
    assert len({rule for *_, rule in expected}) > 20
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    url_tokens_df = create_df(
        spark,
        "token string",
        [("org",)] * 9 + [("example",)] * 5 + [("/news",)] * 7 + [("/ads",)],
    )
    token_by_pattern = {
        "example.org/news/": "example",
        "example.org/ads/": "/ads",
        "org/ads": "org",
        "*ads*/": "",
    }
    index_df = index_rules(
        create_df(
            spark, RULES_SCHEMA, [(pattern, "block") for pattern in token_by_pattern]
        ),
        url_tokens_df,
    )
    assert dict(tuples(index_df, "pattern", "token")) == token_by_pattern


def test_handles_invalid_rules_duplicate_pages_and_empty_input(spark):
    invalid_rules = [(None, "block"), ("", "block"), ("org/", None), ("org/", "maybe")]
    pages_df = create_df(
        spark, "page_id bigint, url string", [(None, "http://a.org/")] * 2
    )
    for rules in (invalid_rules, []):
        assert (
            tuples(
                apply_url_rules(pages_df, create_df(spark, RULES_SCHEMA, rules)),
                "rule",
                "verdict",
            )
            == [(None, "allow")] * 2
        )
    assert run_url_filter(spark, [], URL_RULES).isEmpty()
