import random
from fnmatch import fnmatchcase

import pytest

from tests.support import assert_rows_equal, get_physical_plan
from tieout.llm.queries import URL_RULES
from tieout.llm.url_filter import RULE_SCHEMA, UrlRule, index_rules, apply_url_rules
from tieout.settings import BROADCAST_BYTES, configured

# All URLs in this module are synthetic test data.


def test_longest_matching_rule_takes_precedence(table):
    cases = [
        (
            "https://WWW.Example.com/en/1?x=/es/#top",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        (
            "://net/fr/" + "x\n" * 500_000,
            "net",
            "/fr/" + "x\n" * 500_000,
            "net/fr/",
            "block",
        ),
        (
            "http://Ä.org/x.net/es/ftp://net/es/",
            "Ä.org",
            "/x.net/es/ftp://net/es/",
            None,
            "allow",
        ),
        ("example.net/es/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    result_df = apply_url_rules(
        table([(url, 1) for url, *_ in cases], "url string, host int"), URL_RULES
    )
    assert_rows_equal(result_df, cases)
    assert "Exchange" not in get_physical_plan(result_df)


def test_indexed_rule_lookup_matches_brute_force(table, both_plans):
    rng = random.Random(1)

    def join_random_tokens(tokens: list[str], separator: str) -> str:
        return separator.join(rng.choices(tokens, k=rng.randrange(1, 4)))

    def rule_matches(rule: UrlRule, host: str, path: str) -> bool:
        pattern = rule.path[:-1] if rule.path.endswith("$") else rule.path + "*"
        return (
            fnmatchcase(host, rule.host) or fnmatchcase(host, "*." + rule.host)
        ) and fnmatchcase(path, pattern)

    literals = ["ad", "ads", "bad", "x-ad", "cdn"]
    patterns = [*literals, *literals, "ad*", "*ad", "*"]
    paths = [
        "/" + join_random_tokens(patterns, "/") + rng.choice(["", "", "/", "$"])
        for _ in range(140)
    ] + [""] * 10
    rules = [
        UrlRule(rng.choice(["allow", "block"]), join_random_tokens(patterns, "."), path)
        for path in paths
    ]
    expected = []
    for host, path in [
        (
            join_random_tokens(literals, "."),
            rng.choice(["", *["/" + join_random_tokens(literals, "/")] * 9]),
        )
        for _ in range(600)
    ]:
        matches = [
            (-len(r.name), r.action == "allow", r.name, r.action)
            for r in rules
            if rule_matches(r, host, path)
        ]
        expected.append(
            (
                f"http://{host}{path}",
                host,
                path,
                *min(matches, default=(None, "block"))[-2:],
            )
        )
    assert_rows_equal(
        apply_url_rules(
            table([row[:1] for row in expected], "url string"), rules, default="block"
        ),
        expected,
    )


def test_accepts_rules_dataframe_with_nulls_duplicates_and_ties(table, both_plans):
    rules = [
        ("block", "Ads.org", None),
        ("allow", "ads.org", ""),
        *[("allow", "ads.org", "/ä b+$")] * 2,
    ]
    cases = [
        *[("http://x.ads.org/", "x.ads.org", "/", "ads.org", "block")] * 2,
        ("http://ads.org/ä b+?q", "ads.org", "/ä b+", "ads.org/ä b+$", "allow"),
        ("http://ads.org/ä b+\n", "ads.org", "/ä b+\n", "ads.org", "block"),
        ("http://x.org/ads.org", "x.org", "/ads.org", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = table(
        [(1, 2, 3, url) for url, *_ in cases],
        "page int, address int, `a.b` int, url string",
    )
    assert_rows_equal(
        apply_url_rules(pages_df, table(rules, RULE_SCHEMA)),
        [(1, 2, 3, *case) for case in cases],
    )


def test_blocklist_above_broadcast_threshold_with_skewed_token(spark, table):
    blocklist_df = spark.range(0, 30_000, 3).selectExpr(
        "'block' AS action", "'s' || id || '.com' AS host", "'' AS path"
    )
    rules_df = blocklist_df.union(table([("allow", "com", "/")], RULE_SCHEMA))
    pages_df = spark.range(30_000).selectExpr(
        "id", "'http://www.s' || id || '.com/' AS url"
    )
    with configured(spark, {BROADCAST_BYTES: 100_000}):
        expected = [
            (n, "com/", "allow") if n % 3 else (n, f"s{n}.com", "block")
            for n in range(30_000)
        ]
        assert_rows_equal(
            apply_url_rules(pages_df, rules_df).select("id", "rule", "verdict"),
            expected,
        )


def test_rule_is_indexed_by_rarest_complete_token():
    rules = [
        UrlRule("block", "ads.example.com", "/banner"),
        UrlRule("block", "*", "/track*"),
    ]
    assert list(index_rules(rules, {"com": 900, "example": 20, "ads": 50})) == [
        "example",
        "",
    ]


def test_handles_empty_inputs_and_rejects_invalid_rules(table):
    assert apply_url_rules(table([], "url string"), URL_RULES).collect() == []
    assert_rows_equal(
        apply_url_rules(table([("a://b",)], "url string"), []),
        [("a://b", "b", "", None, "allow")],
    )
    for invalid_args in (("deny", "com"), ("block", ""), ("block", "com", "en")):
        with pytest.raises(ValueError):
            UrlRule(*invalid_args)
