"""URL filter tests using synthetic URLs and rules."""

import random

import pyarrow as pa
import pytest

from draftlake.errors import TableTooLargeError
from draftlake.llm.jobs import URL_RULES
from draftlake.llm.url_filter import DigestIndex, UrlRules
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows


def make_rules_df(spark, rows):
    return spark.createDataFrame(rows, "host string, path string, action string")


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_host = "a." * 50_000 + "net"
    long_path = "/" + "x" * 100_000
    cases = {
        "http://WWW.Example.NET/en/a?q=/#f": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "://É.org/fr/x://net/": ("É.org", "/fr/x://net/", "org/fr/", "allow"),
        "x://.net/\n": (".net", "/\n", "net/", "block"),
        f"http://{long_host}{long_path}": (long_host, long_path, "net/", "block"),
        **dict.fromkeys(["example.net/", "", "://", None], ("", "", None, "allow")),
    }
    pages_df = with_conflicting_columns(make_pages_df(spark, cases))
    verdicts_df = UrlRules.build(make_rules_df(spark, URL_RULES)).judge(
        pages_df.union(pages_df)
    )
    expected = [(page_id, *case, "mine") for page_id, case in enumerate(cases.values())]
    assert collect_sorted_rows(
        verdicts_df, "page_id", "host", "path", "rule", "verdict", "digest"
    ) == sorted(expected * 2)


def test_multi_segment_rule_index_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_address():
        host = ".".join(rng.choices(["a", "b", "ab", "cc"], k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))

    actions = {generate_address(): rng.choice(["allow", "block"]) for _ in range(150)}
    addresses = [generate_address() for _ in range(500)]

    def match_longest_rule(host, path):
        matching_rules = [
            (h, p)
            for h, p in actions
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            ("".join(best_match), actions[best_match])
            if best_match
            else (None, "block")
        )

    rules_df = make_rules_df(
        spark, [(*rule, action) for rule, action in actions.items()]
    )
    rules = UrlRules.build(rules_df, segment_bytes=500)
    verdicts_df = rules.judge(
        make_pages_df(spark, [f"http://{h}{p}" for h, p in addresses]), default="block"
    )
    assert len(rules.files) > 3
    expected = [
        (page_id, *match_longest_rule(*address))
        for page_id, address in enumerate(addresses)
    ]
    assert collect_sorted_rows(verdicts_df, "page_id", "rule", "verdict") == expected


def test_digest_collision_is_not_a_match():
    index_data = {
        "digest": [-5, 7, 7, 7],
        "rule": ["z/", "a/", "b/", "c/"],
        "blocks": [False] * 3 + [True],
    }
    keys = pa.array([["c/"], ["d/"], ["b/"], [], ["z/"]])
    digests = pa.array([[7], [7], [7], [], [9]])
    matches = DigestIndex([pa.record_batch(index_data)], 1).longest_listed(
        keys, digests
    )
    assert matches.field("rule").to_pylist() == ["c/", None, "b/", None, None]
    assert matches.field("blocks").to_pylist() == [True, None, False, None, None]


def test_handles_conflicting_and_incomplete_rules(spark):
    rules = [
        *[
            ("BOTH.test", "/", "allow"),
            ("both.test", "/", "block"),
            ("any.test", None, "block"),
        ],
        *[
            ("bare.test", "x", "block"),
            (None, "/", "block"),
            ("", "", "block"),
            ("test", "/", None),
        ],
    ]
    urls = [
        "x://both.test/",
        "x://any.test",
        "x://bare.test/xy",
        "x://other.test/",
        None,
    ]
    verdicts_df = UrlRules.build(make_rules_df(spark, rules)).judge(
        make_pages_df(spark, urls)
    )
    assert [
        verdict for _, verdict in collect_sorted_rows(verdicts_df, "page_id", "verdict")
    ] == ["block"] * 3 + ["allow"] * 2


def test_handles_empty_tables_and_enforces_size_limit(spark):
    empty_rules = UrlRules.build(make_rules_df(spark, []))
    assert collect_sorted_rows(
        empty_rules.judge(make_pages_df(spark, ["x://net/"])), "rule", "verdict"
    ) == [(None, "allow")]
    assert empty_rules.judge(make_pages_df(spark, [])).isEmpty()
    with pytest.raises(TableTooLargeError):
        UrlRules.build(make_rules_df(spark, URL_RULES), max_bytes=10)
