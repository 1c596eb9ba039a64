import random

import pytest
from pyspark.sql.functions import lit

from servicebay.llm.queries import URL_RULES
from servicebay.llm.url_filter import UrlIndex, build_url_index, with_url_verdicts
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, table


def build_test_index(spark, rules, index_dir, **options):
    rules = with_clashing_columns(
        table(spark, "host string, path string, verdict string", rules)
    )
    return build_url_index(rules, str(index_dir), **options)


def collect_verdicts(spark, urls, index, **options):
    pages_df = with_clashing_columns(
        table(spark, "url string", [(url,) for url in urls])
    ).withColumn("host", lit(1))
    return (
        with_url_verdicts(pages_df, index, **options)
        .select("url", "host", "path", "rule", "verdict")
        .collect()
    )


def test_edge_case_urls(spark, tmp_path):
    long_host = "a." * 50_000 + "net"
    expected = [
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://example.com?x=/en/", "example.com", "", None, "allow"),
        (
            "HTTP://É.Example.COM/en/a#b",
            "É.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("://net/es/\n://com/", "net", "/es/\n://com/", "net/es/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        (f"http://{long_host}/fr/", long_host, "/fr/", "net/fr/", "block"),
    ]
    build_test_index(spark, URL_RULES, tmp_path)
    assert_same_rows(
        collect_verdicts(
            spark, [row[0] for row in expected], UrlIndex.load(spark, str(tmp_path))
        ),
        expected,
    )


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_applies_longest_matching_rule_despite_hash_collisions(
    spark, tmp_path, digest_bits
):
    rng = random.Random(0)

    def generate_host_and_path(max_path_length):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return (
            host,
            ("/" + "".join(rng.choices("xé/", k=9)))[: rng.randint(0, max_path_length)],
        )

    rules = [
        (*generate_host_and_path(6), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    expected = []
    for host, path in (generate_host_and_path(9) for _ in range(500)):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (
                f"http://{host}{path}",
                host,
                path,
                best and best[0] + best[1],
                best[2] if best else "block",
            )
        )
    invalid_rules = [(None, "/", "allow"), ("a", "b", "allow")]
    index = build_test_index(
        spark,
        rules + invalid_rules,
        tmp_path,
        keys_per_file=15,
        digest_bits=digest_bits,
    )
    assert_same_rows(
        collect_verdicts(spark, [row[0] for row in expected], index, default="block"),
        expected,
    )


def test_empty_inputs_and_index_build_errors(spark, tmp_path):
    with pytest.raises(ValueError, match="verdict"):
        build_test_index(spark, [("a", "/", None)], tmp_path)
    index = build_test_index(spark, [], tmp_path)
    assert [
        row.verdict for row in collect_verdicts(spark, ["http://a.com./"], index)
    ] == ["allow"]
    assert collect_verdicts(spark, [], index) == []
    with pytest.raises(FileExistsError):
        build_test_index(spark, [], tmp_path)
