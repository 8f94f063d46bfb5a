import random
import re
from collections import Counter
from itertools import combinations

from tests.llm.samples import with_conflicting_columns
from tests.support import assert_same_rows
from titlemill.llm.jobs import SITE_RULES
from titlemill.llm.url_rules import classify_urls, mine_rules
from titlemill.runtime.session import create_small_df


def make_pages(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id bigint, url string")
    )


def examples(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "url string, verdict string")
    )


def reference_url_tokens(url):
    parts = zip(
        ("host", "path", "query"),
        re.search("://([^/?#]*)([^?#]*)([^#]*)", url.lower()).groups(),
    )
    return sorted(
        {
            f"{name}:{token}"
            for name, part in parts
            for token in re.findall("[a-z0-9]+", part)
        }
    )


def brute_force_rules(rows, min_support, min_confidence):
    itemset_counts = Counter()
    rule_support = Counter()
    for url, verdict in set(rows):
        for size in range(1, len(tokens := reference_url_tokens(url)) + 1):
            itemset_counts.update(combinations(tokens, size))
            rule_support.update(
                (itemset, verdict) for itemset in combinations(tokens, size)
            )
    frequent_rules = {
        rule: n / itemset_counts[rule[0]]
        for rule, n in rule_support.items()
        if n >= min_support
    }
    confident_rules = {
        rule: confidence
        for rule, confidence in frequent_rules.items()
        if confidence >= min_confidence
    }
    for (itemset, verdict), confidence in confident_rules.items():
        if all(
            confidence > confident_rules.get((subset, verdict), 0)
            for subset in combinations(itemset, len(itemset) - 1)
        ):
            yield confidence, rule_support[itemset, verdict], verdict, list(itemset)


def test_site_rules_match_subdomains_and_prefer_longest_match(spark):
    cases = [
        (
            "https://A.Example.NET/en/x?q=/de/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        (
            "x://example.com/de/http://org/fr/",
            "example.com",
            "/de/http://org/fr/",
            "example.com/de/",
            "block",
        ),
        ("://ORG/fr/\nmore", "org", "/fr/\nmore", "org/fr/", "allow"),
        ("http://É.net:80/", "É.net:80", "/", None, "allow"),
        (
            "http://" + "a." * 20_000 + "net/",
            "a." * 20_000 + "net",
            "/",
            "net/",
            "block",
        ),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(
        make_pages(spark, [(None, case[0]) for case in cases]), SITE_RULES
    )
    assert_same_rows(classified_df.drop("page_id", "mined_rule"), cases)


def test_mined_rules_and_verdicts_match_brute_force(cluster_like):
    rng, urls = random.Random(0), []
    for i in range(700):
        host = rng.choice(["free-prize", "free-books", "prize-list", "news"])
        urls.append(
            f"http://{host}.{rng.choice(['test', 'org'])}/{rng.choice(['fr', 'ads', 'a'])}/{i}"
        )
    blocked_flags = [
        ("free-prize" in url or "news.test/ads" in url) ^ (rng.random() < 0.03)
        for url in urls
    ]
    labelled = [
        (url, "block" if is_blocked else "allow")
        for url, is_blocked in zip(urls[:500], blocked_flags)
    ]
    noise = [(None, "block"), ("no scheme", "block"), (urls[600], None), *labelled[:9]]
    rules_df = mine_rules(examples(cluster_like, labelled + noise))
    expected = list(brute_force_rules(labelled, 10, 0.9))
    assert_same_rows(
        rules_df.select("confidence", "support", "verdict", "tokens"), expected
    )
    assert ("block", ["host:free", "host:prize"]) in [rule[2:] for rule in expected]

    def reference_classify(url):
        matching_rules = [
            rule
            for rule in expected
            if url
            and "org/fr/" not in url
            and {*rule[3]} <= {*reference_url_tokens(url)}
        ]
        return (
            (max(matching_rules)[2], " ".join(max(matching_rules)[3]))
            if matching_rules
            else ("allow", None)
        )

    rows = [
        *enumerate(urls[500:]),
        (0, urls[500]),
        (None, None),
        (1, "http://elsewhere.invalid/"),
    ]
    classified_df = classify_urls(
        make_pages(cluster_like, rows), SITE_RULES, rules_df
    ).select("page_id", "verdict", "mined_rule")
    assert_same_rows(
        classified_df, [(page_id, *reference_classify(url)) for page_id, url in rows]
    )


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    long_url = "http://deep.test/" + "/".join(f"part{i}" for i in range(60))
    rows = [(f"{long_url}/{n}", "block") for n in range(30)] + [
        (f"http://flat.test/{n}", "allow") for n in range(30)
    ]
    rules_df = mine_rules(examples(spark, rows))
    assert rules_df.filter("verdict = 'block'").count() == 61
    classified_df = classify_urls(
        make_pages(spark, [(1, f"{long_url}/new"), (2, "http://flat.test/new")]),
        (),
        rules_df,
        default="block",
    )
    assert_same_rows(
        classified_df.select("page_id", "verdict"), [(1, "block"), (2, "allow")]
    )


def test_rules_mined_from_long_urls_match_brute_force(cluster_like):
    # Synthetic URLs with 13 or more frequent tokens. For shop.test, colour and shape predict the verdict only jointly.
    rng, rows = random.Random(1), []
    for i in range(80):
        colour = ["red", "blue"][i % 2]
        shape = ["round-ish", "square"][i // 2 % 2]
        url = f"http://shop.test/a/b/c/d/e/f/g/h/{colour}/{shape}/{i}?{rng.choice(['x', 'y', 'x&y'])}"
        rows.append((url, "block" if i % 4 in (0, 3) or i == 1 else "allow"))
    rows += [
        (f"http://shop.test/{'/'.join('abcdefgh'[: 4 + n % 5])}/n{n}?x", "allow")
        for n in range(60)
    ]
    rows += [(f"http://spam.invalid/s{n}", "block") for n in range(60)]
    rules_df = mine_rules(examples(cluster_like, rows))
    expected = list(brute_force_rules(rows, 10, 0.9))
    assert ("block", ["path:red", "path:round"]) in [rule[2:] for rule in expected]
    token_counts = Counter(
        token for url, _ in rows for token in reference_url_tokens(url)
    )
    expected_with_anchors = [
        (*rule, min(rule[3], key=token_counts.get)) for rule in expected
    ]
    assert_same_rows(
        rules_df.select("confidence", "support", "verdict", "tokens", "anchor"),
        expected_with_anchors,
    )


def test_rule_confidence_accounts_for_long_urls(spark):
    # Synthetic data: "promo" appears in 100 short blocked URLs and 300 long allowed URLs.
    long_url = "http://news.test/" + "/".join(f"part{i}" for i in range(12))
    rows = [(f"http://s{n}/promo", "block") for n in range(100)] + [
        (f"{long_url}/promo/{n}", "allow") for n in range(300)
    ]
    classified_df = classify_urls(
        make_pages(spark, [(1, "http://other/promo")]),
        (),
        mine_rules(examples(spark, rows)),
    )
    assert_same_rows(classified_df.select("verdict", "mined_rule"), [("allow", None)])
