"""URL filtering with a short list of site rules and association rules mined from labeled URLs.

Pattern growth finds the itemsets of URL tokens that frequently occur with a verdict. As in FP-growth, an itemset is
extended from its conditional pattern base, but the search is level-wise, so itemsets that can only lead to redundant
rules are pruned early. Rules below the minimum support or confidence are dropped, as are those made redundant by a
more general rule. The rest go into an inverted index keyed by their rarest token, so each URL is only checked against
candidate rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlemill.llm.corpus import broadcast_if_small, materialize, stashed
from titlemill.operators.frames import union_all
from titlemill.operators.joins import lookup_join
from titlemill.runtime.session import create_small_df

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULE_SCHEMA = "anchor string, tokens array<string>, verdict string, support bigint, confidence double"


class SiteRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PruningConfig:
    """Thresholds for keeping a mined rule.

    A rule must correctly classify at least ``min_examples`` examples, ``min_support`` of all examples, and
    ``min_confidence`` of those it matches. Its confidence must also exceed that of the same rule with any one token
    removed.
    """

    min_support: float = 0.002
    min_examples: int = 10
    min_confidence: float = 0.9


def classify_urls(
    pages_df: DataFrame,
    site_rules: Sequence[SiteRule],
    mined_rules_df: DataFrame | None = None,
    default: str = ALLOW,
) -> DataFrame:
    """Return each row's ``page_id`` and ``url`` with ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule``.

    The longest matching site rule takes precedence, and block wins ties. If none matches, the matching rule from
    ``mine_rules`` with the highest confidence, then support, applies, falling back to ``default``. ``mined_rule``
    holds the tokens of the mined rule that was applied. A null URL, or one without ``://``, has an empty host and path
    and matches no rule. Ids may be null or duplicated.
    """
    parsed_df = pages_df.select(
        "page_id", "url", url_host().alias("host"), _extract_url_part(2).alias("path")
    )
    classified_df = parsed_df.withColumn("listed", _longest_matching_rule(site_rules))
    if mined_rules_df is None:
        classified_df = classified_df.withColumn(
            "best", F.lit(None).cast("struct<verdict: string, tokens: array<string>>")
        )
    else:
        unmatched_urls_df = (
            classified_df.filter("listed IS NULL").select("url").distinct()
        )
        classified_df = lookup_join(
            classified_df,
            _match_mined_rules(unmatched_urls_df, mined_rules_df),
            "url",
            "left",
        )
    verdict = F.coalesce("listed.verdict", "best.verdict", F.lit(default)).alias(
        "verdict"
    )
    return classified_df.select(
        *parsed_df.columns,
        "listed.rule",
        verdict,
        F.array_join("best.tokens", " ").alias("mined_rule"),
    )


@stashed
def mine_rules(
    examples: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Mine association rules from all rows of ``url`` and ``verdict``.

    Returns ``anchor`` (the rule's rarest token), ``tokens``, ``verdict``, ``support`` and ``confidence``. Every token
    of every URL is used, so the result equals that of an exhaustive search. Examples are deduplicated, and those with
    a null or no tokens are ignored. Empty input yields no rules.
    """
    valid_df = (
        examples.select("url", "verdict")
        .filter(F.col("verdict").isin(ALLOW, BLOCK))
        .distinct()
    )
    transactions_df = valid_df.select("verdict", url_tokens().alias("tokens")).filter(
        "size(tokens) > 0"
    )
    transactions_df = materialize(
        transactions_df.withColumn("example", F.monotonically_increasing_id())
    )
    num_examples = transactions_df.count()
    min_count = max(pruning.min_examples, pruning.min_support * num_examples, 1)
    if num_examples < min_count:
        return create_small_df(examples.sparkSession, [], _RULE_SCHEMA)

    occurrences_df = transactions_df.select(
        "example", "verdict", F.explode("tokens").alias("token")
    )
    item_tokens_df = broadcast_if_small(
        materialize(_find_frequent_items(occurrences_df, min_count))
    )
    levels = _grow_rules(
        materialize(_build_pattern_base(occurrences_df, item_tokens_df)), min_count
    )
    rules_df = (
        union_all(levels)
        .filter(F.col("confidence") >= pruning.min_confidence)
        .filter("confidence > to_beat")
    )
    return _expand_rules(rules_df, item_tokens_df, len(levels))


def url_host() -> Column:
    """Extract the text of ``url`` from after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    return F.translate(_extract_url_part(1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_tokens() -> Column:
    """Extract the distinct alphanumeric tokens of ``url``, lowercased and prefixed with host, path or query."""

    def extract_prefixed_tokens(prefix: str, group_index: int) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(_extract_url_part(group_index)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{prefix}:"), token))

    return F.array_distinct(
        F.concat(
            extract_prefixed_tokens("host", 1),
            extract_prefixed_tokens("path", 2),
            extract_prefixed_tokens("query", 3),
        )
    )


def _extract_url_part(group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce(F.col("url").cast("string"), F.lit("")), _URL_PATTERN, group_index
    )


def _longest_matching_rule(rules: Sequence[SiteRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matches = []
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, rule)
    ):
        outcome = F.struct(
            F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        matches.append(
            F.when(
                dotted_host.endswith(f".{rule.host}")
                & F.col("path").startswith(rule.path),
                outcome,
            )
        )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _find_frequent_items(occurrences_df: DataFrame, min_count: float) -> DataFrame:
    """Return each frequent ``token`` with its example count (``covered``) and an ``item`` id ordered by that count.

    Tokens that always co-occur, detected by a 128-bit fingerprint of their examples, are merged into one item. They
    are interchangeable in a rule, and a rule containing two of them is redundant.
    """
    fingerprint = F.expr(
        "array(bit_xor(xxhash64(1, example)), bit_xor(xxhash64(2, example))) AS fingerprint"
    )
    token_counts_df = occurrences_df.groupBy("token").agg(
        F.count("*").alias("covered"), fingerprint
    )
    frequent_df = token_counts_df.filter(F.col("covered") >= min_count)
    merged_df = materialize(
        frequent_df.groupBy("covered", "fingerprint").agg(
            F.collect_list("token").alias("tokens")
        )
    )
    items_df = merged_df.orderBy("covered", "fingerprint").withColumn(
        "item", F.monotonically_increasing_id()
    )
    return items_df.select("item", "covered", F.explode("tokens").alias("token"))


def _build_pattern_base(
    occurrences_df: DataFrame, item_tokens_df: DataFrame
) -> DataFrame:
    """Build the initial pattern base.

    Each row has an empty prefix (``items``), its candidate extensions (``rest``, rarest first), and the ``allowed``
    and ``blocked`` example counts.
    """
    sorted_items = F.expr("sort_array(collect_set(item)) AS rest")
    transactions_df = (
        lookup_join(occurrences_df, item_tokens_df, "token")
        .groupBy("example", "verdict")
        .agg(sorted_items)
    )
    count_exprs = (
        f"int(verdict = '{ALLOW}') AS allowed",
        f"int(verdict = '{BLOCK}') AS blocked",
    )
    return _sum_label_counts(
        transactions_df.selectExpr(
            "CAST(array() AS array<bigint>) AS items", "rest", *count_exprs
        ),
        "items",
        "rest",
    )


def _sum_label_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")
    )


def _grow_rules(pattern_base_df: DataFrame, min_count: float) -> list[DataFrame]:
    """Return the frequent rules with no redundant item, by length, with the confidence to exceed in ``to_beat``."""
    extend_exprs = (
        "array_append(items, item) AS items",
        "slice(rest, place + 2, size(rest)) AS rest",
        "allowed",
        "blocked",
    )
    unpivot_expr = f"stack(2, '{ALLOW}', allowed, blocked, '{BLOCK}', blocked, allowed) AS (verdict, support, wrong)"
    levels = []
    while True:
        extended_df = pattern_base_df.selectExpr(
            "*", "posexplode(rest) AS (place, item)"
        ).selectExpr(*extend_exprs)
        rules_df = (
            _sum_label_counts(extended_df, "items")
            .selectExpr("items", unpivot_expr)
            .filter(F.col("support") >= min_count)
        )
        rules_df = rules_df.selectExpr("*", "support / (support + wrong) AS confidence")
        levels.append(
            materialize(
                _prune_redundant_rules(rules_df, levels[-1])
                if levels
                else rules_df.selectExpr("*", "0D AS to_beat")
            )
        )
        impure_df = levels[-1].filter("wrong > 0").select("items")
        if impure_df.isEmpty():
            return levels
        extendable_df = extended_df.filter("size(rest) > 0").join(
            broadcast_if_small(impure_df), "items", "left_semi"
        )
        pattern_base_df = materialize(_sum_label_counts(extendable_df, "items", "rest"))


def _prune_redundant_rules(rules_df: DataFrame, prev_level_df: DataFrame) -> DataFrame:
    """Keep the rules in which every item excludes a counterexample that the remaining items match.

    An item that excludes none cannot raise the confidence of this rule or of any superset of it. All of those rules
    are therefore redundant, which prunes most of the 2^n itemsets of a long URL.
    """
    subsets_df = rules_df.selectExpr(
        "*", "explode(transform(items, item -> array_remove(items, item))) AS simpler"
    )
    parents_df = prev_level_df.selectExpr(
        "items AS simpler", "verdict", "wrong AS let_through", "confidence AS to_beat"
    )
    fewer_errors_df = subsets_df.join(parents_df, ["simpler", "verdict"]).filter(
        "wrong < let_through"
    )
    rule_stats_df = fewer_errors_df.groupBy(*rules_df.columns).agg(
        F.count("*").alias("useful"), F.max("to_beat").alias("to_beat")
    )
    return rule_stats_df.filter("useful = size(items)").drop("useful")


def _expand_rules(
    rules_df: DataFrame, item_tokens_df: DataFrame, max_length: int
) -> DataFrame:
    """Expand each rule into every combination of one token per item, with the rarest token as ``anchor``."""
    choices_df = item_tokens_df.selectExpr("item", "struct(covered, token) AS choice")
    rules_df = rules_df.selectExpr("*", "array() AS chosen")
    for position in range(max_length):
        rules_df = lookup_join(
            rules_df.withColumn("item", F.get("items", position)),
            choices_df,
            "item",
            "left",
        )
        rules_df = rules_df.withColumn(
            "chosen", F.concat("chosen", F.array("choice"))
        ).drop("choice")
    token_exprs = (
        "array_min(chosen).token AS anchor",
        "sort_array(array_compact(chosen).token) AS tokens",
    )
    return rules_df.selectExpr(*token_exprs, "verdict", "support", "confidence")


def _match_mined_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each ``url`` that matches a rule, with the highest-ranked match in ``best``."""
    url_tokens_df = urls_df.select("url", url_tokens().alias("own")).withColumn(
        "anchor", F.explode_outer("own")
    )
    matched_df = lookup_join(
        url_tokens_df, broadcast_if_small(rules_df), "anchor"
    ).filter("size(array_except(tokens, own)) = 0")
    return matched_df.groupBy("url").agg(
        F.expr("max(struct(confidence, support, verdict, tokens)) AS best")
    )
