"""Tests for column expressions and distribution functions. The malformed values are synthetic."""

import math
from datetime import date
from statistics import NormalDist

import pytest
from pyspark.errors import PySparkException

from tests.catalogue import ACUTE, NBSP, STAR_EMOJI, WIDE_SPACE
from titlemill.functions import parsing, text
from titlemill.functions.binning import EqualWidthBins, bucketize
from titlemill.functions.distributions import (
    f_upper_tail,
    normal_quantile,
    t_critical,
    t_two_sided,
)
from titlemill.runtime.session import create_small_df

TEXT_CASES = {
    text.null_tokens: {
        "": None,
        "N/A": None,
        "#N/A N/A": None,
        "NAN": "NAN",
        " nan": " nan",
    },
    text.strip_space: {
        f"\t{NBSP}a b{WIDE_SPACE}\n": "a b",
        "à": "à",
        f" {STAR_EMOJI} ": STAR_EMOJI,
        "  ": "",
    },
    text.undouble: {
        "Action Action": "Action",
        "action  ACTION": "action",
        f"Éa{NBSP}éA": "Éa",
        f"{STAR_EMOJI} {STAR_EMOJI}": STAR_EMOJI,
        "Éa Ea": "Éa Ea",
        "Go Go Go": "Go Go Go",
        "Old Town Old Town": "Old Town Old Town",
        "": "",
    },
    text.fold: {
        "STÚDIO": "studio",
        f"Cafe{ACUTE}": "cafe",
        "Studio ": "studio ",
        f"a{NBSP}b": f"a{NBSP}b",
        "İ": "i",
        "ΟΔΌΣ": "οδοσ",
        "한글": "한글",
    },
    parsing.whole_number: {
        "12": 12,
        "+12.00": 12,
        "-007": -7,
        "9223372036854775807.0": 2**63 - 1,
        "9223372036854775808": None,
        "12.5": None,
        "12x": None,
        " 12": None,
        "12\n": None,
        "1e2": None,
        "１２": None,
    },
    parsing.plain_integer: {"-12": -12, "12.0": None},
    parsing.decimal_number: {
        "7.125": 7.125,
        "-.5e1": -5.0,
        "3.": 3.0,
        "12d": None,
        "Infinity": None,
        " 1": None,
        ".": None,
    },
    parsing.calendar_date: {
        "2003-04-05": date(2003, 4, 5),
        "2004-2-29": date(2004, 2, 29),
        "2003": None,
        "2003-02-30": None,
        "0000-01-01": None,
        " 2003-04-05": None,
        "2003-04-05T00": None,
    },
}


def apply_column_function(spark, function, values, dtype="string") -> dict:
    df = create_small_df(spark, [(value,) for value in values], f"cell {dtype}")
    return dict(df.select("cell", function("cell")).collect())


@pytest.mark.parametrize("function", TEXT_CASES)
def test_text_functions(spark, function):
    expected = TEXT_CASES[function] | {None: None}
    assert apply_column_function(spark, function, expected) == expected


def test_int_or_zero_truncates_decimals_and_defaults_to_zero(spark):
    expected = {
        "12": 12,
        "12.7": 12,
        "-1.9": -1,
        " 13 ": 13,
        "1e2": 100,
        "12d": 0,
        "1,024": 0,
        "2147483648": 0,
        None: 0,
    }
    assert apply_column_function(spark, parsing.int_or_zero, expected) == expected


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [("bigint", "12.0", "12.5"), ("double", "1e3", "1d"), ("date", "2003-4-5", "2003")],
)
def test_strict_parsing_allows_nulls_and_raises_on_invalid_values(
    spark, kind, good, bad
):
    def parse(name):
        return parsing.parse_as(name, kind, strict=True)

    assert [
        value is None
        for value in apply_column_function(spark, parse, [good, None]).values()
    ] == [False, True]
    with pytest.raises(PySparkException, match=f"Unreadable cell: {bad}"):
        apply_column_function(spark, parse, [bad])


def test_buckets_include_lower_bound(spark):
    expected = {0: "few", 4: "few", 5: "some", 9: "some", 10: "many", None: "many"}
    assert (
        apply_column_function(
            spark,
            lambda name: bucketize(name, [5, 10], ["few", "some", "many"]),
            expected,
            "int",
        )
        == expected
    )


def test_last_equal_width_bin_includes_maximum(spark):
    expected = {-1.0: 1, -0.01: 1, 0.0: 2, 2.5: 4, 3.0: 4}
    assert (
        apply_column_function(
            spark, EqualWidthBins(-1, 3, 4).number_of, expected, "double"
        )
        == expected
    )
    assert apply_column_function(
        spark, EqualWidthBins(2, 2, 4).number_of, [2.0], "double"
    ) == {2.0: 1}


def test_normal_quantile_is_accurate_in_centre_and_both_tails(spark):
    probabilities = [1e-15, 1e-9, 0.01, 0.075, 0.3, 0.5, 0.925, 0.999, 1 - 1e-13]
    expected = {p: NormalDist().inv_cdf(p) for p in probabilities}
    assert apply_column_function(
        spark, normal_quantile, probabilities, "double"
    ) == pytest.approx(expected, rel=1e-13)


@pytest.mark.parametrize(
    ("degrees", "limit"),
    [
        (1, 12.706205),
        (2, 4.302653),
        (10, 2.228139),
        (120, 1.979930),
        (10**11, 1.959964),
    ],
)
def test_t_critical_values_match_published_tables(degrees, limit):
    assert t_critical(degrees) == pytest.approx(limit, abs=1e-6)


@pytest.mark.parametrize("value", [0, 0.01, 1, 7, 300])
def test_tail_probabilities_match_closed_forms(value):
    assert t_two_sided(value, 1) == pytest.approx(1 - 2 * math.atan(value) / math.pi)
    assert f_upper_tail(value, 2, 50_000) == pytest.approx(
        (1 + value / 25_000) ** -25_000, rel=1e-8, abs=0
    )


@pytest.mark.parametrize("degrees", [10**8, 10**9, 10**12])
@pytest.mark.parametrize("value", [0.5, 2, 6.5])
def test_tail_probabilities_retain_precision_at_large_degrees_of_freedom(
    value, degrees
):
    expansion = math.erfc(value / math.sqrt(2)) + NormalDist().pdf(value) * (
        value**3 + value
    ) / (2 * degrees)
    assert t_two_sided(value, degrees) == pytest.approx(expansion, rel=1e-10, abs=0)
