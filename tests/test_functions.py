from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DateType, DecimalType, DoubleType, IntegerType

from lakewright.functions import masking
from lakewright.functions.cells import sanitize_cell
from lakewright.functions.draws import KeyedRandom
from lakewright.functions.money import money_sum, round_to_whole_units
from lakewright.functions.parsing import parse_sql
from lakewright.sqltext import text_literal
from tests.expected import assert_rows


@pytest.fixture
def check(frame):
    def assert_outputs(expression, expected):
        input_df = frame(zip(expected), "text string")
        assert dict(input_df.select("text", expression).collect()) == expected

    return assert_outputs


def test_email_mask(check):
    expected = {
        "tovik@x.test": "t****k@x.test",
        "ab@x.test": "a*b@x.test",
        "a@x.test": "aa@x.test",
        "@x.test": "@@x.test",
        "a@b@c": "aa@b@c",
        "𠮷é𠮷@x": "𠮷**𠮷@x",
        "hello": "ho",
        "h": "hh",
        "": "",
        None: None,
    }
    check(expr(masking.mask_email("text")), expected)


def test_partial_masks_preserve_length(check):
    unchanged = {"ab": "ab", "a": "a", "": "", None: None}
    check(
        expr(masking.keep_last("text")),
        {"secret": "****et", "𠮷𠮷𠮷": "*𠮷𠮷", **unchanged},
    )
    check(expr(masking.keep_first("text")), {"secret": "se****", **unchanged})
    masked_emails = {
        "ab@c@d": "**@c@d",
        "@x": "@x",
        "no at": "*****",
        "": "",
        None: None,
    }
    check(expr(masking.mask_email_local_part("text")), masked_emails)


def test_strips_control_characters_before_escaping_formulas(check):
    expected = {
        "=1+1": "'=1+1",
        "-5": "'-5",
        "\ta": "'\ta",
        "\x01=x": "'=x",
        "a=b\n\x00\x1f": "a=b\n",
        "": "",
        None: None,
    }
    check(sanitize_cell(col("text")), expected)


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        (
            IntegerType(),
            {"007": 7, "-2147483648": -(2**31)},
            ["2147483648", " 1", "+1", "1.0", "1\n", "١", "-"],
        ),
        (
            DoubleType(),
            {"-1.50": -1.5, "3": 3.0},
            ["1e3", "1d", ".5", "5.", "NaN", "12,50"],
        ),
        (
            DecimalType(4, 2),
            {"9.995": Decimal("10.00"), "-0.005": Decimal("-0.01")},
            ["99.995"],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2024-3-9", "2024/03/09"],
        ),
    ],
)
def test_strict_parsing_returns_null_for_invalid_values(
    check, data_type, fitting, unfit
):
    check(expr(parse_sql("text", data_type)), {**fitting, **dict.fromkeys(unfit)})


def test_money_sums_are_exact_and_round_away_from_zero(frame):
    rows = [("tenths", 0.1)] * 1005 + [
        ("refund", -2.5),
        ("none", None),
        ("none", "NaN"),
    ]
    total = money_sum("amount")
    assert_rows(
        frame(rows, "kind string, amount double")
        .groupBy("kind")
        .agg(total, round_to_whole_units(total)),
        [
            ("tenths", Decimal("100.5"), 101),
            ("refund", Decimal("-2.5"), -3),
            ("none", None, None),
        ],
    )


def test_keyed_random_depends_only_on_seed_and_key(spark):
    def generate_values(seed, df):
        return dict(
            df.select("id", KeyedRandom(seed, ["id"]).integer("n", 1, 6)).collect()
        )

    baseline = generate_values(1, spark.range(600))
    assert (
        generate_values(1, spark.range(300).repartition(7)).items() <= baseline.items()
    )
    assert generate_values(2, spark.range(600)) != baseline
    assert set(baseline.values()) == {1, 2, 3, 4, 5, 6}


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "${spark.master}", "a\nb", ":name ?"]
)
def test_text_literals_round_trip_through_sql(spark, text):
    assert spark.sql(f"SELECT {text_literal(text)}").collect()[0][0] == text
