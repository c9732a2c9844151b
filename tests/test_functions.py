import pytest
from pyspark.sql import functions as F

from eyescreen.functions import demographics, labels, numbers, text, vectors
from eyescreen.runtime import local_frame
from tests.helpers import setting


def evaluate_expression(spark, expression, data_type, values):
    df = local_frame(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_expression_results(spark, expression, data_type, expected_by_input):
    assert evaluate_expression(spark, expression, data_type, expected_by_input) == list(
        expected_by_input.values()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", [numbers.lenient_int, numbers.lenient_flag])
def test_lenient_integer_parsing(spark, ansi, read):
    valid = {
        " 69 ": 69,
        "69.5": 69,
        "-0.5": 0,
        "-.5": 0,
        "+7": 7,
        "7.": 7,
        "\t\v3\f\r\n": 3,
        "-1.9": -1,
    }
    valid |= {
        "0" * 30 + "5": 5,
        "20." + "9" * 30: 20,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "+",
        "1e2",
        "58 years",
        "1.2.3",
        "1 2",
        "６２",
        "\x005",
        "\u00a05",
        "2147483648",
    ]
    valid |= {"0": 0, "1": 1, "00": 0, "42": 42, "99": 99, "4 ": 4, "-4": -4}
    invalid += ["6O", "4:", "4/", ":4", "é", "4\0"]
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert_expression_results(
            spark, read("x"), "string", valid | dict.fromkeys(invalid)
        )


def test_age_groups_and_bands(spark):
    groups = {0: "0-20", 20: "0-20", 21: "21-30", 80: "71-80", 81: "81+"}
    assert_expression_results(
        spark, demographics.age_group("x"), "int", groups | {-1: "81+", None: "81+"}
    )
    assert_expression_results(
        spark,
        demographics.age_group("x", unknown_label="?"),
        "int",
        groups | {-1: "?", None: "?"},
    )
    assert_expression_results(
        spark, demographics.age_group("x", [(0, 17)]), "int", {17: "0-17", 18: "18+"}
    )
    assert_expression_results(
        spark,
        demographics.age_band("x"),
        "int",
        {0: 0, 20: 0, 21: 1, 80: 3, 81: 4, -1: None, None: None},
    )


def test_sex_codes_and_diagnosis_labels(spark):
    sex_codes = {
        "Male": 0,
        " MALE ": 0,
        "female": 1,
        "F": None,
        "male\n": None,
        "": None,
        None: None,
    }
    assert_expression_results(spark, demographics.sex_code("x"), "string", sex_codes)
    letters = {" c ": "C", "N": "N", "x": None, "N\t": None, None: None}
    assert_expression_results(spark, labels.diagnosis_letter("x"), "string", letters)
    assert_expression_results(
        spark,
        labels.serving_class("x"),
        "string",
        {"H": "Retinal Vascular", "C": "Lens", "?": None},
    )


def test_tokenize_and_split_phrases(spark):
    tokens = {
        "Café-au_lait 25µm，待复查": ["café", "au", "lait", "25µm", "待复查"],
        None: [],
    }
    assert_expression_results(spark, text.tokenize("x"), "string", tokens)
    assert_expression_results(
        spark,
        text.split_phrases("x"),
        "string",
        {" A \t b ,a b， c,, \n": ["a b", "c"], "": [], None: None},
    )


def test_argmax_one_hot_and_decode_label(spark):
    inputs = [[0.2, 0.4, 0.4, 0.0], [1.0], None]
    assert evaluate_expression(spark, vectors.argmax("x"), "array<double>", inputs) == [
        1,
        0,
        None,
    ]
    assert_expression_results(
        spark, vectors.one_hot(F.col("x"), 2), "int", {1: [0, 1], None: [0, 0]}
    )
    assert_expression_results(
        spark,
        labels.decode_label(F.col("x"), ["a", "b"]),
        "int",
        {1: "b", 2: None, -1: None, None: None},
    )
