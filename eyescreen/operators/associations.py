"""Statistical associations of diagnoses with demographics, photo features and other diagnoses.

Window functions here run on small aggregates, bounded by the number of age groups, valid sexes and diagnoses.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eyescreen.diagnoses import DISEASES, LETTERS, flag_column_name
from eyescreen.functions.demographics import SEXES, sex_code
from eyescreen.operators.cohort import flag_counts
from eyescreen.operators.reports import fill_missing_groups


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate that is true if a column is not constant. A computed variance is rarely exactly zero."""
    return F.min(column) < F.max(column)


def _rate_columns() -> list[Column]:
    valid_count = F.col("positives") + F.col("negatives")
    return [
        valid_count.alias("patient_count"),
        F.col("positives").alias("case_count"),
        F.try_divide("positives", valid_count).alias("rate"),
    ]


def _summed_counts() -> list[Column]:
    return [
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
    ]


def prevalence(patients: DataFrame) -> DataFrame:
    """Compute diagnosis prevalence among patients with a valid flag: overall, by sex, by age group and by both."""
    breakdowns = ["sex_age_group", "sex", "age_group", "all"]
    grouping_sets = [
        ["diagnosis", "sex", "age_group"],
        ["diagnosis", "sex"],
        ["diagnosis", "age_group"],
        ["diagnosis"],
    ]
    breakdown = F.get(F.lit(breakdowns), F.grouping_id().cast("int"))
    return (
        flag_counts(patients, "sex", "age_group")
        .groupingSets(grouping_sets, "diagnosis", "sex", "age_group")
        .agg(breakdown.alias("breakdown"), *_summed_counts())
        .select("breakdown", "sex", "age_group", "diagnosis", *_rate_columns())
    )


def highest_risk_group(patients: DataFrame) -> DataFrame:
    """Return the sex and age group with the highest prevalence of each disease, among patients with valid demographics.

    Ties are broken by larger group, then younger age group, then female before male.
    """
    valid_df = patients.filter(F.col("sex").isin(*SEXES) & (F.col("age") >= 0))
    rates = flag_counts(valid_df, "sex", "age_group").select(
        "diagnosis", "sex", "age_group", *_rate_columns()
    )
    rank_window = Window.partitionBy("diagnosis").orderBy(
        F.desc("rate"), F.desc("patient_count"), "age_group", "sex"
    )
    return (
        rates.filter(F.col("diagnosis").isin(*DISEASES) & (F.col("patient_count") > 0))
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
        .drop("place")
    )


def cooccurrence(patients: DataFrame) -> DataFrame:
    """Compute the individual and joint patient counts and the lift for each pair of diagnoses."""
    pairs = list(combinations(LETTERS, 2))
    counts = patients.selectExpr(
        "count(*) AS everyone",
        *(f"count_if({flag_column_name(a)} <=> 1) AS with_{a}" for a in LETTERS),
        *(
            f"count_if({flag_column_name(a)} <=> 1 AND {flag_column_name(b)} <=> 1) AS with_{a}{b}"
            for a, b in pairs
        ),
    )
    columns = ["diagnosis_a", "diagnosis_b", "count_a", "count_b", "both_count"]
    stack_args = ", ".join(
        f"'{a}', '{b}', with_{a}, with_{b}, with_{a}{b}" for a, b in pairs
    )
    pair_counts = counts.selectExpr(
        "everyone", f"stack({len(pairs)}, {stack_args}) AS ({', '.join(columns)})"
    )
    return pair_counts.selectExpr(
        *columns,
        "try_divide(double(both_count) * everyone, double(count_a) * count_b) AS lift",
    )


def pearson(df: DataFrame, x: str, y: str, *keys: str) -> DataFrame:
    """Compute the Pearson ``correlation`` and ``pair_count`` per group, over rows where both values are present.

    The correlation is null if either column is constant.
    """
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return (
        df.dropna(subset=[x, y])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("pair_count"),
            F.when(
                _has_multiple_values(x) & _has_multiple_values(y), correlation
            ).alias("correlation"),
        )
    )


def demographic_correlations(patients: DataFrame) -> DataFrame:
    """Correlate age and sex with each diagnosis, excluding missing values pairwise."""
    features = ["age", "sex_code"]
    flags = [F.col(flag_column_name(letter)).alias(letter) for letter in LETTERS]
    pairs = (
        patients.withColumn("sex_code", sex_code())
        .unpivot(features, flags, "diagnosis", "flag")
        .filter("flag IN (0, 1)")
        .unpivot(["diagnosis", "flag"], features, "feature", "value")
    )
    correlations = pearson(pairs, "value", "flag", "feature", "diagnosis")
    return fill_missing_groups(
        correlations, ["pair_count"], feature=features, diagnosis=LETTERS
    )


def feature_correlations(
    df: DataFrame, vector: Column, num_features: int, label_col: str = "label"
) -> DataFrame:
    """Correlate each vector element (``feature_no``) with a one-vs-rest label indicator for each diagnosis."""
    pairs = (
        df.select(label_col, F.posexplode(vector).alias("feature_no", "value"))
        .withColumn("diagnosis", F.explode(F.lit(list(LETTERS))))
        .withColumn("has_it", (F.col(label_col) == F.col("diagnosis")).cast("int"))
    )
    correlations = pearson(pairs, "value", "has_it", "feature_no", "diagnosis")
    return fill_missing_groups(
        correlations, ["pair_count"], feature_no=range(num_features), diagnosis=LETTERS
    )


def chi_square_tests(patients: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square statistic and Cramer's V for each diagnosis against sex and against age group."""
    factors = {
        "sex": F.when(F.col("sex").isin(*SEXES), F.col("sex")),
        "age_group": F.when(F.col("age") >= 0, F.col("age_group")),
    }
    groups = (
        flag_counts(patients.withColumns(factors), *factors)
        .unpivot(
            ["diagnosis", "positives", "negatives"], list(factors), "factor", "level"
        )
        .filter("level IS NOT NULL AND positives + negatives > 0")
        .groupBy("factor", "diagnosis", "level")
        .agg(*_summed_counts())
        .select("factor", "diagnosis", *_rate_columns())
    )
    window = Window.partitionBy("factor", "diagnosis")
    pooled_df = groups.withColumn(
        "pooled", F.sum("case_count").over(window) / F.sum("patient_count").over(window)
    )
    # For a binary outcome, this is the combined contribution of a group's two contingency table cells.
    term = F.expr(
        "try_divide(patient_count * pow(rate - pooled, 2), pooled * (1 - pooled))"
    )
    tests = pooled_df.groupBy("factor", "diagnosis").agg(
        F.sum("patient_count").alias("patient_count"),
        F.count("*").cast("int").alias("group_count"),
        F.when(F.count("*") > 1, F.sum(term)).alias("chi_square"),
    )
    tests = tests.withColumn(
        "cramers_v", F.sqrt(F.col("chi_square") / F.col("patient_count"))
    )
    return fill_missing_groups(
        tests, ["patient_count", "group_count"], factor=list(factors), diagnosis=LETTERS
    )


def one_way_anova(df: DataFrame, value_col: str, key: str) -> DataFrame:
    """Return one row with the between-group and within-group sums of squares and F statistic for ``value_col``."""
    groups = df.groupBy(key).agg(
        F.count(value_col).alias("size"),
        F.avg(value_col).alias("mean"),
        F.when(_has_multiple_values(value_col), F.var_pop(value_col))
        .otherwise(0.0)
        .alias("variance"),
    )
    group_stats = groups.filter("size > 0").selectExpr(
        "*", "sum(size * mean) OVER () / sum(size) OVER () AS grand_mean"
    )
    sums = group_stats.selectExpr(
        "coalesce(sum(size), 0) AS row_count",
        "int(count(*)) AS group_count",
        "sum(size * pow(mean - grand_mean, 2)) AS ss_between",
        "sum(size * variance) AS ss_within",
    )
    ms_between = F.try_divide("ss_between", F.col("group_count") - 1)
    ms_within = F.try_divide("ss_within", F.col("row_count") - F.col("group_count"))
    return sums.withColumn("f_statistic", F.try_divide(ms_between, ms_within))
