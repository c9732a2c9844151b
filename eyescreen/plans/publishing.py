"""Jobs that publish the summary tables and read them for the statistics page."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eyescreen.diagnoses import LETTERS, TOTAL_COLUMNS, total_column_name
from eyescreen.operators.cohort import flag_totals
from eyescreen.operators.exams import (
    PATIENT_ATTRIBUTES,
    deduplicate_patient_records,
    typed,
)
from eyescreen.plans.cohort import patient_table
from eyescreen.runtime import parallel_map, materialize, scratch_path
from eyescreen.sources.exam_csv import read_exam_csv
from eyescreen.sources.summary_stores import FolderStore, SummaryStore

# Published table and column names, as expected by downstream consumers.
PATIENTS_BY_SEX = "distinct_patients_by_sex"
PATIENT_DIAGNOSES_BY_SEX = "distinct_diagnosis_by_sex"
EXAM_DIAGNOSES_BY_AGE = "diagnosis_by_age_group"
PATIENT_DIAGNOSES_BY_AGE = "distinct_diagnosis_by_age_group"
HEADINGS = {
    "sex": "Patient Sex",
    "age_group": "Age Group",
    "patient_count": "count",
    **{total_column_name(letter): f"Total_{letter}" for letter in LETTERS},
}

PAGE_SUMMARIES = (PATIENTS_BY_SEX, PATIENT_DIAGNOSES_BY_SEX, PATIENT_DIAGNOSES_BY_AGE)


def patient_summaries(patients: DataFrame) -> dict[str, DataFrame]:
    """Roll up the three patient summaries from one shared aggregation, so ``patients`` is computed only once."""
    subtotals = materialize(
        flag_totals(patients, "sex", "age_group", count_as="patient_count")
    )
    sum_exprs = [F.sum(name).alias(name) for name in TOTAL_COLUMNS]
    return {
        PATIENTS_BY_SEX: subtotals.groupBy("sex").agg(
            F.sum("patient_count").alias("patient_count")
        ),
        PATIENT_DIAGNOSES_BY_SEX: subtotals.groupBy("sex").agg(*sum_exprs),
        PATIENT_DIAGNOSES_BY_AGE: subtotals.groupBy("age_group").agg(*sum_exprs),
    }


def publish(
    spark: SparkSession, summaries: Mapping[str, DataFrame], store: SummaryStore
) -> None:
    """Overwrite one table per summary, using the published column names."""
    parallel_map(
        spark,
        lambda name: store.replace(name, summaries[name].withColumnsRenamed(HEADINGS)),
        summaries,
    )


def read_published(store: SummaryStore, names: Iterable[str]) -> DataFrame:
    """Union the named published tables, tagging each row with its ``summary_name`` and ``group_value``."""

    def read_summary(name: str) -> DataFrame:
        table = store.read(name).withColumnsRenamed(
            {heading: column for column, heading in HEADINGS.items()}
        )
        group_column, *value_columns = table.columns
        return table.select(
            F.lit(name).alias("summary_name"),
            F.col(group_column).alias("group_value"),
            *value_columns,
        )

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(read_summary, names),
    )


def publish_cohort_statistics(
    spark: SparkSession, folder: str, store: SummaryStore
) -> DataFrame:
    """Run the main batch job: publish four summary tables from the exam CSVs under a folder and return their union."""
    # CSV parsing dominates the cost, so parse once for both the exam and patient grains.
    records = materialize(
        typed(read_exam_csv(spark, folder)).select(
            "patient_id", "age_group", *PATIENT_ATTRIBUTES
        )
    )
    summaries = patient_summaries(deduplicate_patient_records(records))
    summaries[EXAM_DIAGNOSES_BY_AGE] = flag_totals(records, "age_group")
    publish(spark, summaries, store)
    return read_published(store, summaries)


def page_records(store: SummaryStore) -> DataFrame:
    """Serialize each row of the three patient summaries to JSON for the statistics page."""

    def read_as_json(name: str) -> DataFrame:
        table = store.read(name)
        record = F.struct(
            *(
                table[heading].alias(heading.removeprefix("Total_"))
                for heading in table.columns
            )
        )
        return table.select(
            F.lit(name).alias("summary_name"),
            table[0].alias("group_value"),
            F.to_json(record, {"ignoreNullFields": "false"}).alias("record_json"),
        )

    return reduce(DataFrame.unionByName, map(read_as_json, PAGE_SUMMARIES))


def statistics_page_records(
    spark: SparkSession, data_dir: str, store: SummaryStore | None = None
) -> DataFrame:
    """Publish the three patient summaries from the exam table and return them as statistics page records."""
    store = store or FolderStore(spark, scratch_path(spark, "summaries"))
    publish(spark, patient_summaries(patient_table(spark, data_dir)), store)
    return page_records(store)
