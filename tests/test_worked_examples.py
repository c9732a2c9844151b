"""Test reports against hand-calculated values for four synthetic exam rows."""

import math
from datetime import datetime

import pytest

from eyescreen.diagnoses import FLAG_COLUMNS
from eyescreen.plans import cohort, quality, text
from tests.helpers import assert_same_rows, collect_by_key, encode_png, write_tables


def make_exam(
    exam_id, patient_id, age, sex, flags, label, file_name, keywords, eye="left"
):
    base_fields = {
        "exam_id": exam_id,
        "patient_id": patient_id,
        "patient_age": age,
        "patient_sex": sex,
        "eye": eye,
    }
    findings = {
        "diagnostic_label": label,
        "left_fundus": file_name,
        "left_keywords": keywords,
    }
    return base_fields | findings | dict(zip(FLAG_COLUMNS, flags, strict=True))


@pytest.fixture(scope="module")
def clinic(tmp_path_factory):
    exams = [
        make_exam(1, 7, "69", "Male", "01010000", "C", "a.png", "Scar, scar; drusen"),
        make_exam(2, 7, " 69 ", "male", "10010000", " g", "a.png", "scar"),
        make_exam(3, 8, "150", "Female", "0100000x", "D", "gone.png", ""),
        make_exam(
            4, None, "old", "Female", "00000000", "Z", "b.png", "ignored", eye="both"
        ),
    ]
    png_bytes = encode_png([[1]])
    files = [
        (1, "a.png", 2, png_bytes),
        (2, "a.png", 1, b""),
        (3, "b.png", 1, png_bytes),
        (4, "c.png", 1, png_bytes[:-9]),
    ]
    image_rows = [
        {
            "image_id": image_id,
            "file_name": file_name,
            "modified_at": datetime(2025, 5, day),
            "file_bytes": content,
        }
        for image_id, file_name, day, content in files
    ]
    return write_tables(
        tmp_path_factory.mktemp("clinic"), exams=exams, fundus_images=image_rows
    )


def test_exam_violations(spark, clinic):
    expected = {
        2: "bad_sex normal_with_disease label_not_flagged",
        3: "bad_age bad_flag",
        4: "missing_patient_id bad_age bad_eye no_diagnosis bad_label",
    }
    expected_rows = [
        (exam_id, rule) for exam_id, rules in expected.items() for rule in rules.split()
    ]
    assert_same_rows(quality.exam_violations(spark, clinic).collect(), expected_rows)


def test_patient_conflicts(spark, clinic):
    assert quality.patient_conflicts(spark, clinic).collect() == [(7, 2, 1, 2, 2)]


def test_dataset_profile(spark, clinic):
    rows = collect_by_key(quality.dataset_profile(spark, clinic), "column_name")
    assert rows["patient_id"][1:] == (4, 1, 2, None, None, 7, 8)
    assert rows["patient_age"][1:] == (4, 0, 4, 0, 4, 69, 150)
    assert rows["left_keywords"][1:] == (4, 0, 4, 1, 18, None, None)
    assert rows["right_keywords"][1:] == (4, 4, 0, 0, None, None, None)


def test_diagnosis_cooccurrence(spark, clinic):
    rows = collect_by_key(
        cohort.diagnosis_cooccurrence(spark, clinic), "diagnosis_a", "diagnosis_b"
    )
    assert (
        len(rows) == 28
        and rows["D", "C"][2:] == (2, 1, 1, 1.5)
        and rows["N", "D"][2:] == (0, 2, 0, None)
    )


def test_diagnosis_prevalence(spark, clinic):
    rows = collect_by_key(
        cohort.diagnosis_prevalence(spark, clinic),
        "breakdown",
        "sex",
        "age_group",
        "diagnosis",
    )
    assert len(rows) == 8 * (1 + 2 + 2 + 2)
    assert rows["all", None, None, "D"][4:] == (3, 2, 2 / 3)
    assert rows["sex", "Female", None, "O"][4:] == (1, 0, 0)
    assert rows["sex_age_group", "Female", "81+", "D"][4:] == (2, 1, 0.5)


def test_photo_coverage(spark, clinic):
    assert_same_rows(
        quality.photo_coverage_audit(spark, clinic).collect(),
        [
            ("a.png", 2, 2, 1, "ok"),
            ("b.png", 0, 1, 3, "unused"),
            ("c.png", 0, 1, 4, "unreadable"),
            ("gone.png", 1, 0, None, "missing"),
        ],
    )


def test_keyword_tfidf(spark, clinic):
    scar_idf = math.log(5 / 3)
    drusen_idf = math.log(5 / 2)
    expected = [
        (1, "scar", 2, 2, 2 * scar_idf),
        (1, "drusen", 1, 1, drusen_idf),
        (2, "scar", 1, 2, scar_idf),
    ]
    assert_same_rows(text.keyword_tfidf(spark, clinic).collect(), expected)
