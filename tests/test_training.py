import re

import numpy as np
import pytest
from numpy.testing import assert_allclose

from eyescreen.diagnoses import LETTERS
from eyescreen.plans import features_sql, model_selection
from eyescreen.sources.inputs import SCHEMAS, read_table
from eyescreen.sources.tables import Table
from tests.helpers import run_sql, table_rows, write_tables


def labelled(data_dir, held_out):
    """Map file name to [label, image_id, patient_id] for labelled photos in the training or held-out split."""
    sql = f"""SELECT file_name, label, image_id, patient_id
        FROM ({features_sql.LABELLED_PHOTOS}) WHERE held_out = {held_out}"""
    return {
        file_name: values for file_name, *values in run_sql(sql, data_dir).fetchall()
    }


def assert_probabilities(probabilities, class_labels, predicted_label):
    assert (
        len(probabilities) == len(class_labels)
        and min(probabilities) >= 0
        and sum(probabilities) == pytest.approx(1)
    )
    assert class_labels[np.argmax(probabilities)] == predicted_label


@pytest.mark.parametrize(
    "job",
    [
        model_selection.tune_classifier,
        model_selection.compare_models,
        model_selection.feature_importances,
    ],
)
def test_empty_training_set_returns_no_rows(spark, awkward_dir, tmp_path, job):
    tables = {
        name: table_rows(awkward_dir, name) for name in SCHEMAS if name != "submissions"
    }
    tables["exams"] = [
        exam for exam in tables["exams"] if (exam["patient_id"] or 0) % 5 == 0
    ]
    assert job(spark, write_tables(tmp_path, **tables)).collect() == []
