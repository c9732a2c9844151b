import pytest

from eyescreen.llm import jobs, jobs_sql
from eyescreen.llm.__main__ import main
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize(
    "job",
    [jobs.near_duplicate_groups, jobs.repeated_word_windows, jobs.nearest_embeddings],
)
def test_cli_output_matches_reference_sql(spark, sample_dir, tmp_path, job):
    main([job.__name__, "--data", sample_dir, "--output", f"{tmp_path}/result"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"),
        getattr(jobs_sql, job.__name__.upper()),
        sample_dir,
    )
