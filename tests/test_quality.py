"""Input checks that must stop a job: an empty log for the validator, a missing file for ingestion."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from clicktrail.sources.tables import ingest_views


def test_ingest_fails_on_a_missing_file(spark, tmp_path):
    with pytest.raises(AnalysisException):
        ingest_views(spark, str(tmp_path / "no_such_log.parquet")).count()
