"""Tests for the corpus CLI and for jobs that must run without Python on executors."""

import pytest

from reelmart.cli import main
from reelmart.llm import queries
from reelmart.llm.__main__ import PARSER
from reelmart.sources.scratch import IterationCheckpointer
from tests.support import physical_plan


def test_cli_writes_output_and_reports_errors(spark, tiny, tmp_path):
    main(["fingerprint_documents", tiny, "--output", str(tmp_path / "trees")], PARSER)
    assert (
        spark.read.parquet(str(tmp_path / "trees"))
        .filter("tree.root = fingerprint")
        .count()
    )
    with pytest.raises(SystemExit, match="audit_archive: .*two replicas"):
        main(["audit_archive", str(tmp_path)], PARSER)


@pytest.mark.parametrize(
    "job", [queries.mix_sources, queries.fingerprint_documents, queries.scan_secrets]
)
def test_native_sql_jobs_avoid_python_udfs_and_cross_joins(
    spark, tiny, monkeypatch, job
):
    captured_dfs = []
    original_materialize = IterationCheckpointer.materialize

    def materialize_spy(self, rows):
        captured_dfs.append(rows)
        return original_materialize(self, rows)

    monkeypatch.setattr(IterationCheckpointer, "materialize", materialize_spy)
    captured_dfs.append(job(spark, tiny))
    plans = "".join(map(physical_plan, captured_dfs))
    assert not any(
        operator in plans for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
