"""The command line lists jobs and runs one over a folder of tables."""

from __future__ import annotations

from tessera.__main__ import main
from tests.tables import make_tables


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "citation_histogram" in names and "url_hits_by_host" in names and len(names) >= 80


def test_run_prints_the_result(spark, capsys):
    folder = make_tables(spark, {"citations": [(1, 9), (2, 9), (3, 8)]})
    assert main(["run", "citation_histogram", "--data", folder, "--show", "5"]) == 0
    out = capsys.readouterr().out
    assert "n_citations" in out and "n_patents" in out


def test_unknown_job_is_refused(capsys):
    assert main(["run", "no_such_job", "--data", "/nonexistent"]) == 2
