import os
import tempfile

from orderlens.__main__ import main


def test_cli_lists_and_runs_a_query(spark, sf0001, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "kpi_summary" in listed and "experiment_readout" in listed
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "kpis")
    assert main(["run", "kpi_summary", sf0001, "--show", "0", "--output", out, "--format", "json"]) == 0
    assert spark.read.json(out).count() == 1
    assert main(["run", "no_such_query", sf0001]) == 2
