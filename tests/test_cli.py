"""The command line runs a load, the gate and the suite over a lake."""

from datasets import data_dir
from tripflow.__main__ import main


def test_load_validate_quality(spark, scratch, capsys):
    raw = data_dir("sf0.001") + "/trip_records.parquet"
    assert main(["load", "--raw", raw, "--lake", scratch, "--run-date", "2024-04-10"]) == 0
    assert '"fact_rows"' in capsys.readouterr().out
    # One day of sf0.001 holds fewer than 1,000 trips: the default gate fails, a lower minimum passes.
    assert main(["validate", "--lake", scratch, "--run-date", "2024-01-15"]) == 1
    assert main(["validate", "--lake", scratch, "--run-date", "2024-01-15", "--min-rows", "1"]) == 0
    assert main(["quality", "--lake", scratch, "--run-date", "2024-04-10"]) in (0, 1)
    out = capsys.readouterr().out
    assert '"dq_daily_revenue"' in out and '"status": "PASS"' in out


def test_quarantine_command(spark, scratch, capsys):
    import json
    import os

    raw = data_dir("sf0.001") + "/trip_records.parquet"
    out = os.path.join(scratch, "quarantine")
    assert main(["quarantine", "--raw", raw, "--out", out]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert lines and all('"rejected_rows"' in line for line in lines)
    assert any(d.startswith("reason=") for d in os.listdir(out))
    stored = spark.read.parquet(out).count()
    assert stored == sum(json.loads(line)["rejected_rows"] for line in lines)
