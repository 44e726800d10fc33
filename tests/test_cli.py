import signal
from dataclasses import replace
from datetime import date, timedelta

import pytest

from depotwatch import catalog
from depotwatch.cli import main
from depotwatch.config import (
    TEMPERATURE,
    BusySensor,
    Rules,
    Wording,
    load_rules,
    apply_overrides,
)
from tests.support import at, history, collect_rows, write_tables

RULES = """
tolerance = 15
bulk_pairing = true
busy_sensors = [{ warehouse_id = "G1", metric = "humidity", lanes = 2 }]

[temperature]
topic = "cold-room"
threshold = 90

[wording]
critical_header = "[CRITICAL]"
"""


@pytest.fixture
def rules_file(tmp_path):
    (tmp_path / "rules.toml").write_text(RULES)
    return str(tmp_path / "rules.toml")


@pytest.fixture
def data_dir(tmp_path):
    rows = [
        ("G1", "temperature", 75, at(0)),
        ("G1", "humidity", 71, at(15)),
        ("G1", "humidity", 72, at(days=1)),
    ]
    return write_tables(tmp_path / "data", sensor_readings=history(rows))


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    output = capsys.readouterr().out
    for name, job in (*catalog.get_jobs().items(), *catalog.get_watch_jobs().items()):
        assert f"{name:34}{catalog.get_description(job)}" in output


def test_rules_file_overrides_only_specified_settings(rules_file):
    assert load_rules(rules_file) == Rules(
        temperature=replace(TEMPERATURE, topic="cold-room", threshold=90),
        tolerance=timedelta(seconds=15),
        wording=Wording(critical_header="[CRITICAL]"),
        busy_sensors=(BusySensor("G1", "humidity", 2),),
        bulk_pairing=True,
    )


@pytest.mark.parametrize(
    "changes", [{"tolerence": 5}, {"tolerance": "5"}, {"humidity": {"threshold": 7.5}}]
)
def test_rejects_invalid_overrides(changes):
    with pytest.raises(ValueError):
        apply_overrides(Rules(), changes)


def test_run_accepts_comma_separated_numbers(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "saved")
    main(
        [
            "run",
            "tolerance_what_if",
            "--data",
            data_dir,
            "--set",
            "seconds=14,15",
            "--save",
            output_path,
        ]
    )
    assert collect_rows(
        spark.read.parquet(output_path), "tolerance_seconds", "pairs"
    ) == [(14, 0), (15, 1)]
