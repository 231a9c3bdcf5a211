"""End-to-end CLI tests covering the quick start and routine maintenance."""

import json
import re

import pytest

from boltgrid import cli
from tests.rows import HEADER, backfill_row, box, csv_record, make_input_df


@pytest.fixture
def run(spark, store, capsys, monkeypatch):
    """Provide a function that runs a CLI command in the shared SparkSession and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main(["--store", str(store.root), *map(str, args)])
        return capsys.readouterr().out

    return run_command


def test_quick_start_workflow(run, store, tmp_path):
    feature = {
        "properties": {"NAME": "Midland"},
        "geometry": {"type": "Polygon", "coordinates": [box(60, 0, 100, 40)]},
    }
    (tmp_path / "states.geojson").write_text(json.dumps({"features": [feature]}))
    (tmp_path / "new.csv").write_text(
        "\n".join([HEADER, csv_record(30), csv_record(31)])
    )
    backfill_path = str(tmp_path / "historic.parquet")
    make_input_df(
        store.spark, "strike_backfill", [backfill_row(n) for n in range(1, 31)]
    ).write.parquet(backfill_path)

    run("upgrade")
    assert "Midland" in run(
        "load-states",
        "--boundaries",
        tmp_path / "states.geojson",
        "--name-property",
        "NAME",
    )
    assert json.loads(run("bulk-load", "--input", backfill_path)) == {
        "inserted": 30,
        "held_back": 0,
    }
    run("assign-states", "--mode", "fill")
    assert "loaded" in run(
        "ingest",
        "--input",
        tmp_path / "new.csv",
        "--rejects",
        tmp_path / "rejects",
        "--enrich",
    )
    assert "|Midland   |31 " in run(
        "sql", "SELECT state_name, sum(total_strikes) FROM daily_summary GROUP BY 1"
    )
    assert json.loads(run("history"))[-1]["duplicates"] == 1
    assert json.loads(run("retired"))

    noon_args = "--between", "2023-06-01T12:00", "2023-06-01T12:00"
    assert "|Midland   |31 " in run(
        "report", "state_ranking", "--between", "2021-01-01", "2027-01-01"
    )
    assert "|1 " in run("report", "range_stats", *noon_args, "--states", "Midland")
    run(
        "report",
        "map_points",
        *noon_args,
        "--states",
        "Midland",
        "--save-as",
        "noon_map",
    )
    assert store.read("noon_map").select("event_id", "state_name").collect() == [
        (31, "Midland")
    ]


def test_cli_exposes_no_synthetic_data_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert "bulk-load" in help_text and not re.search("generate|synthetic", help_text)


def test_install_and_maintenance_workflow(run, store, awkward_dir, tmp_path):
    (tmp_path / "states.geojson").write_text(
        json.dumps({"features": [{"properties": {"state_name": "Shapeless"}}]})
    )
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    (landing_dir / "new.csv").write_text("\n".join([HEADER, csv_record(-30)]))
    io_args = "--input", landing_dir, "--rejects", tmp_path / "rejects"

    run(
        "install",
        "--boundaries",
        tmp_path / "states.geojson",
        "--strikes",
        f"{awkward_dir}/strikes.parquet",
        *io_args,
    )
    run("watch", *io_args)
    assert (
        json.loads(
            run("bulk-load", "--input", f"{awkward_dir}/strike_backfill.parquet")
        )["held_back"]
        > 0
    )
    expected_count = store.read("strikes").select("event_id").distinct().count()
    for command in (
        ["update"],
        ["compact"],
        ["rewrite", "--by", "intensity"],
        ["dedupe"],
        ["clear-states"],
    ):
        run(*command)
    assert json.loads(run("refresh")) == {
        "master_key_breaches": 0,
        "daily_summary_key_breaches": 0,
    }
    run("correct", "--input", f"{awkward_dir}/strike_feed.parquet")
    run("adopt-states", "--boundaries", tmp_path / "states.geojson")
    assert json.loads(run("refresh", "--strict"))["published"]
    expected_count -= json.loads(
        run("archive", "--output", tmp_path / "cold", "--keep-from", 2022)
    )["archived"]
    assert str(tmp_path / "out") in run("export", "--output", tmp_path / "out")
    run("rollback")
    assert re.search(
        rf"strikes *\|true *\|{expected_count} .*master *\|false",
        run("status"),
        re.DOTALL,
    )


def test_builtin_query_result_is_stored_under_query_name(run, store, awkward_dir):
    assert "total_strikes" in run("run", "reports.range_stats", "--data", awkward_dir)
    assert store.read("range_stats").count() == 1


@pytest.mark.parametrize(
    "arguments",
    [("assign-states", "--mode", "guess"), ("run", "reports.guess", "--data", ".")],
)
def test_rejects_unknown_mode_or_query_name(run, arguments):
    with pytest.raises(SystemExit):
        run(*arguments)
