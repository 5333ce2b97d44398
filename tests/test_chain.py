"""Tests for the resumable pipeline from raw inputs to recommendations, and for its CLI."""

import json

import pytest

from shelfcast import cli
from shelfcast.functions.stock import Costs
from shelfcast.plans import chain, stages
from shelfcast.sources import files
from shelfcast.sources.parquet import write_table
from shelfcast.sources.raw_csv import SALES_FILE, read_raw_csv, write_raw_csv
from shelfcast.sources.tables import RawInputs
from tests.awkward import EXPORTS
from tests.support import get_parquet_mtimes, collect_sorted_rows, make_raw_inputs

STAGES = ("panel", "features", "model", "forecast", "plan", "recommendations")


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    tables = make_raw_inputs(
        spark, {"A": [3] * 70, "B": [n % 4 for n in range(70)]}
    )._asdict()
    return RawInputs(
        *(write_table(df, str(input_dir / name)) for name, df in tables.items())
    )


def run_stock_recommendations(inputs, work_dir):
    return collect_sorted_rows(
        chain.run_pipeline(inputs, str(work_dir)),
        "item_id",
        "optimized_inventory_to_stock",
    )


def get_mtimes_by_stage(work_dir):
    return {stage: get_parquet_mtimes(work_dir / stage) for stage in STAGES}


def get_rewritten_stages(previous_mtimes, work_dir):
    return [
        stage
        for stage, mtimes in get_mtimes_by_stage(work_dir).items()
        if mtimes != previous_mtimes[stage]
    ]


def test_config_change_reruns_affected_and_downstream_stages(inputs, tmp_path):
    def run_and_list_rewritten_stages(**settings):
        previous_mtimes = get_mtimes_by_stage(tmp_path)
        chain.run_pipeline(inputs, str(tmp_path), **settings)
        return get_rewritten_stages(previous_mtimes, tmp_path)

    table_stages = [stage for stage in STAGES if stage != "model"]
    assert run_and_list_rewritten_stages() == table_stages
    assert run_and_list_rewritten_stages() == []
    assert run_and_list_rewritten_stages(costs=Costs(0.1, 0.2)) == [
        "plan",
        "recommendations",
    ]
    assert (
        run_and_list_rewritten_stages(costs=Costs(0.1, 0.2), state="") == table_stages
    )


def test_overwriting_raw_file_recomputes_recommendations(spark, tmp_path):
    raw_dir = tmp_path / "raw files"
    work_dir = tmp_path / "work"
    write_raw_csv(make_raw_inputs(spark, {"A": [3] * 70, "B": [3] * 70}), str(raw_dir))
    assert run_stock_recommendations(read_raw_csv(spark, str(raw_dir)), work_dir) == [
        ("A", 3),
        ("B", 3),
    ]

    *other_parts, last_part = sorted((raw_dir / SALES_FILE).glob("part-*"))
    assert other_parts
    last_part.write_text(last_part.read_text().replace(",3", ",7"))
    last_part.with_name(f".{last_part.name}.crc").unlink()
    assert run_stock_recommendations(read_raw_csv(spark, str(raw_dir)), work_dir) == [
        ("A", 3),
        ("B", 7),
    ]


def test_in_memory_input_disables_stage_reuse(spark, inputs, tmp_path):
    for units in (3, 7):
        in_memory_inputs = inputs._replace(
            sales=make_raw_inputs(spark, {"A": [units] * 70}).sales
        )
        assert run_stock_recommendations(in_memory_inputs, tmp_path) == [("A", units)]


def test_fingerprint_handles_special_characters_in_file_names(spark, tmp_path):
    path = tmp_path / "week [1] {a,b} 5%.csv"
    path.write_text("1")
    original_fingerprint = files.fingerprint(spark, [path.as_uri()])
    assert files.fingerprint(spark, [path.as_uri()]) == original_fingerprint
    path.write_text("12")
    assert files.fingerprint(spark, [path.as_uri()]) != original_fingerprint


def test_each_stage_reports_its_missing_input(spark, inputs, tmp_path):
    panel_path, features_path, model_path, output_path = (
        str(tmp_path / name) for name in "abcd"
    )
    with pytest.raises(FileNotFoundError, match="the panel"):
        stages.write_features(spark, panel_path, features_path)
    with pytest.raises(FileNotFoundError, match="the panel"):
        stages.write_demand_report(spark, panel_path, output_path)
    with pytest.raises(FileNotFoundError, match="the feature table"):
        stages.write_forecast(spark, features_path, model_path, output_path)
    stages.write_panel(inputs, panel_path)
    stages.write_features(spark, panel_path, features_path)
    with pytest.raises(FileNotFoundError, match="a saved model"):
        stages.write_forecast(spark, features_path, model_path, output_path)


def test_cli_runs_end_to_end_from_csv_to_lookup(inputs, tmp_path, capsys):
    raw_dir = str(tmp_path / "raw")
    work_dir = str(tmp_path / "work")
    write_raw_csv(inputs, raw_dir)
    assert cli.main(["chain", raw_dir, work_dir, "--forecaster", "trailing-mean"]) == 0
    assert capsys.readouterr().out.startswith("2 recommendations")

    assert cli.main(["lookup", work_dir, "CA_1", "A"]) == 0
    assert json.loads(capsys.readouterr().out) == {
        "store_id": "CA_1",
        "item_id": "A",
        "date_consulted": "2020-03-13 00:00:00",
        "historical_sales_sample": 3.0,
        "metrics": {"predicted_sales_next_day": 3.0, "optimized_inventory_to_stock": 3},
        "business_action": "El sistema recomienda mantener 3 unidades en stock.",
    }
    assert cli.main(["lookup", work_dir, "CA_1", "Z"]) == 1
    assert cli.main(["chain", raw_dir, work_dir, "--holding-cost-rate", "0"]) == 2
    assert "rates must be positive" in capsys.readouterr().err


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert "weekday_sales" in capsys.readouterr().out
    assert (
        cli.main(
            ["job", "weekday_sales", awkward_dir, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 7


def test_cli_loads_franchise_files(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    for name in ("shuffled.csv", "misnamed.csv"):
        (tmp_path / "in" / name).write_text("\n".join(EXPORTS[name]))
    assert cli.main(["load", str(tmp_path / "in"), str(tmp_path / "out")]) == 0
    assert capsys.readouterr().out == "2 rows loaded, 1 lines set aside\n"
