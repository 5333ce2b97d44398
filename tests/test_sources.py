"""Tests for CSV and Parquet I/O and the shared checkpoint directory."""

import math
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfcast.sources import raw_csv, workspace
from shelfcast.sources.files import RecordLog
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.schemas import SchemaError
from shelfcast.sources.text_lines import read_numbered_lines
from tests.support import get_parquet_mtimes, day, collect_sorted_rows, settings

RAW_FILES = {
    raw_csv.SALES_FILE: "d_2,id,item_id,dept_id,cat_id,store_id,state_id,d_1\n,k,A,D,C,CA_1,CA,3\n",
    raw_csv.CALENDAR_FILE: "date,wm_yr_wk,d,snap_CA,remark\n2020-01-04,1,d_1,1,\n",
    raw_csv.PRICES_FILE: "store_id,item_id,wm_yr_wk,sell_price\nCA_1,A,1,NaN\n",
}


def write_files(directory, files):
    for name, text in files.items():
        if text is not None:
            (directory / name).write_text(text)
    return str(directory)


def test_raw_tables_round_trip_through_csv(spark, awkward, tmp_path):
    inputs = awkward.raw_inputs()
    raw_csv.write_raw_csv(inputs, str(tmp_path))
    for expected_df, actual_df in zip(
        inputs, raw_csv.read_raw_csv(spark, str(tmp_path), line_breaks=True)
    ):
        assert actual_df.dtypes == expected_df.dtypes
        assert sorted(map(repr, actual_df.collect())) == sorted(
            map(repr, expected_df.collect())
        )


def test_csv_columns_are_typed_by_name_in_any_order(spark, tmp_path):
    sales_df, calendar_df, prices_df = raw_csv.read_raw_csv(
        spark, write_files(tmp_path, RAW_FILES)
    )
    assert collect_sorted_rows(sales_df, "item_id", "d_1", "d_2") == [("A", 3, None)]
    assert collect_sorted_rows(calendar_df) == [(day(1), 1, "d_1", 1, None)]
    assert math.isnan(prices_df.first().sell_price)


def test_csv_parses_java_and_python_spellings_of_nan_and_infinity(spark, tmp_path):
    spellings = ["NaN", "nan", "Infinity", "inf", "-Infinity", "-inf"]
    lines = [f"CA_1,A,{week},{price}" for week, price in enumerate(spellings)]
    text = "\n".join(["store_id,item_id,wm_yr_wk,sell_price", *lines])
    input_dir = write_files(tmp_path, {**RAW_FILES, raw_csv.PRICES_FILE: text})
    prices = [
        repr(row[-1])
        for row in collect_sorted_rows(raw_csv.read_raw_csv(spark, input_dir).prices)
    ]
    assert prices == ["nan", "nan", "inf", "inf", "-inf", "-inf"]


@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        (None, FileNotFoundError, "calendar.csv"),
        ("date,d\n2020-01-04,d_1\n", SchemaError, "wm_yr_wk"),
        ("date,wm_yr_wk,d\n2020-02-30,1,d_1\n", Exception, "MALFORMED_RECORD"),
        ("date,wm_yr_wk,d\n2020,1,d_1\n", Exception, "MALFORMED_RECORD"),
    ],
    ids=["missing file", "missing column", "impossible date", "partial date"],
)
def test_missing_or_malformed_raw_file_raises(spark, tmp_path, text, error, message):
    input_dir = write_files(tmp_path, {**RAW_FILES, raw_csv.CALENDAR_FILE: text})
    with pytest.raises(error, match=message):
        raw_csv.read_raw_csv(spark, input_dir).calendar.collect()


def test_write_table_creates_directory_and_overwrites_previous_output(spark, tmp_path):
    path = str(tmp_path / "new" / "table")
    write_table(spark.range(5), path)
    assert collect_sorted_rows(write_table(spark.range(7, 9), path)) == [(7,), (8,)]
    assert all(name.endswith(".snappy.parquet") for name in get_parquet_mtimes(path))


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_read_table_reports_missing_table_or_columns(spark, tmp_path):
    path = str(tmp_path / "plan")
    with pytest.raises(FileNotFoundError, match="the stock plan"):
        read_table(spark, path, "the stock plan")
    write_table(spark.range(1), path)
    with pytest.raises(SchemaError, match="date, sales"):
        read_table(spark, path, required=["id", "date", "sales"])


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {n}" * (n % 3) for n in range(1, 500)],
        "short.csv": ["only"],
    }
    input_dir = write_files(
        tmp_path, {name: "\r\n".join(lines) for name, lines in files.items()}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        lines = read_numbered_lines(spark, input_dir)
    expected = [
        (name, *line)
        for name, file_lines in files.items()
        for line in enumerate(file_lines, 1)
    ]
    assert collect_sorted_rows(lines) == expected


def test_record_log_counts_records_and_rejects_duplicate_sequence_number(
    spark, tmp_path
):
    log = RecordLog(spark, str(tmp_path / "log"))
    for sequence_number in range(1, 7):
        assert len(log) == sequence_number - 1
        log.publish(sequence_number, {"text": f"é{sequence_number}"})
    with pytest.raises(FileExistsError):
        log.publish(6, {"text": "late"})
    assert log.read_all() == [
        {"text": f"é{sequence_number}"} for sequence_number in range(1, 7)
    ]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        workspace.new_scratch_path(spark, "job") for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.startswith(workspace.get_checkpoint_dir(spark))


def test_checkpoint_materializes_rows(spark):
    checkpointed_df = workspace.checkpointed(
        spark.range(3).select(F.current_timestamp())
    )
    assert collect_sorted_rows(checkpointed_df.select("*")) == collect_sorted_rows(
        checkpointed_df.select("*")
    )


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
