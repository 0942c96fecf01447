"""Test the file readers, the database reader and shared folder resolution."""

import json
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from daybook.schemas import READING
from daybook.session import get_shared_folder
from daybook.sources import formats, tables
from tests.support.frames import assert_same_rows, collect_rows

SCHEMA = {"datetime": "timestamp_ntz", "temperature": "decimal(8,3)"}
ROWS = [
    {"datetime": datetime(2024, 3, 10, 2, 30), "temperature": Decimal("1.001")},
    dict.fromkeys(SCHEMA),
]
RECORDS = [{"datetime": "2024-03-10T02:30:00.000", "temperature": 1.0005}, {"other": 1}]


@pytest.fixture
def file_with(tmp_path):
    def write_file(text):
        (tmp_path / "data").write_text(text)
        return str(tmp_path / "data")

    return write_file


def test_typed_csv_maps_columns_by_position(spark, file_with):
    path = file_with("When,Warmth\n3/10/2024 2:30,1.0005\n,\n")
    assert (
        collect_rows(formats.read_typed_csv(spark, path, SCHEMA, "M/d/yyyy H:mm"))
        == ROWS
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        collect_rows(formats.read_typed_csv(spark, path, SCHEMA))


def test_inferred_csv(spark, file_with):
    df = formats.read_inferred_csv(
        spark, file_with('Id,Name,Balance\n1,"a ""b""\nc\\",1.5\n2,,2\n')
    )
    assert [tuple(row) for row in df.collect()] == [
        (1, 'a "b"\nc\\', 1.5),
        (2, None, 2.0),
    ]


def test_indexed_tsv_drops_index_column(spark, file_with):
    df = formats.read_indexed_tsv(spark, file_with('\tname\tstars\n0\t"a\tb"\t7\n'))
    assert collect_rows(df) == [{"name": "a\tb", "stars": "7"}]


@pytest.mark.parametrize("indent", [None, 4])
def test_json_arrays(spark, file_with, indent):
    assert (
        collect_rows(
            formats.read_json_arrays(
                spark, file_with(json.dumps(RECORDS, indent=indent)), SCHEMA
            )
        )
        == ROWS
    )


def test_json_lines_skip_blank_lines(spark, file_with):
    assert (
        collect_rows(
            formats.read_json_lines(
                spark, file_with("\n\n".join(map(json.dumps, RECORDS))), SCHEMA
            )
        )
        == ROWS
    )


def test_json_records_round_trip(spark, awkward_dir, tmp_path):
    readings_df = tables.power_consumption(spark, awkward_dir)
    formats.write_json_records(readings_df, str(tmp_path / "records"))
    assert_same_rows(
        formats.read_json_lines(spark, str(tmp_path / "records"), READING),
        collect_rows(readings_df),
    )


def test_missing_file_raises(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        formats.read_json_arrays(spark, str(tmp_path / "nothing.json"), SCHEMA)


def make_stub_session(master, checkpoint_dir, recorded_dirs):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_checkpoint_dir_is_required_except_in_local_mode():
    recorded_dirs = []
    assert (
        get_shared_folder(make_stub_session("yarn", "hdfs:///shared/", recorded_dirs))
        == "hdfs:///shared"
    )
    assert (
        get_shared_folder(make_stub_session("local[2]", None, recorded_dirs))
        == recorded_dirs[-1]
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(make_stub_session(master, None, recorded_dirs))
