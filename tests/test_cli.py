"""Tests for the command-line interface, using synthetic input files."""

import csv
import json
import shlex
import sys

import pytest

from curbline import cli
from curbline.schemas import ADDRESS_FILES

RECORDS = """\
id,address,problem
001,"150 Main St, Easton, OH 04501",asthma
002,04501,
003,,
004,too,many,fields
"""

PROGRAM = """
import json, sys
print(json.dumps([{"score": len(sys.argv[1]) / 50}, {"score": 0.1}, {}]))
"""


@pytest.fixture(scope="module")
def index_options(spark, odd_dir, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("index"))
    cli.main(["index", odd_dir, index_dir], spark)
    return ["--index", index_dir]


@pytest.fixture
def source(tmp_path):
    path = tmp_path / "inbox" / "records.csv"
    path.parent.mkdir()
    path.write_text(RECORDS)
    return path


def read_csv_records(*paths):
    return [
        record
        for path in paths
        for record in csv.DictReader(path.read_text().splitlines())
    ]


def test_geocode_writes_valid_and_rejected_records(
    spark, index_options, source, tmp_path
):
    args = [str(source), str(tmp_path / "out"), "0.5", "--single-file", *index_options]
    cli.main(["geocode", *args, "--own-columns"], spark)
    columns = ("id", "problem", "lon", "match_status")
    assert sorted(
        tuple(map(row.get, columns)) for row in read_csv_records(tmp_path / "out.csv")
    ) == [
        ("001", "asthma", "-79.5", "matched"),
        ("002", "", "", "below_threshold"),
        ("003", "", "", "no_address"),
    ]
    (rejected,) = read_csv_records(*(tmp_path / "out.rejected").glob("*.csv"))
    assert (rejected["problem"], rejected["raw_text"]) == (
        "malformed_record",
        "004,too,many,fields",
    )


@pytest.mark.parametrize("wrong", range(4))
def test_bad_header_rejects_only_affected_file(spark, tmp_path, wrong):
    (tmp_path / "inbox").mkdir()
    for i in range(4):
        header = "address,id,site" if i == wrong else "id,address,site"
        (tmp_path / "inbox" / f"{i}.csv").write_text(f"{header}\n{i},a,{'b' * i}\n")
    cli.main(
        ["geocode", f"{tmp_path}/inbox", f"{tmp_path}/out", "--program", "true"], spark
    )
    output_rows = read_csv_records(*(tmp_path / "out").glob("*.csv"))
    assert sorted(int(row["id"]) for row in output_rows) == sorted(
        {0, 1, 2, 3} - {wrong}
    )
    file_statuses = read_csv_records(*(tmp_path / "out.files").glob("*.csv"))
    assert {row["file_id"]: row["status"] for row in file_statuses} == {
        f"{i}.csv": "bad_header" if i == wrong else "ok" for i in range(4)
    }


def test_geocode_reads_packed_file_table(spark, frame, index_options, tmp_path):
    files = [(7, None, "id,address,site\n1,7 Elm Rd 04501,north"), (8, None, None)]
    frame(files, ADDRESS_FILES).write.parquet(f"{tmp_path}/files")
    cli.main(
        ["geocode", f"{tmp_path}/files", f"{tmp_path}/out", "--packed", *index_options],
        spark,
    )
    assert [
        row["street"] for row in read_csv_records(*(tmp_path / "out").glob("*.csv"))
    ] == ["ELM RD"]


def test_reports_and_rejects_column_name_collisions(spark, source, capsys):
    source.write_text("address,ZIP,score\na,b,c\n")
    options = ["--own-columns", "--program", "true"]
    with pytest.raises(SystemExit):
        cli.main(["geocode", str(source), f"{source.parent}.out", *options], spark)
    assert "result columns: ZIP, score" in capsys.readouterr().err


def test_geocode_supports_external_program(spark, source, tmp_path):
    command = shlex.join([sys.executable, "-c", PROGRAM])
    options = ["--program", command, "--columns", "id,address,problem"]
    cli.main(["geocode", str(source), str(tmp_path / "out"), *options], spark)
    output_rows = read_csv_records(*(tmp_path / "out").glob("*.csv"))
    assert sorted(
        (row["id"], row["score"], row["match_status"]) for row in output_rows
    ) == [
        ("001", "0.58", "matched"),
        ("002", "", "below_threshold"),
        ("003", "", "no_address"),
    ]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["{}/absent.csv", "{}/out"], "no input"),
        (["{}/inbox", "{}/out", "1.5"], "between 0 and 1"),
        (["{}/inbox", "{}/out", "--columns", "id,place"], "lacks the columns: address"),
        (["{}/inbox", "{}/out"], "Every file is rejected (bad_header)"),
        (["{}/inbox/records.csv", "{}/inbox", "--single-file"], "remove it first"),
        (["{}/inbox/records.csv", "{}/inbox"], "would destroy"),
        (
            ["{}/inbox/records.csv", "{}/inbox/records", "--single-file"],
            "would destroy",
        ),
    ],
)
def test_rejects_invalid_arguments_before_writing(
    spark, index_options, source, tmp_path, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        cli.main(
            ["geocode", *[arg.format(tmp_path) for arg in arguments], *index_options],
            spark,
        )
    assert complaint in capsys.readouterr().err
    assert sorted(tmp_path.rglob("*")) == [source.parent, source]
    assert source.read_text() == RECORDS


def test_lookup_prints_matches_as_json(spark, index_options, capsys):
    cli.main(["lookup", "50 Oak Ave Easton OH 04501", *index_options], spark)
    matches = json.loads(capsys.readouterr().out)
    assert sorted((match["lat"], match["score"]) for match in matches) == [
        (40.0, 1.0),
        (41.0, 1.0),
    ]
