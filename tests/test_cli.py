"""End-to-end CLI tests covering ingestion into an empty store, queries and exports."""

import json

import pytest

from studylake import cli
from studylake.sources.page_files import DEFAULT_SOURCE
from tests.support import (
    make_study_feed_row,
    make_api_page_row,
    rows,
    run,
    study,
    make_raw_study_row,
)


@pytest.fixture
def call(spark, capsys, tmp_path):
    """Provide a function that runs a command on the test store and returns its exit code and output."""

    def run_command(command: str, *options) -> tuple[int, str]:
        exit_code = cli.main(
            [command, "--store", str(tmp_path / "store"), *map(str, options)], spark
        )
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_ingest_prints_summary_and_fails_only_on_errors(call, data):
    data.add(
        ingest_runs=[run(7)],
        api_pages=[make_api_page_row(7, 1, [study("A"), study("B"), None], then="t")],
    )
    limited_result = call("ingest", "--data", data.path, "--max-studies", 1)
    assert limited_result == (0, "inserted: 1\nskipped: 0\npages: 1\nerrors: 0\n")
    exit_code, output = call("ingest", "--data", data.path)
    assert exit_code == 1
    assert output.startswith(
        "inserted: 1\nskipped: 2\npages: 1\nerrors: 1\nrun 7: page 2 "
    )


def test_reading_missing_store_reports_error(call):
    exit_code, output = call("dashboard")
    assert exit_code == 2 and "no raw table" in output


def test_refresh_from_page_files_then_query_and_export(spark, call, tmp_path):
    page_file = tmp_path / "landed/run-1/page-1.json"
    page_file.parent.mkdir(parents=True)
    page_file.write_text(
        json.dumps({"studies": [study("A", conditions=["Asthma"], title="First")]})
    )
    _, refresh_output = call(
        "refresh", "--page-files", tmp_path / "landed", "--source", "mine"
    )
    assert "top_conditions" in refresh_output
    assert "stg_interventions" in call("tables")[1]
    assert "Asthma" in call("dashboard", "--field-table", tmp_path / "fields")[1]
    assert "mine" in call("versions", "A", "--latest")[1]

    query = "SELECT brief_title FROM stg_studies WHERE nct_id = :key"
    assert call("sql", query, "--param", "key=A", "--output", tmp_path / "result") == (
        0,
        "",
    )
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == [("First",)]
    assert call("export", "--target", tmp_path / "export") == (0, "")
    assert spark.read.parquet(str(tmp_path / "export/stg_conditions")).count() == 1


def test_all_ingestion_commands_share_one_store(call, data, tmp_path):
    data.add(
        raw_studies=[make_raw_study_row(1, "A", study("A"), content_hash="stale")],
        study_feed=[
            make_study_feed_row(1, study("A")),
            make_study_feed_row(2, study("B")),
        ],
    )
    assert call("import", "--data", data.path) == (0, "rehashed: 1\ndropped: 0\n")
    assert call("append", "--data", data.path) == (0, "inserted: 1\nskipped: 1\n")
    data.add(
        study_feed=[make_study_feed_row(3, study("C"))],
        ingest_runs=[run(1)],
        api_pages=[make_api_page_row(1, 1, map(study, "ABCD"))],
    )
    for command in ("stream-feed", "stream-pages"):
        assert call(command, "--data", data.path, "--state", tmp_path / command)[0] == 0
    keys_query = (
        "SELECT listagg(nct_id) WITHIN GROUP (ORDER BY id) AS keys FROM raw_studies"
    )
    assert "|ABCD|" in call("sql", keys_query)[1]


def test_runs_job_by_name_with_parameters(spark, messy_data, tmp_path):
    output_path = str(tmp_path / "result")
    options = ["--data", messy_data, "--set", "limit=3", "--output", output_path]
    assert cli.main(["run", "top_conditions", *options], spark) == 0
    assert spark.read.parquet(output_path).count() == 3


def test_ingest_reports_reason_for_each_failed_run(call, data):
    pages = [
        make_api_page_row(1, 1, status=429),
        make_api_page_row(2, 1, body="{"),
        make_api_page_row(3, 1, status=None),
    ]
    _, output = call(
        "ingest", "--data", data.add(ingest_runs=map(run, range(4)), api_pages=pages)
    )
    assert [line for line in output.splitlines() if line.startswith("run")] == [
        "run 0: page 1 absent",
        "run 1: page 1 http_error (HTTP 429)",
        "run 2: page 1 unreadable (HTTP 200)",
        "run 3: page 1 timeout",
    ]


def test_append_jsonl_then_run_sql_file_publish_and_archive(call, tmp_path):
    documents = [study("A", title="one"), study("A", title="two"), study("")]
    lines = [json.dumps(document).encode() for document in documents]
    # Add lines that should be skipped: a duplicate, truncated JSON, a missing key and invalid UTF-8.
    lines += [lines[0], lines[0][:-1], b"{}", lines[0].replace(b"one", b"\xff")]
    (tmp_path / "documents.jsonl").write_bytes(b"\n".join(lines))
    for expected_output in ("inserted: 3\nskipped: 4\n", "inserted: 0\nskipped: 7\n"):
        assert call("append", "--documents", tmp_path / "documents.jsonl") == (
            0,
            expected_output,
        )

    (tmp_path / "query.sql").write_text("SELECT DISTINCT source FROM raw_studies;")
    assert DEFAULT_SOURCE in call("sql", "--file", tmp_path / "query.sql")[1]
    assert call("sql", "--file", tmp_path / "absent.sql")[0] == 2
    assert call("publish", "first", "--target", tmp_path / "releases")[0] == 0
    assert call("retain", "--cutoff", "9999-01-01") == (0, "archived: 1\n")
    assert (
        "trials_by_phase"
        in call("publish", "second", "--target", tmp_path / "releases")[1]
    )
