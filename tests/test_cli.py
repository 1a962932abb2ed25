"""End-to-end tests for the command-line interface."""

import json

import pytest

from placelex.catalog import jobs
from placelex.cli import RANKING_JOBS, main
from tests.compare import assert_matches_sql_definition, assert_rows_equal
from tests.rows import CSV_HEADER, make_csv_record, event, make_response


@pytest.fixture
def inputs(spark, tmp_path) -> list[str]:
    record = make_csv_record(
        city="Alba 1", event_name="Chess for two", description='"wine, red ale"'
    )
    (tmp_path / "events.csv").write_text(f"{CSV_HEADER}\n{record}\n")
    (tmp_path / "stop.txt").write_text("for\ntwo\n")
    return [
        f"--events={tmp_path}/events.csv",
        "--format=csv",
        f"--stop-list={tmp_path}/stop.txt",
    ]


@pytest.mark.parametrize("kind", RANKING_JOBS)
def test_every_ranking_runs_on_csv_files(spark, inputs, tmp_path, output, kind):
    main(["rank", kind, *inputs, "--output", output])
    output_paths = list((tmp_path / "output").iterdir())
    assert output_paths
    for path in output_paths:
        df = spark.read.load(
            str(path), "json" if "documents" in path.name else "parquet"
        )
        assert "chess" in str(df.collect()).lower()


def test_rank_quarantines_malformed_csv_records(
    spark, inputs, tmp_path, output, capsys
):
    with (tmp_path / "events.csv").open("a") as csv_file:
        csv_file.write("too,few\n")
    main(["rank", "names", *inputs, "--output", output])
    assert capsys.readouterr().out == "1 records loaded, 1 quarantined\n"
    quarantine_df = spark.read.parquet(f"{output}/events/verdict=quarantined")
    assert_rows_equal(quarantine_df.select("record"), [("too,few",)])


def test_field_option_sets_weight_and_phrase_limit(spark, inputs, output):
    field_args = ["--field=event_name:0.5", "--field=description:3:1"]
    main(["rank", "weighted", *inputs, *field_args, "--output", output])
    assert_rows_equal(
        spark.read.parquet(f"{output}/city_words"),
        [("alba", 1, "ale", 3.0), ("alba", 2, "red", 3.0), ("alba", 3, "chess", 0.5)],
    )


def test_pipeline_from_json_responses_to_lookup(spark, tmp_path, output, capsys):
    (tmp_path / "cities.csv").write_text("Alba,NC\n")
    response = make_response(
        1, 0, event("a", "The Chess"), fetched_at="2025-03-03T10:00:00"
    )
    (tmp_path / "landed.json").write_text(json.dumps(response))
    crawl_args = [
        f"--cities={tmp_path}/cities.csv",
        f"--responses={tmp_path}/landed.json",
        "--format=json",
    ]

    main(["export", *crawl_args, "--output", output])
    main(["load", "--files", f"{output}/event_csv", "--output", output])
    assert capsys.readouterr().out == "1 records loaded, 0 quarantined\n"

    main(["refresh", *crawl_args, "--output", output])
    main(["lookup", "document", "ALBA", "--published", output])
    assert json.loads(capsys.readouterr().out) == {"city": "alba", "events": ["chess"]}


def test_jobs_are_listed_with_descriptions_and_run_by_name(
    spark, folders, output, capsys
):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(jobs()) and all(line.endswith(".") for line in lines)
    main(["run", "city_key_mapping", "--tables", folders["odd"], "--output", output])
    assert_matches_sql_definition(
        spark.read.parquet(f"{output}/result"), "city_key_mapping", folders["odd"]
    )


def test_set_option_passes_parameters_to_job(spark, folders, output):
    path_args = ["--tables", folders["odd"], "--output", output]
    main(["run", "top_words_change_feed", *path_args, "--set", "since=2000-01-01"])
    assert_rows_equal(
        spark.read.parquet(f"{output}/result").select("change").distinct(), [("enter",)]
    )


@pytest.mark.parametrize(
    "arguments",
    [
        "run list_lengths --tables in --output out --set since=2000-01-01",
        "run nonsense --tables in --output out",
        "rank names --field event_name:1 --events in --output out",
        "rank weighted --field event_name --events in --output out",
    ],
)
def test_invalid_arguments_fail_fast(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())
