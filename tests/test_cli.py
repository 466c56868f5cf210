"""Tests for every CLI command, using arguments and exit codes as a scheduler would."""

import shlex
import shutil

import pyarrow.parquet as pq
import pytest

from landfall import schemas
from landfall.cli import main
from landfall.enrichment.analytic import ANALYTIC_COLUMNS
from landfall.enrichment.sql import ANALYTIC_ROWS, STATE_AVERAGES
from landfall.plans.sql import AMENDED_ANALYTIC_ROWS, MERGED_RECORDS
from landfall.sources.lookup_files import LAYOUTS
from landfall.storage.keyed import read_current_snapshot
from tests import worked_example
from tests.support import create_arrow_table, assert_matches_sql, assert_same_rows
from tests.worked_example import build_arrival_record

EXAMPLE_ARGS = "--arrivals {example}/arrivals_ --lookups {example} --lookup-format csv"
SAMPLE_ARGS = "--arrivals {sample}/arrivals --lookups {sample}"
AMENDMENTS_ARGS = "--amendments {sample}/amendments.parquet"


@pytest.fixture
def run(spark, example_dir, sample_dir, tmp_path):
    paths = {"example": example_dir, "sample": sample_dir, "tmp": tmp_path}

    def run_command(command: str) -> int:
        return main(
            [arg.format(**paths, out=tmp_path / "out") for arg in shlex.split(command)]
        )

    return run_command


@pytest.fixture
def result(spark, tmp_path):
    return lambda: read_current_snapshot(spark, str(tmp_path / "out"))


def test_build_check_and_query(run, result, capsys, caplog):
    assert run(f"build {EXAMPLE_ARGS} --output {{out}} --strict") == 0
    assert_same_rows(result(), worked_example.ANALYTIC_ROWS)
    assert run(f"build {EXAMPLE_ARGS} --output {{out}}") == 1

    assert run("check-nulls --table {out}") == 0
    assert run("check-nulls --table {tmp}/absent") == 1
    assert run("check-nulls --table {out} --columns stay_state departure_date") == 1
    assert "departure_date is null in 2 rows" in caplog.text
    assert run("sql --table {out} 'SELECT count(*) AS n FROM immigration_table'") == 0
    assert "|14 |" in capsys.readouterr().out


def test_yearly_load_and_landing(run, result, capsys):
    lookup_args = [f"--{name} {{example}}/{name}.csv" for name in LAYOUTS]
    input_args = " ".join(["--arrivals {example}/arrivals_", *lookup_args])
    assert (
        run(f"yearly-load {input_args} --landing-area {{tmp}}/area --output {{out}}")
        == 0
    )
    assert_same_rows(result(), worked_example.ANALYTIC_ROWS)

    assert run("land {example}/airports.csv {tmp}/area/airports.csv --no-replace") == 1
    assert run("land {example} {tmp}/area --each --upload") == 0
    assert run("list-landed {tmp}/area") == 0
    assert "arrivals_2.parquet" in capsys.readouterr().out


def test_convert_and_check_tables(run):
    assert (
        run("convert --arrivals {sample}/arrivals --fields arrival_id --output {out}")
        == 0
    )
    assert run("check-tables arrivals={out}") == 0
    assert run("check-tables arrivals={out} --template repeated_ids") == 1
    assert run("convert --arrivals {tmp}/absent --output {tmp}/other") == 1


def test_converted_lookups_produce_same_table(run, result):
    for lookup_name in LAYOUTS:
        path_args = (
            f"{{example}}/{lookup_name}.csv --output {{tmp}}/{lookup_name}.parquet"
        )
        assert run(f"convert-lookup {lookup_name} {path_args}") == 0
    assert (
        run("build --arrivals {example}/arrivals_ --lookups {tmp} --output {out}") == 0
    )
    assert_same_rows(result(), worked_example.ANALYTIC_ROWS)


def test_validated_arrival_dates_are_within_year(run, result):
    assert run("validate --arrivals {sample}/arrivals --output {tmp}/validated") == 0
    assert (
        run("list-deliveries --arrivals {tmp}/validated/table=clean --output {out}")
        == 0
    )
    [summary] = result().collect()
    assert summary.first_arrival.year == summary.last_arrival.year == 2016


@pytest.mark.parametrize("target", ["stay-length", "stay-state"])
def test_fit_once_and_score(run, result, target):
    options = f"{target} --data {{sample}} --model {{tmp}}/model --cutoff 2016-12-01"
    assert [run(f"fit {options}") for _ in range(2)] == [0, 1]
    assert run(f"score {options} --output {{out}}") == 0
    assert not result().isEmpty()


def test_monthly_load(run, result):
    assert run(f"monthly-load {EXAMPLE_ARGS} --table {{out}}") == 0
    assert_same_rows(result().drop("delivery"), worked_example.ANALYTIC_ROWS)


def test_incremental_daily_loads_match_full_load(run, result, sample_dir):
    earlier_range = "0001-01-01 --last 2016-06-30 --undated"
    later_range = "2016-07-02 --last 9999-12-31"
    for date_args in (earlier_range, "2016-07-01", later_range):
        assert run(f"daily-load {SAMPLE_ARGS} --table {{out}} --first {date_args}") == 0
    assert (
        run("publish --table {out} --name daily_rows")
        == run("compact --table {out}")
        == 0
    )
    for df in (result(), result().sparkSession.table("daily_rows")):
        assert_matches_sql(
            df.drop("load_name", "filing_date"), sample_dir, ANALYTIC_ROWS
        )


def test_repair_codes_recovers_dropped_arrivals(run, result, spark, tmp_path):
    records = [
        build_arrival_record(1, "2016-01-05", i94port=" los"),
        build_arrival_record(2, "2016-01-05", i94addr="ny "),
    ]
    pq.write_table(create_arrow_table(schemas.ARRIVALS, records), tmp_path / "keyed")
    build_command = (
        "build --arrivals {tmp}/keyed --exact --lookups {example} --lookup-format csv"
    )
    assert run(f"{build_command} --output {{tmp}}/plain") == 0
    assert read_current_snapshot(spark, f"{tmp_path}/plain").count() == 1
    assert run(f"{build_command} --output {{out}} --repair-codes --check-headers") == 0
    repaired_df = result().select("origin_airport_code", "stay_state", "avg_population")
    assert_same_rows(repaired_df, [("LOS", "CA", 80.0), ("LOS", "NY", 200.0)])


def test_load_fails_on_header_mismatch(run, example_dir, tmp_path, caplog):
    shutil.copytree(example_dir, tmp_path / "in")
    swapped_headers = "Female Population;Male Population"
    invalid_csv = worked_example.DEMOGRAPHICS_CSV.replace(
        "Male Population;Female Population", swapped_headers
    )
    (tmp_path / "in" / "demographics.csv").write_text(
        invalid_csv.replace(";Count", ";Size;Note")
    )
    lookup_args = " ".join(f"--{name} {{tmp}}/in/{name}.csv" for name in LAYOUTS)
    path_args = (
        "--arrivals {example}/arrivals_ --landing-area {tmp}/area --output {out}"
    )
    assert run(f"yearly-load {path_args} {lookup_args} --check-headers") == 1
    expected_errors = (
        "'Male Population' is moved, 'Female Population' is moved, 'Count' is missing"
    )
    assert f"demographics.csv, {expected_errors}, 'Note' is surplus" in caplog.text
    assert not (tmp_path / "out").exists() and not (tmp_path / "area").exists()


def test_load_warehouse(run, spark):
    date_args = "--first 2016-01-01 --last 2016-12-31"
    assert run(f"load-warehouse {EXAMPLE_ARGS} --warehouse {{out}} {date_args}") == 0
    joined_df = spark.sql(
        "SELECT * FROM visits NATURAL JOIN origins NATURAL JOIN states"
    )
    assert_same_rows(joined_df.select(*ANALYTIC_COLUMNS), worked_example.ANALYTIC_ROWS)


def test_ingest_sas(run, result, sample_dir, tmp_path):
    sas_file = pq.read_table(f"{sample_dir}/sas_files.parquet").to_pylist()[0]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / sas_file["file_name"]).write_bytes(sas_file["content"])
    assert run("ingest-sas {tmp}/inbox --output {tmp}/records --report {out}") == 0
    assert result().first().status == "loaded"


def test_fit_and_assign_segments(run, result):
    assert run("fit-segments --data {sample} --model {tmp}/model --segments 3") == 0
    assert (
        run(
            "assign-segments --data {sample} --model {tmp}/model --profiles --output {out}"
        )
        == 0
    )
    assert result().count() == 3


def test_reload_and_refresh(run, result, sample_dir, capsys):
    assert run(f"store-by-month {SAMPLE_ARGS} --table {{out}}") == 0
    assert (
        run(
            f"reload {SAMPLE_ARGS} --table {{out}} --first 2016-07-01 --last 2016-07-31"
        )
        == 0
    )
    assert run("list-unused --table {out}") == 0
    assert capsys.readouterr().out.endswith("2016-07\n")
    assert run(f"refresh {AMENDMENTS_ARGS} --lookups {{sample}} --table {{out}}") == 0
    assert_matches_sql(result(), sample_dir, AMENDED_ANALYTIC_ROWS)


def test_merge_amendments(run, result, sample_dir):
    assert run(f"merge-amendments {AMENDMENTS_ARGS} --table {{out}}") == 1
    assert run("store-records --arrivals {sample}/arrivals --table {out}") == 0
    assert run(f"merge-amendments {AMENDMENTS_ARGS} --table {{out}}") == 0
    active_df = (
        result().where("NOT withdrawn").select("arrival_id", *schemas.CORE_FIELDS)
    )
    assert_matches_sql(
        active_df, sample_dir, f"SELECT * EXCLUDE (status) FROM ({MERGED_RECORDS})"
    )


def test_merge_temperatures(run, result):
    assert (
        run(
            "store-temperatures --temperatures {sample}/temperatures.parquet --table {out}"
        )
        == 0
    )
    edition_args = "--edition {example}/temperatures.csv --rejects {tmp}/rejects"
    assert run(f"merge-temperatures {edition_args} --table {{out}}") == 0
    assert result().where("status = 'inserted'").count() == 10


def test_report(run, result, sample_dir):
    assert run("report state_average_all_numeric --data {sample} --output {out}") == 0
    assert_matches_sql(result(), sample_dir, STATE_AVERAGES)


@pytest.mark.parametrize(
    "job",
    [
        "enriched --arrivals {tmp}/arrivals --lookups {sample}",
        "distinct --arrivals {tmp}/arrivals",
        "null-gate --arrivals {tmp}/arrivals --quarantine {tmp}/quarantine",
        "weekly-counts --arrivals {tmp}/arrivals",
        "top-states --arrivals {tmp}/arrivals --demographics {sample}/demographics.parquet",
        "latest-amendments --amendments {tmp}/amendments",
        "departures --arrivals {tmp}/arrivals --amendments {tmp}/amendments",
    ],
    ids=lambda job: job.split()[0],
)
def test_streaming_jobs_process_available_data_and_exit(
    run, result, sample_dir, tmp_path, job
):
    for name in ("arrivals", "amendments"):
        pq.write_to_dataset(
            pq.read_table(f"{sample_dir}/{name}.parquet"), tmp_path / name
        )
    assert (
        run(
            f"stream-{job} --table {{out}} --progress {{tmp}}/saved --state-partitions 1"
        )
        == 0
    )
    assert not result().isEmpty()
