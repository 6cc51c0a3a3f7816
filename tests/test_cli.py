import json
from decimal import Decimal

import pytest

from tallyboard.cli import main
from tallyboard.sources.tables import ENTRIES, USERS
from tallyboard.storage.files import create_literal_df
from tallyboard.streaming.jobs import STREAMS
from tests.company import build_company_rows, make_entry, to_midnight_timestamp
from tests.support import collect_by_key, make_raw_df, collect_rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("cli")


@pytest.fixture(scope="module")
def run(spark, folder, tmp_path_factory):
    """Return a function that runs CLI commands against a warehouse refreshed from a JSON export on 2024-06-30."""
    for name, rows in build_company_rows().items():
        (folder / "export" / name).mkdir(parents=True)
        (folder / "export" / name / "page.json").write_text(
            "\n".join(map(json.dumps, rows))
        )
    (folder / "prices.csv").write_text(
        "plan,monthly_price,annual_price\nfree,0,0\npro,10,100\npro_plus,15,150\n"
    )

    def run_command(command, *args, run_date="2024-06-30"):
        output_path = str(tmp_path_factory.mktemp("output") / "rows")
        common_args = [
            "--warehouse",
            str(folder / "warehouse"),
            "--run-date",
            run_date,
            "--output",
            output_path,
        ]
        return main([command, *args, *common_args], spark), spark.read.parquet(
            output_path
        )

    exit_code, report_df = run_command(
        "refresh",
        "--json-export",
        str(folder / "export"),
        "--prices",
        str(folder / "prices.csv"),
    )
    assert (exit_code, report_df.count()) == (0, 29)
    return run_command


def test_metrics_reads_from_materialized_marts(run):
    exit_code, metrics_df = run(
        "metrics",
        "mrr",
        "team_entries",
        "--by",
        "current_plan",
        "--where",
        "is_paying=true",
    )
    assert (exit_code, collect_rows(metrics_df)) == (
        0,
        [("pro", Decimal("8.33"), 1), ("pro_plus", Decimal("22.50"), 3)],
    )


def test_unsupported_dimension_is_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("metrics", "mrr", "--by", "category")
    assert "cannot be sliced by category" in capsys.readouterr().err


def test_sql_can_query_tables_and_views(run):
    query = "SELECT count(*) FROM marts__dim_teams JOIN staging__stg_memberships USING (board_id)"
    assert collect_rows(run("sql", query)[1]) == [(8,)]


def test_report_queries_warehouse_as_of_run_date(run):
    exit_code, summary_df = run("report", "metrics_summary", run_date="2024-02-29")
    assert (
        exit_code,
        collect_rows(summary_df, "total_managers", "new_managers_mtd"),
    ) == (0, [(5, 2)])


@pytest.mark.parametrize("name", STREAMS)
def test_stream_processes_available_data_and_stops(spark, run, folder, tmp_path, name):
    schema, _ = STREAMS[name]
    create_literal_df(
        spark, [{"id": "new", "extract_date": "2024-07-01"}], schema
    ).write.parquet(str(tmp_path / "in"))
    args = [
        "--arrivals",
        str(tmp_path / "in"),
        "--warehouse",
        str(folder / "warehouse"),
    ]
    assert main(["stream", name, *args], spark) == 0
    assert (folder / "warehouse" / "live" / name).is_dir()
    assert (folder / "warehouse" / "progress" / name / "commits" / "0").exists()


def test_check_succeeds_on_clean_data(run):
    exit_code, results_df = run("check")
    assert (exit_code, results_df.count()) == (0, 95)


def test_dev_target_builds_from_prod_raw_tables_with_its_own_prices(run, tmp_path):
    (tmp_path / "trial.csv").write_text(
        "plan,monthly_price,annual_price\nfree,0,0\npro,1,12\npro_plus,2,24\n"
    )
    assert run("prices", str(tmp_path / "trial.csv"), "--target", "dev")[0] == 0
    assert run("build", "--screen", "--select", "revenue", "--target", "dev")[0] == 0
    totals = [
        collect_rows(run("metrics", "mrr", "--target", target)[1])
        for target in ("dev", "prod")
    ]
    assert totals == [[(4,)], [(Decimal("30.83"),)]]


def test_changes_update_marts_and_history_and_persist_after_rebuild(
    spark, run, tmp_path
):
    extract_fields = {"extract_date": "2024-07-01"}
    extracts = {
        "entry_changes": make_raw_df(
            spark,
            ENTRIES,
            make_entry("e9", "b6", "r1", "draft", "2024-07-01", **extract_fields),
        ),
        "user_changes": make_raw_df(
            spark,
            USERS,
            {"id": "r1", "updatedAt": to_midnight_timestamp("2024-07-01")}
            | extract_fields,
        ),
    }
    for name, df in extracts.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    exit_code, audit_df = run(
        "changes",
        str(tmp_path),
        "--tables",
        *extracts,
        "--target",
        "ahead",
        run_date="2024-07-01",
    )
    change_counts = collect_by_key(
        audit_df, "relation_name", "row_count", "rows_added", "rows_changed"
    )
    assert exit_code == 0
    assert [
        change_counts[name] for name in ("scd_users", "fct_entries", "dim_managers")
    ] == [(10, 1, 1), (9, 1, 0), (5, 0, 1)]
    assert run("build", "--select", "entries", "--target", "ahead")[0] == 0
    totals = [
        collect_rows(run("metrics", "team_entries", "--target", target)[1])
        for target in ("ahead", "prod")
    ]
    assert totals == [[(8,)], [(7,)]]

    exit_code, expired_df = run(
        "sweep", "--grace-hours", "0", "--target", "ahead", run_date="2999-01-01"
    )
    assert exit_code == 0 and ("marts", "fct_entries") in collect_rows(
        expired_df, "layer", "table_name"
    )


def test_freshness_fails_after_two_missed_loads(run):
    assert [
        run("freshness", run_date=day)[0] for day in ("2024-07-02", "2024-07-03")
    ] == [0, 1]
