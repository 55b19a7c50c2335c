"""End-to-end CLI tests, from arguments to written tables and console output."""

from pathlib import Path

import pytest

from orderlapse.cli import main
from orderlapse.jobs.publish import read_report
from tests.compare import values
from tests.rows import change, item, landing, write_tables


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    # All rows, including the malformed landing record, are synthetic test data.
    return write_tables(
        tmp_path_factory.mktemp("cli"),
        store_order_items=[item(), item(do_cancelled="2020-08-05")],
        order_item_changes=[change(1, "I", item(external_order_id="inserted"))],
        order_item_landing=[landing(), landing(quantity="two")],
    )


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (["refresh"], "FY21P2W6"),
        (["backfill", "2020-08-01"], "FY21P1W1"),
        (["export", "--period", "2021-2", "--period", "none"], "2020-08-05"),
        (["ingest"], "malformed"),
        (["merge"], "inserted"),
        (["restate"], "2020-08-03 -- 2020-08-09"),
        (["sketch"], "total"),
        (["stream", "cancelled_lines", "--upfront-minutes", "5"], "HD Store Rejection"),
    ],
)
def test_job_commands_write_and_print_results(data, output, capsys, command, shown):
    main([*command, "--data", data, "--output", output])
    assert shown in capsys.readouterr().out
    assert any(Path(output).rglob("*.parquet"))


def test_publish_from_per_table_paths_then_reconcile(spark, data, output, capsys):
    tables = ("store_order_items", "store_orders", "dim_date")
    source_args = [f"--source={table}={data}/{table}.parquet" for table in tables]
    main(["publish", *source_args, "--output", output, "--as-of", "2020-08-01"])
    assert values(read_report(spark, output, "cancelled_orders_dim"), "week") == [1]
    main(["reconcile", "--output", output])
    assert "true" in capsys.readouterr().out

    main(
        [
            "publish",
            *source_args,
            "--output",
            output,
            "--report",
            "cancelled_orders_main",
        ]
    )
    with pytest.raises(SystemExit, match="do not balance"):
        main(["reconcile", "--output", output])


def test_publish_accepts_merged_table_as_source(spark, data, output):
    main(["merge", "--data", data, "--output", output])
    source_arg = f"--source=store_order_items=stored:{output}/store_order_items"
    main(
        [
            "publish",
            "--data",
            data,
            source_arg,
            "--output",
            output,
            "--report=cancelled_orders_main",
        ]
    )
    assert values(read_report(spark, output, "cancelled_orders_main"), "cost") == [
        10,
        20,
    ]


def test_query_command_saves_result(spark, data, output):
    main(["query", "daily_cost_by_reason", "--data", data, "--save", output])
    assert values(spark.read.parquet(output), "cost") == [10, 10]


def test_sql_command_queries_report_views(data, capsys):
    main(["sql", "SELECT sum(COST) FROM CANCELLED_ORDERS_MAIN", "--data", data])
    assert "20.00" in capsys.readouterr().out


def test_views_command_creates_views_in_database(spark, data):
    spark.sql("CREATE DATABASE from_cli")
    main(["views", "--database", "from_cli", "--data", data])
    assert values(spark.table("from_cli.cancelled_orders_dim"), "week") == [1, 6]


def test_missing_source_exits_with_error_message(spark, output, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["publish", "--output", output])
    assert (
        "no place is given for the table store_order_items" in capsys.readouterr().err
    )


def test_job_rejects_source_with_schema_mismatch(data, output, capsys):
    wrong_source_arg = f"--source=store_order_items={data}/store_orders.parquet"
    with pytest.raises(SystemExit, match="1"):
        main(["refresh", "--data", data, wrong_source_arg, "--output", output])
    assert (
        "do_cancelled should be timestamp_ntz but is missing" in capsys.readouterr().err
    )
    assert not Path(output).exists()
