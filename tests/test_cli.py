import json
import uuid

import pytest

from tests.small_chain import SMALL_CHAIN, SMALL_MART
from tests.support import (
    assert_same_table,
    list_files,
    make_df,
    make_tables,
    format_rows,
    write_folder,
)
from tillhouse.cli import main
from tillhouse.jobs.loads import load_history, load_tables
from tillhouse.jobs.mart_loads import get_serving_table
from tillhouse.jobs.warehouse import ALL_TABLES, Warehouse
from tillhouse.schemas import HEADS, LINES, MART, STORES, TRAFFIC
from tillhouse.sources.delimited import CSV_DIALECT, TableExports


def run(*words, **options):
    main(
        [
            *words,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_end_to_end_from_jdbc_and_csv_sources_to_report(spark, tmp_path, capsys):
    day = "2021-02-02"
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"
    new_rows = {
        HEADS: [(5, "S002", day)],
        LINES: [(5, 1, 10, 2, "80.00", day)],
        TRAFFIC: [],
    }
    for spec, rows in new_rows.items():
        make_df(spark, spec, SMALL_CHAIN[spec.name] + rows).write.jdbc(url, spec.name)
    files = {
        "coupons/today.csv": "header\n5;S002;5;10;1;02.02.2021;\n",
        "dimensions/stores.csv": "header\nS002;Renamed\n",
        "login/jdbc.json": json.dumps({"fetchsize": "5"}),
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(text)
    warehouse_dir = tmp_path / "warehouse"
    serving_dir = tmp_path / "serving"

    run(
        "first-load",
        tables=write_folder(tmp_path / "history", SMALL_CHAIN),
        warehouse=warehouse_dir,
    )
    run("query", name="mart_build", tables=warehouse_dir, out=tmp_path / "mart")
    assert format_rows(spark.read.parquet(str(tmp_path / "mart"))) == SMALL_MART

    run(
        "night",
        warehouse=warehouse_dir,
        serving=serving_dir,
        run_date=day,
        jdbc_url=url,
        jdbc_options=tmp_path / "login/jdbc.json",
        coupon_files=tmp_path / "coupons",
        dimension_files=tmp_path / "dimensions",
        out=tmp_path / "report",
    )
    report_df = spark.read.parquet(str(tmp_path / "report")).filter(
        "store_code = 'S002'"
    )
    assert format_rows(report_df, "store_name", "net_turnover") == [
        "Renamed 65.00",
        "Юг 0.00",
    ]

    run(
        "backfill",
        warehouse=warehouse_dir,
        first="2021-02-01",
        last=day,
        progress=tmp_path / "done",
    )
    run("publish", warehouse=warehouse_dir, serving=serving_dir)
    run("report", serving=serving_dir, first="2021-02-01")
    assert "|S002|Renamed|92.25|15.00|77.25|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_refresh_loads_open_month_and_catch_up_loads_closed_month(spark, tmp_path):
    late_rows = [("S001", 5, "2021-01-31"), ("S001", 7, "2021-02-01")]
    extracts_dir = write_folder(tmp_path / "extracts", {"traffic_ext": late_rows})
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).create()
    options = {"warehouse": warehouse.root, "extracts": extracts_dir}

    run("refresh", **options, run_date="2021-02-02")
    assert format_rows(warehouse.mart.read(), "calday", "traffic") == ["2021-02-01 7"]
    run("catch-up", **options, first="2021-01-25", last="2021-01-31")
    assert format_rows(warehouse.mart.read(), "calday", "traffic") == [
        "2021-01-31 5",
        "2021-02-01 7",
    ]


def test_streaming_mart_accepts_warehouse_files_as_source(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    load_history(warehouse, make_tables(spark, **SMALL_CHAIN))
    run(
        "stream",
        job="mart",
        inbox=warehouse.root,
        warehouse=warehouse.root,
        root=tmp_path,
    )
    assert format_rows(Warehouse(spark, str(tmp_path)).mart.read()) == SMALL_MART


def test_nightly_run_requires_sources(spark, tmp_path):
    with pytest.raises(SystemExit, match="give --extracts"):
        run("night", warehouse=tmp_path, serving=tmp_path, run_date="2021-02-02")


def export_csv(spark, folder, spec, rows):
    make_df(spark, spec, rows).write.options(**CSV_DIALECT).csv(
        f"{folder}/{spec.name}.csv"
    )


def test_loads_selected_tables_losslessly_without_rewriting_others(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    load_history(warehouse, make_tables(spark, **SMALL_CHAIN))
    files_before = list_files(warehouse.root)
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"
    codes = ["", None, ' я;"1" ', ' я;"1" ']
    stores = [("S009", ""), ("s009 ", None)]
    traffic = [
        (code, 2**63 - 1, "2021-02-02", "2021-03-14 02:30:00.000001") for code in codes
    ]
    export_csv(spark, tmp_path, TRAFFIC, [*traffic, ("S001", 1, "2021-01-31")])
    make_df(spark, STORES, stores).write.jdbc(url, STORES.name)

    options = {
        "warehouse": warehouse.root,
        "exports": tmp_path,
        "jdbc_url": url,
        "connections": 2,
    }
    run(
        "load",
        **options,
        run_date="2021-02-02",
        from_files="traffic",
        from_database="stores",
    )
    january_traffic = SMALL_CHAIN["traffic"][:2]
    assert_same_table(
        warehouse.traffic, make_df(spark, TRAFFIC, january_traffic + traffic)
    )
    assert_same_table(warehouse.stores, make_df(spark, STORES, stores))
    changed_partitions = {
        file.rpartition("/")[0] for file in list_files(warehouse.root) ^ files_before
    }
    assert changed_partitions == {
        "traffic.parquet/part_month=2021-02-01",
        "stores.parquet/part=all",
    }


def test_load_defaults_to_all_tables_when_none_are_specified(spark, tmp_path):
    for spec in ALL_TABLES:
        export_csv(spark, tmp_path, spec, SMALL_CHAIN[spec.name])
    run(
        "load",
        "--from-files",
        warehouse=tmp_path / "new",
        exports=tmp_path,
        run_date="2021-02-02",
    )
    summary_df = Warehouse(spark, str(tmp_path / "new")).summary()
    assert format_rows(summary_df, "table_name") == sorted(SMALL_CHAIN)


def test_rejects_unknown_table_or_duplicate_keys_before_writing(spark, tmp_path):
    export_csv(spark, tmp_path, TRAFFIC, SMALL_CHAIN["traffic"])
    export_csv(spark, tmp_path, STORES, SMALL_CHAIN["stores"] * 2)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    exports = TableExports(str(tmp_path))
    for name, expected_error in (
        ("shops", "no table shops"),
        ("stores", "repeated keys"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            load_tables(warehouse, {"traffic": exports, name: exports}, "2021-02-02")
    assert not list_files(warehouse.root)


def test_report_prints_all_stores_and_queries_accept_date_filters(
    spark, tmp_path, capsys
):
    mart_rows = [
        (f"2021-02-0{1 + n % 2}", f"S{n}", "", 1, 0, 1, 1, 1, 0) for n in range(300)
    ]
    get_serving_table(spark, str(tmp_path)).replace_all(make_df(spark, MART, mart_rows))
    run("report", serving=tmp_path)
    assert capsys.readouterr().out.replace(" ", "").count("|S") == 300
    run("query", name="report_daily_trend", tables=tmp_path, first="2021-02-02")
    output = capsys.readouterr().out
    assert "2021-02-02" in output and "2021-02-01" not in output
    with pytest.raises(SystemExit, match="takes no --first"):
        run("query", name="basket_pairs", tables=tmp_path, first="2021-02-02")


def test_cleanse_writes_warehouse_that_supports_restatement(spark, tmp_path):
    history_dir = write_folder(tmp_path / "history", SMALL_CHAIN)
    clean_dir = tmp_path / "clean"
    with pytest.raises(SystemExit, match="another folder"):
        run("cleanse", tables=history_dir, clean=f"{history_dir}/")
    run("cleanse", tables=history_dir, clean=clean_dir)
    (dimensions_dir := tmp_path / "dimensions").mkdir()
    (dimensions_dir / "stores.csv").write_text("header\nS001;Renamed\n")
    run("restate", warehouse=clean_dir, dimension_files=dimensions_dir)
    store_names = format_rows(
        Warehouse(spark, str(clean_dir)).mart.read(), "store_name"
    )
    assert store_names == ["None", "None", "Renamed", "Renamed"]
