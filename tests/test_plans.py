"""Test the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.small_chain import SMALL_CHAIN
from tests.support import assert_same_table, get_query_plan, write_folder
from tillhouse.jobs import mart_loads
from tillhouse.jobs.loads import load_history
from tillhouse.jobs.warehouse import Warehouse
from tillhouse.operators.joins import lookup
from tillhouse.plans import queries
from tillhouse.plans.mart import build_mart
from tillhouse.plans.pricing import priced_coupons
from tillhouse.plans.queries import store_report
from tillhouse.products.queries import top_products_per_store
from tillhouse.scratch import create_scratch_folder
from tillhouse.session import changed_settings
from tillhouse.sources.tables import read_folder

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def find_fact_scans(df):
    scans = [
        node for node in get_query_plan(df).split("\n\n") if "PushedFilters" in node
    ]
    return [
        scan for scan in scans if re.search(r"ReadSchema: .*(calday|visit_date)", scan)
    ]


def filtered_by_dashboard_sql(spark, folder, first, last):
    queries.mart_view(spark, folder)
    predicate = f"`дата` >= date('{first}') AND `дата` <= date('{last}')"
    return spark.sql(f"SELECT * FROM {queries.MART_VIEW} WHERE {predicate}")


@pytest.mark.parametrize("bounded", [store_report, filtered_by_dashboard_sql])
def test_report_date_filters_are_pushed_down_to_all_fact_scans(
    spark, sample_folder, bounded
):
    scans = find_fact_scans(bounded(spark, sample_folder, "2021-01-05", "2021-01-06"))
    assert len(scans) == 5
    for scan in scans:
        assert re.search(r"GreaterThanOrEqual\(\w+,2021-01-05\)", scan)
        assert re.search(r"LessThanOrEqual\(\w+,2021-01-06\)", scan)
        assert "sold_at" not in scan


def test_report_has_no_python_udfs_or_cartesian_joins(spark, sample_folder):
    assert not re.search(
        "Python|Cartesian|NestedLoop",
        get_query_plan(store_report(spark, sample_folder)),
    )


def test_fact_partitions_are_pruned_to_requested_months(spark, tmp_path, messy_folder):
    warehouse = Warehouse(spark, str(tmp_path))
    load_history(warehouse, read_folder(spark, messy_folder))
    for source in (warehouse, read_folder(spark, warehouse.root)):
        for tables in (
            source.on_days([date(2021, 2, 9)]),
            source.between("2021-02-09", None),
        ):
            scans = find_fact_scans(build_mart(tables))
            assert len(scans) == 5
            assert all(
                re.search("PartitionFilters: .*2021-02-01", scan) for scan in scans
            )


def test_dashboards_read_only_materialised_mart_when_available(
    spark, tmp_path, messy_folder
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    serving = str(tmp_path / "serving")
    load_history(warehouse, read_folder(spark, messy_folder))
    mart_loads.rebuild_all(warehouse.mart, warehouse)
    mart_loads.publish(warehouse.mart, mart_loads.get_serving_table(spark, serving))
    views = (queries.mart_view, queries.report_view, queries.dashboard_charts)
    for query in (
        *views,
        store_report,
        queries.report_subtotals,
        queries.report_daily_trend,
    ):
        expected = query(spark, messy_folder, "2021-01-05", "2021-02-09").toArrow()
        for folder in (warehouse.root, serving):
            result_df = query(spark, folder, "2021-01-05", "2021-02-09")
            assert all("store_day_mart" in file for file in result_df.inputFiles())
            assert_same_table(result_df, expected)


def test_pricing_uses_at_most_four_shuffles_and_handles_receipt_skew(spark, tmp_path):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id AS coupon_id",
        "if(id % 3 = 0, 0, id) AS bill_id",
        "int(id) AS line_no",
        "1L AS promo_id",
        "10L AS product_id",
        "1L AS qty",
        "DATE '2021-01-31' AS calday",
        "CAST(20 AS DECIMAL(17, 2)) AS amount",
    )
    skewed_df.write.parquet(path := str(tmp_path / "hot"))
    dimensions = read_folder(spark, write_folder(tmp_path, SMALL_CHAIN))
    tables = dimensions.with_facts(
        lambda fact: spark.read.schema(fact.schema).parquet(path)
    )
    broadcast_dimensions_conf = {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    with changed_settings(spark, CLUSTER_LIKE_CONF | broadcast_dimensions_conf):
        priced_df = priced_coupons(tables).select("coupon_id", "discount")
        assert get_query_plan(priced_df).count("hashpartitioning") <= 4
        assert priced_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_query_plan(priced_df)


def test_coupons_and_lines_are_never_shuffled_by_product_alone(spark, sample_folder):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        plan = get_query_plan(priced_coupons(read_folder(spark, sample_folder)))
    shuffles = re.findall("hashpartitioning.*", plan)
    assert shuffles and all("bill_id" in keys for keys in shuffles)


def test_top_products_applies_partial_limit_before_store_shuffle(spark, sample_folder):
    assert "row_number(), 10, Partial" in get_query_plan(
        top_products_per_store(spark, sample_folder)
    )


def test_lookup_against_aggregate_uses_skew_join(spark):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    with changed_settings(spark, CLUSTER_LIKE_CONF):
        joined_df = lookup(df, df.groupBy("key").count(), ["key"])
        aggregated_df = joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
        aggregated_df.collect()
    assert "skew=true" in get_query_plan(aggregated_df)


def test_scratch_folder_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert create_scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "x")
