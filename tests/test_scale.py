"""Scalability tests: skewed groups and joins, predicate pushdown and column pruning."""

import re
from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlebook import Close, CloseOptions, Inputs
from settlebook.analytics.double_loads import duplicate_files
from settlebook.analytics.settlements import reserve_rollforward
from settlebook.analytics.variances import top_customers
from settlebook.jobs import cleaning, insights, learning, matching
from settlebook.operators.keyed import first_per_key, look_up
from settlebook.operators.ordered import (
    LEVEL_BITS,
    with_previous_position,
    with_running_total,
)
from settlebook.operators.skus import attach_product
from settlebook.sources import scratch
from tests.support.golden import GERMANY
from tests.support.tables import assert_same_rows, make_statement_line, values


def physical_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def positions(spark) -> DataFrame:
    rng = Random(1)
    sort_keys = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (5, 20, 43, 63)
        for _ in range(200)
    }
    rows = [(rng.choice("aab"), sort_key, rng.randint(-9, 9)) for sort_key in sort_keys]
    return spark.createDataFrame(rows, "key string, place bigint, value bigint")


@pytest.mark.parametrize("level_bits", [LEVEL_BITS, (2, 2)])
def test_blockwise_prefix_scans_match_window_functions(positions, level_bits):
    window = Window.partitionBy("key").orderBy("place")
    assert_same_rows(
        with_running_total(positions, ["key"], "place", "value", "sum", level_bits),
        positions.withColumn("sum", F.sum("value").over(window)),
    )
    assert_same_rows(
        with_previous_position(positions, ["key"], "place", "previous", level_bits),
        positions.withColumn("previous", F.lag("place").over(window)),
    )


def test_hot_key_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id AS row_seq",
        "if(id % 3 = 0, 'hot', string(id)) AS key",
        "sha1(string(id)) AS text",
    )
    lookup = first_per_key(df, ["key"]).select("key", F.col("text").alias("first"))
    joined = look_up(df, lookup, ["key"]).agg(
        F.count_if(F.col("text") == F.col("first"))
    )
    assert joined.collect()[0][0] == 40_001
    assert "skew=true" in physical_plan(joined, capsys)


@pytest.mark.parametrize("table", ["enriched", "exception_report"])
def test_close_uses_only_equi_joins_and_aggregates(
    spark, golden_dir, configure, capsys, table
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    close = Close(
        Inputs(spark, golden_dir), CloseOptions(clean_skus=table == "enriched")
    )
    plan = physical_plan(getattr(close, table), capsys)
    assert not re.findall("Cartesian|NestedLoop|Python|Window|BroadcastExchange", plan)


def test_customers_and_products_are_not_rejoined_after_enrichment(spark, golden_dir):
    close = Close(Inputs(spark, golden_dir)).keep("enriched")
    for name in ("order_components", "item_fees", "clawbacks", "unmatched_principals"):
        df = getattr(close, name)
        assert sorted(df.inputFiles()) == sorted(close.enriched.inputFiles())
        assert_same_rows(df, getattr(Close(close.inputs), name))


@pytest.mark.parametrize(
    ("stored", "name"),
    [
        ("summed_lines", "fee_summary"),
        ("summed_lines", "item_fees"),
        ("normalized_skus", "sku_map"),
    ],
)
def test_materialized_aggregate_avoids_rescanning_statement(
    spark, awkward_dir, stored, name
):
    inputs = Inputs(spark, awkward_dir)
    df = getattr(Close(inputs).keep(stored), name)
    assert not set(df.inputFiles()) & set(inputs["statement_lines"].inputFiles())
    assert_same_rows(df, getattr(Close(inputs), name))


def test_many_duplicate_files_report_each_pair_once(inputs_of):
    lines = [
        make_statement_line("A", "Principal", a, file_name=f"{n}.txt")
        for n in range(300)
        for a in "112"
    ]
    lines.insert(30, make_statement_line("A", "Principal", "1", file_name="part.txt"))
    pairs = duplicate_files(inputs_of(statement_lines=lines)["statement_lines"])
    counts = pairs.groupBy("shared_lines", "shared_amount", "relation").count()
    assert values(counts) == [
        (1, "1.00", "contained", 300),
        (3, "4.00", "identical", 150 * 299),
    ]
    assert pairs.where("later_file = 'part.txt'").count() == 10


def test_scans_use_predicate_pushdown_and_column_pruning(spark, golden_dir, capsys):
    close = Close(Inputs(spark, golden_dir), CloseOptions(batches=(GERMANY,)))
    plan = physical_plan(close.reconciliation, capsys)
    assert "EqualTo(batch_label,Marketplace 04.2024DE)" in plan
    assert "In(amount_description" in plan and "EqualTo(item,AVATAX)" in plan
    assert not re.findall("posted_date|file_name|sku|booked_date", plan)


def test_skus_and_periods_are_parsed_after_aggregation(spark, golden_dir, capsys):
    close = Close(Inputs(spark, golden_dir))
    for df in (close.sku_map, reserve_rollforward(close.statement)):
        assert not re.findall("Condition : .*regexp_extract", physical_plan(df, capsys))


def test_customer_ranking_applies_partial_limit_before_shuffle(
    spark, golden_dir, capsys
):
    plan = physical_plan(
        top_customers(Close(Inputs(spark, golden_dir)).exceptions), capsys
    )
    assert "row_number(), 20, Partial" in plan


@pytest.fixture
def stored_tables(monkeypatch) -> list[DataFrame]:
    """Capture every intermediate DataFrame materialized during a test, for plan inspection."""
    captured, original_store = [], scratch._stored

    def spy_store(df, folder):
        captured.append(df)
        return original_store(df, folder)

    monkeypatch.setattr(scratch, "_stored", spy_store)
    return captured


@pytest.fixture
def joins_on(spark, golden_dir, stored_tables, capsys):
    """Provide a job's planned join strategies for a key, with inputs Spark estimates as small."""

    def get_join_strategies(join_key: str, job) -> set[str]:
        for df in (job(spark, golden_dir), *stored_tables):
            df.explain()
        return set(re.findall(rf"(\w+Join) \[{join_key}#", capsys.readouterr().out))

    return get_join_strategies


def test_cleaning_does_not_broadcast_sku_substrings(joins_on):
    assert joins_on("code", cleaning.clean_statement_skus) == {"SortMergeJoin"}


def test_refund_prediction_does_not_broadcast_sku_substrings(joins_on):
    assert joins_on("code", learning.predict_order_refunds) == {"SortMergeJoin"}


def test_cleaning_impact_does_not_broadcast_sku_substrings(joins_on):
    assert joins_on("code", insights.sku_cleaning_impact) == {"SortMergeJoin"}


def test_net_proceeds_do_not_broadcast_sku_substrings(joins_on):
    assert joins_on("code", insights.sku_net_proceeds) == {"SortMergeJoin"}


def test_suggestions_do_not_broadcast_sku_deletion_variants(joins_on):
    assert joins_on("form", matching.suggest_catalogue_skus) == {"SortMergeJoin"}


def test_cleaning_impact_does_not_broadcast_catalogue(joins_on):
    assert joins_on("sku", insights.sku_cleaning_impact) == {"SortMergeJoin"}


def test_hot_sku_uses_skew_join_with_catalogue(spark, configure, capsys):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS sku", "sha1(string(id)) AS text"
    )
    products = spark.range(3).selectExpr(
        "id AS row_seq",
        "string(id) AS sku",
        "'b' AS brand",
        "'' AS product",
        "'' AS product_type",
    )
    joined = attach_product(df, products).agg(
        F.count_if(F.col("text") != F.col("brand"))
    )
    assert joined.collect()[0][0] == 20_002
    assert "skew=true" in physical_plan(joined, capsys)


@pytest.fixture
def broadcasts_of(spark, golden_dir, stored_tables, capsys):
    """Provide a job's broadcast joins, whether planned statically or chosen at runtime by AQE."""

    def get_broadcast_joins(job) -> list[str]:
        for df in (job(spark, golden_dir), *stored_tables):
            assert df.collect()
            df.explain()
        return re.findall(r"Broadcast\w+Join.*", capsys.readouterr().out)

    return get_broadcast_joins


def test_refund_prediction_uses_no_broadcast_joins(broadcasts_of):
    assert broadcasts_of(learning.predict_order_refunds) == []


def test_cleaning_impact_uses_no_broadcast_joins(broadcasts_of):
    assert broadcasts_of(insights.sku_cleaning_impact) == []


def test_net_proceeds_use_no_broadcast_joins(broadcasts_of):
    assert broadcasts_of(insights.sku_net_proceeds) == []


def test_aggregated_item_fees_are_unpivoted_into_separate_rows(inputs_of):
    commission = "Commission"
    fulfilment = "FBAPerUnitFulfillmentFee"
    fees = [
        ("A", commission, "-1"),
        ("A", commission, "-2"),
        ("A", fulfilment, "-4"),
        ("B", commission, "unreadable"),
        ("B", fulfilment, "-8"),
        ("B", None, "16"),
        (None, fulfilment, "0"),
    ]
    lines = [
        make_statement_line("O1", description, amount, sku=sku)
        for sku, description, amount in fees
    ]
    sums = Close(inputs_of(statement_lines=lines)).summed_lines
    assert values(sums, "sku", "amount_description", "line_count", "amount") == [
        ("A", commission, 2, "-3.00"),
        ("A", fulfilment, 1, "-4.00"),
        ("B", fulfilment, 1, "-8.00"),
        (None, fulfilment, 1, "0.00"),
        (None, None, 1, "16.00"),
    ]
