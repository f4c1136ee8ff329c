import datetime as dt
from decimal import Decimal

import pytest

from ferry.operators.graph import CycleError, bom_path_edges, explode_bom, nodes_on_cycles, summarize_bom, valid_at
from ferry.plans import bom
from tests.conftest import same_rows

BOM_DDL = ("productassemblyid bigint, componentid bigint, perassemblyqty decimal(8,2), bomlevel smallint, "
           "startdate timestamp_ntz, enddate timestamp_ntz")
PRODUCT_DDL = "productid bigint, name string, standardcost decimal(19,4), listprice decimal(19,4)"
D = dt.datetime


def small_bom(spark, extra=()):
    day = D(2020, 6, 1)
    rows = [
        (1, 2, Decimal("2"), 1, day, None),                 # starts on the check date
        (1, 3, Decimal("3"), 1, D(2019, 1, 1), day),        # ends on the check date
        (2, 4, Decimal("5"), 2, D(2019, 1, 1), None),
        (3, 4, Decimal("7"), 2, D(2019, 1, 1), None),
        (4, 5, Decimal("10"), 3, D(2019, 1, 1), None),
        (1, 6, Decimal("1"), 1, D(2019, 1, 1), D(2020, 5, 31)),  # ended the day before
        (1, 7, Decimal("1"), 1, D(2019, 1, 1), None),       # component 7 is not a product
        (7, 8, Decimal("1"), 2, D(2019, 1, 1), None),
        *extra,
    ]
    products = [(i, f"p{i}", Decimal("1.0050"), Decimal("-1.0050")) for i in (1, 2, 3, 4, 5, 6, 8)]
    return spark.createDataFrame(rows, BOM_DDL), spark.createDataFrame(products, PRODUCT_DDL)


def explode(spark, bom_df, product, start=1):
    starts = spark.createDataFrame([(start,)], "start bigint")
    return explode_bom(bom_df, product, starts, "2020-06-01 00:00:00")


def test_edge_cases_of_the_explosion(spark):
    bom_df, product = small_bom(spark)
    got = {(r.productassemblyid, r.componentid, r.recursionlevel): r
           for r in summarize_bom(explode(spark, bom_df, product), product).collect()}
    assert set(got) == {(1, 2, 0), (1, 3, 0), (2, 4, 1), (3, 4, 1), (4, 5, 2)}
    assert got[(4, 5, 2)].totalquantity == Decimal("20.00")
    assert got[(2, 4, 1)].totalquantity == Decimal("5.00")
    assert got[(1, 2, 0)].standardcost == Decimal("1.01")
    assert got[(1, 2, 0)].listprice == Decimal("-1.01")


def test_paths_repeat_per_path(spark):
    bom_df, product = small_bom(spark)
    paths = bom_path_edges(explode(spark, bom_df, product)).collect()
    assert sum(1 for r in paths if (r.productassemblyid, r.componentid) == (4, 5)) == 2
    assert len(paths) == 6


def test_leaf_and_unknown_start_give_no_rows(spark):
    bom_df, product = small_bom(spark)
    assert summarize_bom(explode(spark, bom_df, product, start=5), product).count() == 0
    assert summarize_bom(explode(spark, bom_df, product, start=999), product).count() == 0


def test_cycle_fails(spark):
    bom_df, product = small_bom(spark, extra=[(5, 1, Decimal("1"), 4, D(2019, 1, 1), None)])
    with pytest.raises(CycleError):
        explode(spark, bom_df, product).count()


def test_valid_at_bounds(spark):
    bom_df, _ = small_bom(spark)
    got = {(r.productassemblyid, r.componentid) for r in valid_at(bom_df, "2020-06-01 00:00:00").collect()}
    assert (1, 2) in got and (1, 3) in got and (1, 6) not in got


def test_nodes_on_cycles_finds_self_loops_and_rings(spark):
    edges = spark.createDataFrame(
        [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 5), (6, 7), (7, 8), (8, 9), (9, 8), (None, 1)],
        "a bigint, b bigint")
    got = {r.node for r in nodes_on_cycles(edges, "a", "b").collect()}
    assert got == {1, 2, 3, 5, 8, 9}


@pytest.mark.parametrize("name,sql", [
    ("bill_of_materials", bom.BILL_OF_MATERIALS_SQL),
    ("bom_paths", bom.BOM_PATHS_SQL),
    ("bom_valid_edges", bom.BOM_VALID_EDGES_SQL),
    ("bom_all_finished_goods", bom.BOM_ALL_FINISHED_GOODS_SQL),
    ("bom_cycles", bom.BOM_CYCLES_SQL),
])
def test_matches_recursive_sql(spark, root, duck, name, sql):
    same_rows(getattr(bom, name)(spark, root), duck, sql)


def test_result_is_sorted(spark, root):
    rows = bom.bill_of_materials(spark, root).collect()
    keys = [(r.bomlevel, r.productassemblyid, r.componentid) for r in rows]
    assert keys == sorted(keys)
