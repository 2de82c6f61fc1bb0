"""Shops are similar by the buyers they share, however many shops a buyer visits."""

import random
from collections import defaultdict

import pytest

from redeemkit.plans import shops
from tests.compare import assert_same


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(shops.shops_sharing_customers(spark, folder), folder, shops.SHOPS_SHARING_CUSTOMERS_SQL)


@pytest.mark.parametrize("block", [1, 3, 64])
def test_a_buyer_of_all_shops_counts_for_every_pair(spark, block):
    draw = random.Random(4)
    visits = {(buyer, draw.randrange(30)) for buyer in range(60) for _ in range(2)} | {(99, shop) for shop in range(30)}
    buyers = defaultdict(set)
    for buyer, shop in visits:
        buyers[shop].add(buyer)
    want = {(a, b, len(buyers[a] & buyers[b])) for a in buyers for b in buyers if a < b and buyers[a] & buyers[b]}
    table = spark.createDataFrame(sorted(visits), "buyer long, shop long")
    assert {tuple(r) for r in shops.shared_buyers(table, block).collect()} == want and len(want) == 435
    best = shops.most_similar(table, 4, block).where("shop = 7").orderBy("position").collect()
    share = lambda other: len(buyers[7] & buyers[other]) / len(buyers[7] | buyers[other])
    assert [r["other"] for r in best] == sorted((s for s in buyers if s != 7), key=lambda s: (-share(s), s))[:4]


def test_shops_without_common_buyers_are_absent(spark):
    table = spark.createDataFrame([(1, 1), (2, 2)], "buyer long, shop long")
    assert shops.most_similar(table).count() == 0 and shops.most_similar(table.limit(0)).count() == 0
