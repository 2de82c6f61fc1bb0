"""Which shops have the same customers.

A shop that wants new customers sends coupons to those of similar shops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redeemkit.sources import inputs
from redeemkit.sources.reference_sql import CLEAN_VIEWS_SQL
from redeemkit.sources.storage import new_run_dir, staged

#: Shops of one buyer that are paired with each other at a time.
BLOCK = 64


def shared_buyers(visits: DataFrame, block: int = BLOCK) -> DataFrame:
    """``shop``, ``other`` (``shop < other``) and ``shared``, the buyers they have in common.

    ``visits`` has distinct ``buyer`` and ``shop``.  A buyer's shops are cut
    into blocks, and each pair of blocks is a row with its own join key, so a
    buyer of very many shops is spread over many tasks.  Pairs of shops are
    made inside those tasks and summed there before they are shuffled.
    """
    of_buyer = Window.partitionBy("buyer")
    place = F.row_number().over(of_buyer.orderBy("shop")) - 1
    blocks = (visits.withColumn("block", F.floor(place / block)).groupBy("buyer", "block")
              .agg(F.sort_array(F.collect_list("shop")).alias("shops")))
    meets = blocks.withColumn("last", F.max("block").over(of_buyer)).where("last > 0 or size(shops) > 1")
    firsts = meets.select("buyer", F.col("shops").alias("firsts"), F.explode(F.sequence("block", "last")).alias("block"))
    pairs = (firsts.join(blocks, ["buyer", "block"]).select(F.explode("firsts").alias("shop"), "shops")
             .select("shop", F.explode("shops").alias("other")).where("shop < other"))
    return pairs.groupBy("shop", "other").agg(F.count(F.lit(1)).alias("shared"))


def most_similar(visits: DataFrame, count: int = 10, block: int = BLOCK) -> DataFrame:
    """Per ``shop``, the ``count`` others with the largest share of common buyers among all buyers of both.

    Equal shares go by the smaller id of the other shop.  A shop that has no
    buyer in common with any other is left out.
    """
    buyers = visits.groupBy("shop").agg(F.count(F.lit(1)).alias("buyers"))
    pairs = (shared_buyers(visits, block).join(buyers, "shop")
             .join(buyers.select(F.col("shop").alias("other"), F.col("buyers").alias("other_buyers")), "other"))
    share = F.col("shared") / (F.col("buyers") + F.col("other_buyers") - F.col("shared"))
    both = pairs.select(F.inline(F.array(F.struct("shop", "other"), F.struct(F.col("other").alias("shop"), F.col("shop").alias("other")))),
                        "shared", share.alias("similarity"))
    position = F.row_number().over(Window.partitionBy("shop").orderBy(F.desc("similarity"), "other"))
    return both.withColumn("position", position).where(F.col("position") <= count)


def shops_sharing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every shop, the ten others whose buyers overlap most with its own."""
    log = inputs.coupon_log(spark, data_dir).where(F.col("date_paid").isNotNull())
    visits = log.select(F.col("user_id").alias("buyer"), F.col("merchant_id").alias("shop")).distinct()
    visits = staged(visits, new_run_dir(spark, "shops_sharing_customers"), "visits")
    return most_similar(visits).select(
        F.col("shop").alias("merchant_id"), "position", F.col("other").alias("other_merchant_id"),
        F.col("shared").alias("shared_buyers"), "similarity")


SHOPS_SHARING_CUSTOMERS_SQL = CLEAN_VIEWS_SQL + """
, v AS (SELECT DISTINCT user_id, merchant_id FROM clean_log WHERE date_paid IS NOT NULL),
n AS (SELECT merchant_id, count(*) AS buyers FROM v GROUP BY ALL),
p AS (SELECT a.merchant_id, b.merchant_id AS other_merchant_id, count(*) AS shared_buyers
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.merchant_id <> b.merchant_id GROUP BY ALL),
s AS (SELECT p.*, shared_buyers / (n.buyers + m.buyers - shared_buyers) AS similarity
      FROM p JOIN n USING (merchant_id) JOIN n m ON m.merchant_id = other_merchant_id)
SELECT merchant_id, CAST(row_number() OVER w AS INTEGER) AS position, other_merchant_id, shared_buyers, similarity
FROM s WINDOW w AS (PARTITION BY merchant_id ORDER BY similarity DESC, other_merchant_id) QUALIFY row_number() OVER w <= 10"""
