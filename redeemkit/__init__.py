"""redeemkit: coupon-redemption analytics on Apache Spark.

The library turns raw in-store and online coupon activity logs into typed
tables, time-based training and scoring sets, behavioural feature matrices,
profiling reports and redemption models.  Every job is a Spark DataFrame
plan: the heavy work is done by Spark's scans, aggregations, joins and
windows, and only small results (model coefficients, metric tables) ever
reach the driver.

Sub-packages
------------
sources    typed readers, validation with quarantine, table and file writers
functions  column expressions: dates, discounts, calendars, ratios, labels
operators  reusable DataFrame operators: grouped statistics, sequence
           features, deduplication, AUC, profiling, sketches
plans      the jobs themselves, one function per report or feature table
ml         model training, scoring, tuning and evaluation with pyspark.ml
streaming  Structured Streaming versions of ingest, counters and scoring
"""

__version__ = "0.1.0"
