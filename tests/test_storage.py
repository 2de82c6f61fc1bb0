"""Stored tables leave nothing behind but themselves."""

from concurrent.futures import ThreadPoolExecutor

from redeemkit.sources import storage

OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffles(spark):
    """Numbers of the shuffles whose files Spark still keeps."""
    known = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses()
    return set(map(int, filter(None, known.keys().mkString(",").split(","))))


def test_a_stored_table_leaves_no_shuffle_files(spark, tmp_path):
    before, option = shuffles(spark), spark.conf.get(OPTION)
    counts = spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count()
    path = storage.write_table(counts, str(tmp_path / "counts"))
    assert shuffles(spark) <= before and spark.conf.get(OPTION) == option
    assert storage.read_table(spark, path).count() == 7


def test_tables_stored_at_the_same_time_put_the_option_back(spark, tmp_path):
    option = spark.conf.get(OPTION)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: storage.staged(spark.range(i).groupBy("id").count(), str(tmp_path), str(i)), range(1, 9)))
    assert spark.conf.get(OPTION) == option
