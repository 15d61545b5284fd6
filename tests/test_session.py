"""What the jobs set in a session."""

from tidemark.plans import common
from tidemark.plans.common import prepare_session

FILES = "spark.sql.files.maxPartitionBytes"


def test_a_task_reads_a_small_part_of_a_large_table(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(0, 1200, 1, 12).write.parquet(path)  # 12 files; opening a file counts as reading 4 MB
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    assert session.read.parquet(path).rdd.getNumPartitions() == 1
    prepare_session(session)
    assert session.read.parquet(path).rdd.getNumPartitions() == 2


def test_a_size_set_by_the_session_stays(spark):
    session = spark.newSession()
    session.conf.set(FILES, "64m")
    prepare_session(session)
    assert session.conf.get(FILES) == "64m"


def test_shuffles_of_larger_tables_have_more_partitions(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.range(0, 20_000, 1, 2).selectExpr("id AS l_orderkey", "id AS l_linenumber").write.parquet(
        str(tmp_path / "lineitem.parquet"))
    rows = session.read.parquet(str(tmp_path / "lineitem.parquet"))
    prepare_session(session, str(tmp_path))
    assert rows.repartition("l_orderkey").rdd.getNumPartitions() == 2
    monkeypatch.setattr(common, "SHUFFLE_SHARE", 10_000)
    prepare_session(session, str(tmp_path))
    assert rows.groupBy("l_orderkey").count().rdd.getNumPartitions() > 8
