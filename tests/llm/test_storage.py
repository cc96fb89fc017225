from orderlens.llm.storage import saved


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {path for path in files.mkString("\n").split("\n") if "/shuffle_" in path}


def test_a_stored_frame_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    counts = spark.range(1000).repartition(5).groupBy("id").count()
    stored = saved(counts)
    assert not _shuffle_files(spark) - before
    assert stored.count() == counts.count() == 1000
