"""Settings that every job relies on."""

from reviewlake.session import tune


def test_tasks_take_small_parts_of_a_shuffle(spark):
    tune(spark)
    # Texts unpack to many times their size in a shuffle.
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
