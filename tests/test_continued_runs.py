"""Jobs that run again over grown tables carry on with what they have saved."""

import os

from gridtrail.plans import queries, workspace


def test_a_feed_whose_files_have_changed_starts_again(spark, scratch):
    table = os.path.join(scratch, "pings.parquet")
    place = lambda: workspace.feed_dir(spark, "job", scratch, table)
    spark.range(3).coalesce(1).write.parquet(table)
    first = place()
    spark.range(3).coalesce(1).write.mode("append").parquet(table)
    assert place() == first
    spark.range(4).coalesce(1).write.mode("overwrite").parquet(table)
    assert place() != first and place() == place()
