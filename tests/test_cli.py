"""The command line runs the jobs on files and leaves the same tables as the functions."""

from __future__ import annotations

from innkeep import queries
from innkeep.__main__ import main


def test_directory_from_the_command_line(spark, sf0001, scratch):
    assert main(["directory", "--messages", f"{sf0001}/hotel_messages.parquet",
                 "--target", f"{scratch}/dir", "--quarantine", f"{scratch}/q"]) == 0
    assert spark.read.parquet(f"{scratch}/dir").count() + spark.read.parquet(f"{scratch}/q").count() == \
        queries.parse_hotels(spark, sf0001).count()
