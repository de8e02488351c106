"""Exports and wide tables with texts that are hard to write (made up for these tests)."""

from __future__ import annotations

from plantwatch.operators.analysis import hourly_matrix


def test_types_that_differ_in_case_get_columns_of_their_own(spark, tmp_path):
    cells = spark.createDataFrame([(1, "gas", 1.0), (1, "Gas", 2.0), (2, "gas", 3.0), (2, "hour", 4.0)],
                                  "hour int, sensor_type string, mean double")
    hourly_matrix(cells).write.parquet(f"{tmp_path}/wide")
    back = spark.read.parquet(f"{tmp_path}/wide").orderBy("hour")
    assert back.columns == ["hour", "Gas", "gas_2", "hour_2"]
    assert [tuple(r) for r in back.collect()] == [(1, 2.0, 1.0, None), (2, None, 3.0, 4.0)]
