from pyspark.sql import types as T

from beatline.functions.joins import broadcast_if_small, estimated_row_bytes


def _hinted(df):
    return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()


def test_broadcast_only_within_rows_and_bytes(spark):
    small = spark.range(10).selectExpr("id", "cast(id as string) AS s")
    assert _hinted(broadcast_if_small(small))
    assert not _hinted(broadcast_if_small(small, max_rows=9))
    assert not _hinted(broadcast_if_small(small, max_bytes=estimated_row_bytes(small.schema) * 9))
    assert _hinted(broadcast_if_small(small, max_bytes=estimated_row_bytes(small.schema) * 10))


def test_row_width_counts_every_field():
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()),
                           T.StructField("c", T.IntegerType())])
    narrow = T.StructType(schema.fields[:1])
    assert estimated_row_bytes(schema) > estimated_row_bytes(narrow) > 0
