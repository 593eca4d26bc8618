"""Table store: replace, insert, reload, create and at-most-once batch inserts."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quarry.sources.tables import TableStore
from quarry.sources.workspace import new_workspace


def test_insert_twice_doubles_rows_and_reload_does_not(spark):
    store = TableStore(spark, new_workspace(spark, "t-tables"))
    store.create("t", spark.createDataFrame([], "a bigint, b string").schema)
    rows = spark.createDataFrame([(1, "x"), (2, "y")], "b bigint, a string")
    store.insert("t", rows, by="position")
    store.insert("t", rows, by="position")
    assert store.read("t").count() == 4
    store.reload("t", spark.createDataFrame([("z", 5)], "b string, a bigint"), by="name")
    assert [tuple(r) for r in store.read("t").collect()] == [(5, "z")]
    store.insert("t", spark.createDataFrame([(7,)], "v bigint"), by="columns", columns=["a"])
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(5, "z"), (7, None)]


def test_replace_with_other_schema_and_create_empty(spark):
    store = TableStore(spark, new_workspace(spark, "t-tables"))
    store.replace("t", spark.createDataFrame([(1,)], "a bigint"))
    store.create("t", spark.createDataFrame([], "x string").schema)
    out = store.read("t")
    assert out.columns == ["x"] and out.count() == 0


def test_batch_insert_is_at_most_once(spark):
    store = TableStore(spark, new_workspace(spark, "t-tables"))
    store.ensure_batches("t", spark.createDataFrame([], "a bigint").schema)
    rows = spark.createDataFrame([(1,)], "a bigint")
    assert [r.a for r in store.insert_batch("t", rows, 3).collect()] == [1]
    replayed = store.insert_batch("t", spark.createDataFrame([(2,)], "a bigint"), 3)
    # A replayed batch id writes nothing and hands back what that batch stored.
    assert [r.a for r in replayed.collect()] == [1]
    store.insert_batch("t", rows, 4)
    assert store.read("t").count() == 2


def test_missing_table(spark):
    store = TableStore(spark, new_workspace(spark, "t-tables"))
    with pytest.raises(KeyError):
        store.read("nope")


def test_a_fresh_reader_finds_the_newest_version(spark):
    root = new_workspace(spark, "t-tables")
    writer = TableStore(spark, root)
    for n in range(1, 6):
        writer.replace("t", spark.range(n))
    writer.replace_all({"u": spark.range(7), "t": spark.range(9)})
    reader = TableStore(spark, root)
    assert reader.read("t").count() == 9 and reader.read("u").count() == 7
    assert not reader.exists("v")


def test_a_failed_refresh_keeps_the_rows(spark):
    store = TableStore(spark, new_workspace(spark, "t-tables"))
    before = store.replace("t", spark.range(3))
    with pytest.raises(PySparkException, match="made up"):
        store.replace("t", spark.range(1).select(F.raise_error(F.lit("made up")).cast("bigint").alias("id")))
    store.replace("u", spark.range(1))
    assert store.read("t").count() == 3
    # A table may be replaced from its own rows, and who reads the old ones still can.
    store.replace("t", store.read("t").where("id > 0"))
    assert (before.count(), store.read("t").count()) == (3, 2)
