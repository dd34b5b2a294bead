"""Catalog tables: replace, comment and properties, and folders left by an earlier application."""

import os

from h2olake.sources.catalog import remove_replaced_versions, save_table, table_comment, table_property


def test_save_twice_keeps_one_copy(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    full = save_table(df, "twice", "catalog_test", comment="Données test", properties={"quality": "bronze"})
    save_table(df, "twice", "catalog_test", comment="Données test", properties={"quality": "bronze"})
    assert spark.table(full).count() == 2
    assert table_comment(spark, full) == "Données test"
    assert table_property(spark, full, "quality") == "bronze"


def test_folder_left_by_an_earlier_application(spark):
    # Files at the table's default location, as an earlier application with its
    # own catalog would have left them.
    spark.sql("CREATE NAMESPACE IF NOT EXISTS leftover")
    rows = spark.sql("DESCRIBE NAMESPACE leftover").collect()
    location = next(r[1] for r in rows if r[0] == "Location").replace("file:", "")
    stale = os.path.join(location, "report")
    spark.createDataFrame([(9,)], "n int").write.parquet(stale)
    df = spark.createDataFrame([(1,), (2,)], "n int")
    full = save_table(df, "report", "leftover", comment="fresh")
    assert sorted(r[0] for r in spark.table(full).collect()) == [1, 2]
    assert os.path.isdir(stale)
    save_table(df.union(df), "report", "leftover")
    assert spark.table(full).count() == 4


def test_switch_keeps_the_table_and_drops_old_properties(spark, monkeypatch):
    df = spark.createDataFrame([(1, "a")], "n int, s string")
    full = save_table(df, "switched", "catalog_test", properties={"input": "first", "quality": "bronze"})
    statements = []
    run = spark.sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: statements.append(text) or run(text, *a, **k))
    save_table(df.union(df), "switched", "catalog_test", comment="new", properties={"quality": "silver"})
    assert not any(t.startswith("DROP") and t.split()[-1] == full for t in statements)
    monkeypatch.undo()
    assert spark.table(full).count() == 2 and table_comment(spark, full) == "new"
    assert table_property(spark, full, "input") is None and table_property(spark, full, "quality") == "silver"
    save_table(df.select("n"), "switched", "catalog_test")
    assert spark.table(full).columns == ["n"]


def test_replaced_versions_can_be_removed(spark):
    tables = [spark.range(n).coalesce(1) for n in (1, 2, 3)]
    for df in tables:
        full = save_table(df, "versions", "catalog_test")
    (file,) = spark.table(full).inputFiles()
    folder = os.path.dirname(os.path.dirname(file.removeprefix("file://")))
    versions = lambda: [f for f in os.listdir(folder) if f.startswith("versions-")]
    assert len(versions()) == 3
    assert remove_replaced_versions(spark, "versions", "catalog_test") == 2
    assert len(versions()) == 1 and spark.table(full).count() == 3
    assert remove_replaced_versions(spark, "versions", "catalog_test") == 0
