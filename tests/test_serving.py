"""Serving tables: dense ids across appends, constraints, year replacement, reloads."""

from __future__ import annotations

import pytest
from pyspark.sql import Window, functions as F

from ledgerspark.operators import serving
from ledgerspark.operators.ids import with_dense_ids
from ledgerspark.operators.serving import LoadRejected, MissingColumn, ServingStore

LONG = "Ano int, Negocio string, Linea string, MES string, TOTAL_MES double"


def long_rows(spark, year=2020, units=("0001", None, "0002")):
    rows = [(year, u, "001", m, float(i)) for i, u in enumerate(units) for m in ("FEBRERO", "ENERO")]
    return spark.createDataFrame(rows, LONG)


def test_appends_continue_ids(spark):
    store = ServingStore.fresh(spark, "t_serving")
    n1 = store.load_long(long_rows(spark), "c")
    n2 = store.load_long(long_rows(spark), "c")
    t = store.read("c").orderBy("id").collect()
    assert (n1, n2) == (6, 6) and [r.id for r in t] == list(range(1, 13))
    # Month-major, keys ascending with nulls first; missing levels are null.
    assert [(r.mes, r.negocio) for r in t[:6]] == [("ENERO", None), ("ENERO", "0001"), ("ENERO", "0002"),
                                                   ("FEBRERO", None), ("FEBRERO", "0001"), ("FEBRERO", "0002")]
    assert all(r.nivel2 is None and r.nivel9 is None for r in t)
    assert store.load_long(long_rows(spark), "c", mode="overwrite") == 6
    assert [r.id for r in store.read("c").orderBy("id").collect()] == list(range(1, 7))


def test_null_year_rejects_whole_load(spark):
    store = ServingStore.fresh(spark, "t_serving")
    store.load_long(long_rows(spark), "c")
    before = sorted(tuple(r) for r in store.read("c").collect())
    bad = long_rows(spark).unionByName(spark.createDataFrame([(None, "9", "9", "ENERO", 1.0)], LONG))
    with pytest.raises(LoadRejected, match="column ano is null"):
        store.load_long(bad, "c")
    no_year = long_rows(spark).drop("Ano")
    with pytest.raises(LoadRejected, match="ano"):
        store.load_long(no_year, "c")
    assert sorted(tuple(r) for r in store.read("c").collect()) == before


def test_wide_load_needs_every_column(spark):
    store = ServingStore.fresh(spark, "t_serving")
    with pytest.raises(MissingColumn, match="enero"):
        store.load_wide(long_rows(spark), "w")


def test_replace_years(spark):
    store = ServingStore.fresh(spark, "t_serving")
    store.load_long(long_rows(spark, 2019), "c")
    store.load_long(long_rows(spark, 2020), "c")
    kept = sorted(tuple(r) for r in store.read("c").filter("ano = 2019").collect())
    removed, added = store.replace_years(long_rows(spark, 2020, units=("0003",)), "c")
    assert (removed, added) == (6, 2)
    t = store.read("c")
    assert sorted(tuple(r) for r in t.filter("ano = 2019").collect()) == kept
    assert sorted(r.id for r in t.filter("ano = 2020").collect()) == [13, 14]


@pytest.mark.parametrize("change", [lambda s, df: s.load_long(df, "c", mode="overwrite"), lambda s, df: s.replace_years(df, "c")])
def test_a_run_stopped_before_the_switch_leaves_the_old_rows(spark, monkeypatch, change):
    store = ServingStore.fresh(spark, "t_serving")
    store.load_long(long_rows(spark), "c")
    before = sorted(map(tuple, store.read("c").collect()))

    def stop(path):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(serving, "_quoted", stop)
        with pytest.raises(KeyboardInterrupt):
            change(store, long_rows(spark, units=("0009",)))
    assert sorted(map(tuple, store.read("c").collect())) == before
    earlier = store.read("c")
    change(store, long_rows(spark, units=("0009",)))
    assert store.read("c").count() == 2
    assert sorted(map(tuple, earlier.collect())) == before  # a reader that began earlier


def test_reload_summary_and_sql(spark):
    store = ServingStore.fresh(spark, "t_serving")
    store.load_long(long_rows(spark), "c")
    store.load_long(long_rows(spark), "c")
    assert store.reload_long(long_rows(spark), "c") == 6
    assert sorted(r.id for r in store.read("c").collect()) == list(range(1, 7))
    store.load_long(long_rows(spark), "Ventas")
    spark.range(1).createOrReplaceTempView("not_a_store_table")
    assert sorted(tuple(r) for r in store.summary().collect()) == [("c", 6), ("ventas", 6)]
    out = store.sql("SELECT mes, sum(total_mes) AS t FROM c WHERE ano = :y GROUP BY mes", {"y": 2020})
    assert sorted(tuple(r) for r in out.collect()) == [("ENERO", 3.0), ("FEBRERO", 3.0)]
    store.drop("c")
    assert not store.exists("c")


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_dense_ids_match_a_global_row_number(spark, partitions):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("k"), (F.col("id") % 3).alias("g"))
    df = df.repartition(partitions)
    ided = with_dense_ids(df, [F.col("g"), F.col("k")], start=41)
    expected = df.withColumn("id", F.row_number().over(Window.orderBy("g", "k")) + 40)
    assert sorted(tuple(r) for r in ided.collect()) == sorted(tuple(r) for r in expected.collect())
