"""Written tables are whole, and later runs go on from them."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F
from agendix.plans import appointments, changes
from agendix.sources.output import write_tables
from agendix.sources.tables import scan_table


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_a_merge_goes_on_from_an_earlier_one(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    whole = rows(changes.merge_product_changes(spark, root))
    names = ["productos", "cambios_productos"]
    feed = scan_table(spark, root, names[1])
    middle = feed.agg(F.median("seq")).first()[0]
    write_tables(spark, str(tmp_path / "first"), {names[0]: scan_table(spark, root, names[0]), names[1]: feed.filter(F.col("seq") < middle)})
    changes.merge_table_changes(spark, str(tmp_path / "first"), "productos", out=str(tmp_path / "merged"))
    for _ in range(2):  # changes applied before are passed over
        assert rows(changes.merge_table_changes(spark, root, "productos", previous=str(tmp_path / "merged"))) == whole


def test_logs_share_a_table_and_never_repeat_a_row(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    prices = rows(changes.price_history(spark, root, out=str(tmp_path / "prices")))
    log = rows(changes.service_change_log(spark, root, out=str(tmp_path / "log"), previous=str(tmp_path / "prices")))
    assert log == rows(changes.service_change_log(spark, root))
    table = spark.read.parquet(str(tmp_path / "log" / "historial_precios_servicios.parquet"))
    assert table.count() == table.select("id").distinct().count() == sum(log.values()) > sum(prices.values())
    assert rows(changes.price_history(spark, root, previous=str(tmp_path / "log"))) == prices


def test_changed_tables_are_whole(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    res = appointments.apply_appointment_transitions(spark, root, out=str(tmp_path / "moves"))
    citas = spark.read.parquet(str(tmp_path / "moves" / "citas.parquet"))
    base = scan_table(spark, root, "citas")
    assert citas.columns == base.columns and citas.count() == base.count() == citas.select("id").distinct().count()
    final = res.filter("aceptada").groupBy("cita_id").agg(F.max_by("estado_resultante", "seq").alias("e"))
    joined = final.join(citas, final.cita_id == citas.id)
    assert joined.filter(F.col("e") != F.col("estado")).count() == 0 and joined.count() == final.count()
    assert rows(citas.join(final, final.cita_id == citas.id, "left_anti")) == rows(base.join(final, final.cita_id == base.id, "left_anti"))
