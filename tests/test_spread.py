"""Work on frequent keys is shared between tasks, and jobs on few rows do not move whole tables."""

import re

import pytest
from pyspark.sql import functions as F
from agendix.plans import analytics, invoicing, quality


@pytest.fixture
def shuffled(spark):
    """Joins are made by shuffle, as with tables too large to send to every task."""
    names = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value)


def largest_part(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_appointments_of_one_missing_service_are_shared(shuffled):
    visits = shuffled.range(2000).withColumn("servicio_id", F.when(F.col("id") < 1900, 5).when(F.col("id") < 1950, 1).cast("long"))
    tables = {"citas": visits, "servicios": shuffled.createDataFrame([(1,)], "id long")}
    found = quality.dangling(tables, "citas", "servicio_id", "servicios", "id")
    assert sorted(int(r.clave) for r in found.collect()) == list(range(1900))
    assert largest_part(found) < 1900


def test_items_are_added_without_the_lines_of_other_invoices(spark, data_dir, monkeypatch):
    seen = []
    monkeypatch.setattr(invoicing, "kept", lambda df: seen.append(df) or df)
    asked = {r.idFact for r in invoicing.add_invoice_items(spark, f"{data_dir}/sf0.01").collect()}
    assert len(seen) == 1 and {r.idFact for r in seen[0].select("idFact").distinct().collect()} <= asked


def test_suggestions_are_summed_where_the_visits_of_a_client_lie(shuffled, data_dir):
    plan = analytics.service_suggestions(shuffled, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(usuario_id" in plan
    assert not re.search(r"hashpartitioning\(usuario_id#\d+L?, \w+#\d+L?, \d+\)", plan)
