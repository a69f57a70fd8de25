"""Invoice totals and product stock kept current as invoice lines arrive on a stream.

Each micro-batch appends its product lines and what it adds to each invoice, and reads nothing of earlier ones: totals are sums of these
parts. Whether a sale was possible depends on all lines with a smaller idDetalle, also on late ones, so stock follows from the lines once the
stream has caught up.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendix.operators.shape import conform
from agendix.operators.stock import apply_sales
from agendix.plans.billing import recompute_totals
from agendix.plans.inventory import alerts_after_sales, final_stock
from agendix.schemas import DETALLEFACTURA
from agendix.sources.output import write_tables
from agendix.sources.tables import Tables
from agendix.streaming.common import read_batches, run_available, source, stream_folder, write_batch

TOTALS = "idFact BIGINT, subtotal DECIMAL(10,2), impuesto DECIMAL(10,2), total DECIMAL(10,2)"
PARTS = "idFact BIGINT, precio DECIMAL(30,2)"
SALES = "idDetalle BIGINT, idProducto BIGINT, cant INT"


def stream_invoice_effects(spark: SparkSession, root: str, landing: str, out: str | None = None,
                           max_files_per_trigger: int | None = 1) -> DataFrame:
    """Totals of all invoices once the landing folder is read.

    The stock and the alerts after all lines so far are written to a new folder ``existencias-<time>`` beside the stream's rows.
    """
    folder = stream_folder(spark, root, out, "invoice_effects")
    t = Tables(spark, root)
    lines = source(spark, landing, DETALLEFACTURA, max_files_per_trigger).dropDuplicates(["idDetalle"])

    def each(batch: DataFrame, batch_id: int) -> None:
        parts = batch.groupBy("idFact").agg(F.sum(F.col("cant").cast("decimal(10,0)") * F.col("precio")).alias("precio"))
        write_batch(conform(parts, PARTS), f"{folder}/importes", batch_id)
        write_batch(conform(batch.filter("idProducto is not null"), SALES), f"{folder}/ventas", batch_id)

    run_available(lines.writeStream.foreachBatch(each), f"{folder}/checkpoint")
    sold = read_batches(spark, f"{folder}/ventas", SALES).drop("lote")
    stock = t.productos.select(F.col("id").alias("idProducto"), F.col("cantidad_disponible").cast("long").alias("stock0"))
    after = final_stock(t.productos, apply_sales(sold, stock)).select(*t.productos.columns)
    now = _dt.datetime.now()
    write_tables(spark, f"{folder}/existencias-{now:%Y%m%d%H%M%S%f}", {
        "productos": after, "alertas_inventario": alerts_after_sales(t.alertas_inventario, t.productos, after, now.replace(microsecond=0))})
    parts = read_batches(spark, f"{folder}/importes", PARTS).withColumns({
        "cant": F.lit(1), **{c: F.lit(None).cast("bigint") for c in ("idProducto", "idServicio")}})
    return conform(recompute_totals(t.factura, parts), TOTALS)
