"""Hand-built edge rows for the cleaning, upsert, sales-load and audit operators.

All names, places, phones and keys below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from nightload.functions.dates import whole_months
from nightload.operators import audit, sales
from nightload.run import DEFAULT_RUN
from nightload.sources.schemas import CUSTOMER_FEED, CUSTOMERS, SALES, SALES_FEED

D = dt.date(2020, 1, 1)


def _aliases(spark):
    return spark.createDataFrame(
        [("Córdoba", "Río Cuarto", 10), ("Chaco", "Sáenz Peña", 20), ("Sin Dato", "Sin Dato", 99)],
        "Provincia_Original string, Localidad_Original string, IdLocalidad int")


def _feed_row(i, prov, loc, edad, x, y, **kw):
    row = dict(ID=i, Provincia=prov, Nombre_y_Apellido=f"Cliente {i}", Domicilio=f"Calle {i}",
               Telefono=f"555-{i}", Edad=edad, Localidad=loc, X=x, Y=y, Fecha_Alta=D,
               Usuario_Alta="etl", Fecha_Ultima_Modificacion=D, Usuario_Ultima_Modificacion="etl",
               Marca_Baja=0, col10="")
    row.update(kw)
    return tuple(row[f.name] for f in CUSTOMER_FEED.fields)


def _master(spark, rows):
    return spark.createDataFrame(rows, CUSTOMERS)


def _mrow(i, name="Ana Paz", phone="555", edad="40", alta=D, marca=0, **kw):
    row = dict(IdCliente=i, Nombre_Y_Apellido=name, Domicilio="Calle", Telefono=phone, Edad=edad,
               Rango_Etario="2_De 31 a 40 años", IdLocalidad=10, Latitud=Decimal("-33.1"),
               Longitud=Decimal("-64.3"), Fecha_Alta=alta, Usuario_Alta="etl",
               Fecha_Ultima_Modificacion=D, Usuario_Ultima_Modificacion="etl", Marca_Baja=marca)
    row.update(kw)
    return tuple(row[f.name] for f in CUSTOMERS.fields)


def _sale(i, product, qty, price="100.000", key=None, branch=1, emp=10, day=dt.date(2021, 1, 2)):
    return (key if key is not None else i, day, day, 1, 5, branch, emp, product, price, qty)


def test_sales_load_edges(spark):
    rows = []
    rows += [_sale(100 + i, 1, "1") for i in range(9)] + [_sale(110, 1, "2"), _sale(111, 1, "7")]
    rows += [_sale(200 + i, 2, "1") for i in range(9)] + [_sale(210, 2, "11")]
    rows += [_sale(300, 3, "-1", "-1")]
    rows += [_sale(400, None, "-1")]
    rows += [_sale(500, 5, "\r"), _sale(501, 6, "3\r", ""), _sale(502, 6, "2", "0"),
             _sale(503, 7, "2", ""), _sale(600, 8, "1", "10", branch=13, emp=1674),
             _sale(700, 9, "1", "999"), _sale(701, 9, "1,5", "1"), _sale(702, 9, "1", "1.234,50")]
    feed = spark.createDataFrame(rows, SALES_FEED)
    loaded = spark.createDataFrame(
        [(700, dt.date(2020, 5, 5), dt.date(2020, 5, 5), 1, 5, 1, 1000010, 9, Decimal("5"), 1, 1),
         (None, dt.date(2020, 5, 5), dt.date(2020, 5, 5), 1, 5, 1, 1000010, 9, Decimal("5"), 1, 1)],
        SALES)
    products = spark.createDataFrame([(6, "p", "t", Decimal("820")), (1, "p", "t", None)],
                                     "IdProducto int, Producto string, Tipo string, Precio decimal(15,3)")
    load = sales.load_new_sales(feed, loaded, products)
    out = {r.IdVenta: r for r in load.loaded.collect()}
    q = sorted((r.IdVenta, r.Motivo, r.Cantidad, r.IdEmpleado) for r in load.quarantine.collect())
    rejected = {r.IdVenta: list(r.failed) for r in load.rejected.collect()}
    assert (111, 2, 7, 10) in q and not any(k in (100, 110) for k, *_ in q)   # population sigma
    assert not any(200 <= k <= 210 for k, *_ in q)                             # bound is exactly 11
    assert (300, 2, -1, 10) in q and (300, 3, -1, 10) in q and out[300].Outlier == 0
    assert 400 not in {k for k, *_ in q} and out[400].Outlier == 1            # null product
    assert (500, 1, 0, 10) in q and out[500].Cantidad == 1 and out[500].Outlier == 1
    assert out[501].Precio == Decimal("820.000") and out[501].Cantidad == 3
    assert out[502].Precio == Decimal("820.000")
    assert out[503].Precio == Decimal("0.000")
    assert out[600].IdEmpleado == 13001674
    assert 700 not in out                                                      # loaded key ignored
    assert rejected == {701: ["qty_unparseable"], 702: ["price_unparseable"]}
    assert out[111].Outlier == 0 and out[110].Outlier == 1


def test_sale_flag_covers_every_row_of_a_key(spark):
    rows = [_sale(100 + i, 1, "1") for i in range(12)] + [_sale(1, 1, "9"), _sale(1, 2, "1")]
    feed = spark.createDataFrame(rows, SALES_FEED)
    empty = spark.createDataFrame([], SALES)
    products = spark.createDataFrame([], "IdProducto int, Producto string, Tipo string, Precio decimal(15,3)")
    out = sales.load_new_sales(feed, empty, products).loaded
    assert {r.Outlier for r in out.where("IdVenta = 1").collect()} == {0}


def test_running_count_and_audits(spark):
    inserted = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    log = audit.running_row_count(5, inserted, DEFAULT_RUN)
    assert sorted((r.id_registro, r.cantidadRegistros) for r in log.collect()) == [(1, 6), (2, 7), (3, 8)]
    facts = spark.createDataFrame([(10, Decimal("100")), (11, Decimal("450")), (12, Decimal("7"))],
                                  "IdVenta int, Precio decimal(15,3)")
    state, changes = audit.update_where(facts, F.col("IdVenta") <= 11, {"Precio": F.lit(450)})
    old = audit.audit_updates(changes, ["IdVenta", "Precio"], DEFAULT_RUN)
    assert sorted((r.IdVenta, r.Precio) for r in old.collect()) == [(10, Decimal("100")), (11, Decimal("450"))]
    assert sorted(r.Precio for r in state.collect()) == [Decimal("7"), Decimal("450"), Decimal("450")]


def test_delete_audit_keeps_null_condition_rows(spark):
    df = spark.createDataFrame([(1, dt.date(2015, 1, 1)), (2, None), (3, dt.date(2020, 1, 1))],
                               "k int, Fecha date")
    remaining, log = audit.audit_deletes(df, F.col("Fecha") < F.lit(dt.date(2016, 1, 1)), DEFAULT_RUN)
    assert sorted(r.k for r in remaining.collect()) == [2, 3]
    assert [r.k for r in log.collect()] == [1]


def test_student_message(spark):
    # Made-up student.
    students = spark.createDataFrame([(7, "Ana", "Paz"), (3, None, " Lu ")], "cedulaIdentidad long, nombre string, apellido string")
    out = audit.audit_messages(students, "Nueva insersión: ", "cedulaIdentidad", ["nombre", "apellido"], DEFAULT_RUN)
    got = sorted((r.idAuditoria, r.descripcion) for r in out.collect())
    assert got == [(1, "Nueva insersión: 3 Lu "), (2, "Nueva insersión: 7AnaPaz")]


@pytest.mark.parametrize("start,end,months", [
    (dt.date(2018, 5, 5), dt.date(2021, 1, 1), 31),
    (dt.date(2021, 1, 31), dt.date(2021, 2, 28), 0),
    (dt.date(2020, 2, 29), dt.date(2021, 2, 28), 11),
    (dt.date(2020, 1, 1), dt.date(2021, 1, 1), 12),
])
def test_whole_months(spark, start, end, months):
    df = spark.createDataFrame([(start, end)], "a date, b date")
    assert df.select(whole_months("a", "b")).first()[0] == months


def test_tenure_months_sql_function(spark):
    from nightload.functions.sql_functions import register_sql_functions
    register_sql_functions(spark)
    got = spark.sql("SELECT tenure_months(DATE'2018-05-05', DATE'2021-01-01') AS a, "
                    "tenure_months(DATE'2021-01-31', DATE'2021-02-28') AS b, "
                    "tenure_months(NULL, DATE'2021-01-01') AS c").first()
    assert (got.a, got.b, got.c) == (31, 0, None)


def test_basic_steps(spark):
    from nightload.operators import basic
    df = spark.createDataFrame([(1, dt.date(2020, 3, 1)), (2, dt.date(2021, 1, 1)), (None, None)],
                               "k int, Fecha date")
    assert [r.k for r in basic.filter_year(df, "Fecha", 2020).collect()] == [1]
    assert [r.k for r in basic.filter_equals(df, "k", 2).collect()] == [2]
    assert basic.row_count(df).first().total == 3
    out = basic.reshape(df, add={"x": F.lit(0)}, drop=["Fecha"], order=["x", "k"])
    assert out.columns == ["x", "k"]


def test_outlying_row_without_a_sale_key_is_quarantined_but_not_flagged(spark):
    from nightload.operators.sales import sale_outlier_flag
    rows = [(None, True, False), (7, True, False), (7, False, False), (8, False, False)]
    flagged = sale_outlier_flag(spark.createDataFrame(rows, "IdVenta long, Cantidad_outlier boolean, Precio_outlier boolean"))
    assert sorted((r.IdVenta or 0, r.Outlier) for r in flagged.collect()) == [(0, 1), (7, 0), (7, 0), (8, 1)]


def test_profile_of_an_empty_table_names_its_columns(spark):
    from nightload.operators.profile import profile_columns
    got = profile_columns(spark.createDataFrame([], "a int, b double"), ["a", "b"]).collect()
    assert sorted((r.column_name, r.rows, r.nulls, r.p50) for r in got) == [("a", 0, 0, None), ("b", 0, 0, None)]
