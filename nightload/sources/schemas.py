"""Declared schemas of the warehouse tables and the two staged feeds.

Feeds keep price, quantity, coordinates and age as text: they are dirty and are
retyped only after cleaning.
"""

from pyspark.sql.types import (
    ByteType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(15, 3)
COORD = DecimalType(13, 10)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SALES_FEED = _schema(
    ("IdVenta", LongType()), ("Fecha", DateType()), ("Fecha_Entrega", DateType()),
    ("IdCanal", IntegerType()), ("IdCliente", LongType()), ("IdSucursal", IntegerType()),
    ("IdEmpleado", IntegerType()), ("IdProducto", IntegerType()),
    ("Precio", StringType()), ("Cantidad", StringType()),
)

SALES = _schema(
    ("IdVenta", LongType()), ("Fecha", DateType()), ("Fecha_Entrega", DateType()),
    ("IdCanal", IntegerType()), ("IdCliente", LongType()), ("IdSucursal", IntegerType()),
    ("IdEmpleado", LongType()), ("IdProducto", IntegerType()),
    ("Precio", MONEY), ("Cantidad", IntegerType()), ("Outlier", ByteType()),
)

CUSTOMER_FEED = _schema(
    ("ID", LongType()), ("Provincia", StringType()), ("Nombre_y_Apellido", StringType()),
    ("Domicilio", StringType()), ("Telefono", StringType()), ("Edad", StringType()),
    ("Localidad", StringType()), ("X", StringType()), ("Y", StringType()),
    ("Fecha_Alta", DateType()), ("Usuario_Alta", StringType()),
    ("Fecha_Ultima_Modificacion", DateType()), ("Usuario_Ultima_Modificacion", StringType()),
    ("Marca_Baja", ByteType()), ("col10", StringType()),
)

CUSTOMERS = _schema(
    ("IdCliente", LongType()), ("Nombre_Y_Apellido", StringType()), ("Domicilio", StringType()),
    ("Telefono", StringType()), ("Edad", StringType()), ("Rango_Etario", StringType()),
    ("IdLocalidad", IntegerType()), ("Latitud", COORD), ("Longitud", COORD),
    ("Fecha_Alta", DateType()), ("Usuario_Alta", StringType()),
    ("Fecha_Ultima_Modificacion", DateType()), ("Usuario_Ultima_Modificacion", StringType()),
    ("Marca_Baja", ByteType()),
)

CUSTOMER_CHANGES = _schema(
    ("seq", LongType()), ("IdCliente", LongType()), ("op", StringType()),
    ("changed_at", TimestampNTZType()), ("Nombre_Y_Apellido", StringType()),
    ("Domicilio", StringType()), ("Telefono", StringType()), ("Edad", StringType()),
    ("IdLocalidad", IntegerType()), ("Marca_Baja", ByteType()), ("usuario", StringType()),
)

DECLARED = {
    "venta_novedades": SALES_FEED,
    "venta": SALES,
    "cliente_novedades": CUSTOMER_FEED,
    "cliente": CUSTOMERS,
    "cliente_cambios": CUSTOMER_CHANGES,
}
