"""Declared schemas of the credit tables and a reader for a folder of them.

Each table is one Parquet file (or folder) named ``<table>.parquet`` inside a
data folder.  Reading binds the declared schema, so a query never depends on
schema inference, and turns floating-point NaN into NULL: the features treat
both as one kind of missing value.  Only the requested columns are selected,
which Catalyst prunes down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.arithmetic import nan_to_null

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Columns of an application row other than the label, in table order.
APPLICATION_FIELDS: list[tuple[str, T.DataType]] = [
    ("SK_ID_CURR", _L),
    ("NAME_CONTRACT_TYPE", _S),
    ("CODE_GENDER", _S),
    ("FLAG_OWN_CAR", _S),
    ("FLAG_OWN_REALTY", _S),
    ("CNT_CHILDREN", _I),
    ("AMT_INCOME_TOTAL", _D),
    ("AMT_CREDIT", _D),
    ("AMT_ANNUITY", _D),
    ("AMT_GOODS_PRICE", _D),
    ("NAME_INCOME_TYPE", _S),
    ("NAME_EDUCATION_TYPE", _S),
    ("NAME_FAMILY_STATUS", _S),
    ("DAYS_BIRTH", _I),
    ("DAYS_EMPLOYED", _I),
    ("DAYS_REGISTRATION", _I),
    ("DAYS_ID_PUBLISH", _I),
    ("OWN_CAR_AGE", _D),
    ("CNT_FAM_MEMBERS", _I),
    ("REGION_RATING_CLIENT", _I),
    ("REG_CITY_NOT_WORK_CITY", _I),
    ("ORGANIZATION_TYPE", _S),
    ("OCCUPATION_TYPE", _S),
    ("EXT_SOURCE_1", _D),
    ("EXT_SOURCE_2", _D),
    ("EXT_SOURCE_3", _D),
    ("DAYS_LAST_PHONE_CHANGE", _I),
    ("AMT_REQ_CREDIT_BUREAU_YEAR", _D),
    ("APARTMENTS_AVG", _D),
    ("BASEMENTAREA_AVG", _D),
    ("YEARS_BUILD_AVG", _D),
    ("ELEVATORS_AVG", _D),
    ("NONLIVINGAREA_AVG", _D),
]

SCHEMAS: dict[str, T.StructType] = {
    "application_train": _schema(APPLICATION_FIELDS[:1] + [("TARGET", _I)] + APPLICATION_FIELDS[1:]),
    "application_test": _schema(APPLICATION_FIELDS),
    "bureau": _schema(
        [
            ("SK_ID_CURR", _L),
            ("SK_ID_BUREAU", _L),
            ("CREDIT_ACTIVE", _S),
            ("CREDIT_CURRENCY", _S),
            ("DAYS_CREDIT", _I),
            ("CREDIT_DAY_OVERDUE", _I),
            ("DAYS_CREDIT_ENDDATE", _I),
            ("AMT_CREDIT_SUM", _D),
            ("AMT_CREDIT_SUM_DEBT", _D),
            ("CREDIT_TYPE", _S),
            ("DAYS_CREDIT_UPDATE", _I),
            ("AMT_ANNUITY", _D),
        ]
    ),
    "bureau_balance": _schema(
        [("SK_ID_BUREAU", _L), ("MONTHS_BALANCE", _I), ("STATUS", _S)]
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def clean_nans(df: DataFrame) -> DataFrame:
    """Replace NaN with NULL in every floating-point column."""
    exprs = [
        nan_to_null(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*exprs)


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    Columns that are not declared are kept, after the others.  Raises
    ``ValueError`` if the files lack a declared column.
    ``columns`` restricts the result; the scan then reads only those columns.
    """
    declared = SCHEMAS[name]
    found = spark.read.parquet(table_path(folder, name)).schema
    missing = [c for c in declared.names if c not in found.names]
    if missing:
        raise ValueError(f"{name} lacks the columns {missing}")
    schema = T.StructType(declared.fields + [f for f in found.fields if f.name not in declared.names])
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    if columns is not None:
        df = df.select(*columns)
    return clean_nans(df)


class CreditTables:
    """The four input tables of one data folder, read lazily on access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.folder, name, columns)

    def application_train(self, columns: list[str] | None = None) -> DataFrame:
        return self.read("application_train", columns)

    def application_test(self, columns: list[str] | None = None) -> DataFrame:
        return self.read("application_test", columns)

    def bureau(self, columns: list[str] | None = None) -> DataFrame:
        return self.read("bureau", columns)

    def bureau_balance(self, columns: list[str] | None = None) -> DataFrame:
        return self.read("bureau_balance", columns)
