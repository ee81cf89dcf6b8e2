"""Declared schemas of the delivered tables and typed readers.

Every table is stored as one Parquet dataset ``<base_dir>/<name>.parquet``.
Readers select the declared columns with the declared types, so jobs never
depend on what a file happens to infer, while Catalyst still prunes unused
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_COLLECTION = _struct(
    ("collection_id", T.LongType()),
    ("name", T.StringType()),
    ("created_at", TS),
    ("content_ids", T.ArrayType(T.LongType())),
)
_LIST_ITEM = _struct(("content_id", T.LongType()), ("position", T.IntegerType()))
_LIST = _struct(
    ("list_id", T.LongType()),
    ("name", T.StringType()),
    ("list_type", T.StringType()),
    ("items", T.ArrayType(_LIST_ITEM)),
)

SPECS: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec(
            "staff_members",
            _struct(
                ("staff_id", T.LongType()), ("first_name", T.StringType()),
                ("last_name", T.StringType()), ("email", T.StringType()),
                ("phone", T.StringType()), ("role", T.StringType()),
                ("hourly_rate", MONEY), ("is_active", T.BooleanType()),
                ("created_at", TS), ("updated_at", TS),
            ),
            ("staff_id", "first_name", "last_name", "email", "role", "hourly_rate"),
            ("staff_id",),
        ),
        TableSpec(
            "studio_rooms",
            _struct(
                ("room_id", T.LongType()), ("name", T.StringType()),
                ("capacity", T.IntegerType()), ("base_equipment", T.StringType()),
                ("status", T.StringType()), ("hourly_rate", MONEY),
                ("created_at", TS), ("updated_at", TS),
            ),
            ("room_id", "name", "capacity", "status", "hourly_rate"),
            ("room_id",),
        ),
        TableSpec(
            "tariff_packages",
            _struct(
                ("package_id", T.LongType()), ("name", T.StringType()),
                ("session_type", T.StringType()), ("duration_minutes", T.IntegerType()),
                ("base_price", MONEY), ("included_photos", T.IntegerType()),
                ("included_edits", T.IntegerType()), ("description", T.StringType()),
                ("is_active", T.BooleanType()), ("created_at", TS), ("updated_at", TS),
            ),
            ("package_id", "name", "session_type", "duration_minutes", "base_price"),
            ("package_id",),
        ),
        TableSpec(
            "studio_clients",
            _struct(
                ("client_id", T.LongType()), ("first_name", T.StringType()),
                ("last_name", T.StringType()), ("email", T.StringType()),
                ("phone", T.StringType()), ("is_problem_client", T.BooleanType()),
                ("notes", T.StringType()), ("created_at", TS), ("updated_at", TS),
            ),
            ("client_id", "first_name", "last_name", "email", "phone"),
            ("client_id",),
        ),
        TableSpec(
            "bookings",
            _struct(
                ("booking_id", T.LongType()), ("client_id", T.LongType()),
                ("room_id", T.LongType()), ("photographer_id", T.LongType()),
                ("tariff_package_id", T.LongType()), ("session_date", T.DateType()),
                ("session_start_time", T.IntegerType()), ("session_end_time", T.IntegerType()),
                ("total_price", MONEY), ("status", T.StringType()), ("notes", T.StringType()),
                ("created_at", TS), ("updated_at", TS),
            ),
            ("booking_id", "client_id", "room_id", "photographer_id", "tariff_package_id",
             "session_date", "session_start_time", "session_end_time", "total_price", "status"),
            ("booking_id",),
        ),
        TableSpec(
            "booking_services",
            _struct(
                ("booking_service_id", T.LongType()), ("booking_id", T.LongType()),
                ("service_id", T.LongType()), ("quantity", T.IntegerType()),
                ("service_price", MONEY), ("created_at", TS),
            ),
            ("booking_service_id", "booking_id", "service_id", "quantity", "service_price"),
            ("booking_service_id",),
        ),
        TableSpec(
            "payments",
            _struct(
                ("payment_id", T.LongType()), ("booking_id", T.LongType()),
                ("amount", MONEY), ("payment_method", T.StringType()),
                ("payment_date", TS), ("status", T.StringType()), ("notes", T.StringType()),
                ("created_at", TS), ("updated_at", TS),
            ),
            ("payment_id", "booking_id", "amount", "payment_method", "payment_date", "status"),
            ("payment_id",),
        ),
        TableSpec(
            "csv_uploads",
            _struct(("file_name", T.StringType()), ("line_no", T.IntegerType()),
                    ("line", T.StringType())),
            ("file_name", "line_no", "line"),
            ("file_name", "line_no"),
        ),
        TableSpec(
            "api_requests",
            _struct(
                ("request_id", T.LongType()), ("received_at", TS), ("route", T.StringType()),
                ("target_id", T.LongType()), ("body", T.StringType()),
            ),
            ("request_id", "received_at", "route"),
            ("request_id",),
        ),
        TableSpec(
            "members",
            _struct(
                ("member_id", T.LongType()), ("email", T.StringType()),
                ("password_hash", T.StringType()), ("display_name", T.StringType()),
                ("joined_at", TS), ("collections", T.ArrayType(_COLLECTION)),
                ("lists", T.ArrayType(_LIST)),
            ),
            ("member_id", "email", "password_hash", "display_name", "collections", "lists"),
            ("member_id",),
        ),
        TableSpec(
            "content_items",
            _struct(
                ("content_id", T.LongType()), ("title", T.StringType()),
                ("content_type", T.StringType()), ("release_year", T.ShortType()),
                ("language", T.StringType()), ("description", T.StringType()),
                ("creator", T.StringType()), ("genres", T.ArrayType(T.StringType())),
                ("duration_min", T.IntegerType()), ("pages", T.IntegerType()),
                ("rating_count", T.IntegerType()),
            ),
            ("content_id", "title", "content_type", "rating_count"),
            ("content_id",),
        ),
        TableSpec(
            "ratings",
            _struct(
                ("user_id", T.LongType()), ("content_id", T.LongType()),
                ("score", T.ShortType()), ("review", T.StringType()),
            ),
            ("user_id", "content_id", "score"),
            ("user_id", "content_id"),
        ),
    ]
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table exactly as stored."""
    return spark.read.parquet(table_path(base_dir, name))


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project ``df`` onto the declared columns and types.

    Columns already of the declared type pass through untouched, so the
    projection costs nothing; a declared column that is missing becomes NULL.
    """
    present = dict(df.dtypes)
    cols = []
    for field in spec.schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[field.name].dataType == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a delivered table with its declared schema."""
    return conform(read_raw(spark, base_dir, name), SPECS[name])


class Tables:
    """Lazy accessor: ``Tables(spark, dir).bookings`` reads bookings once."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SPECS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def register_views(self, names: list[str] | None = None) -> None:
        """Register tables as temp views under their own names."""
        for name in names or list(SPECS):
            getattr(self, name).createOrReplaceTempView(name)


def define_table(spark: SparkSession, spec: TableSpec, location: str, replace: bool = False) -> DataFrame:
    """Create the catalog table ``spec.name`` over Parquet at ``location`` if absent.

    With ``replace`` the catalog entry is dropped and created again first;
    the files at ``location`` are left as they are.
    """
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS `{spec.name}`")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{spec.name}` ({cols}) USING parquet LOCATION '{location}'")
    return spark.table(spec.name)


def write_clustered(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                    sort_by: tuple[str, ...] = (), bloom_columns: tuple[str, ...] = ()) -> None:
    """Write ``df`` laid out for key, range and prefix lookups.

    Rows are range-partitioned on ``partition_by`` + ``sort_by`` so each file
    holds a contiguous slice, sorted within it, which makes Parquet min/max
    statistics skip row groups for range and prefix filters; folders by
    ``partition_by`` let readers prune whole partitions.  Columns in
    ``bloom_columns`` get Parquet bloom filters for equality lookups on
    values that min/max cannot rule out (ids, e-mails).
    """
    keys = [*partition_by, *sort_by]
    out = df.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else df
    writer = out.write.mode("overwrite")
    if bloom_columns:
        # Size each filter to the distinct values actually written, not the 1 MB maximum.
        writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
    for c in bloom_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# Steps per column in which rows are ordered along the curve: 2^8 equal parts of the rows.
CURVE_BITS = 8


def write_along_curve(df: DataFrame, path: str, columns: Sequence[str], files: int, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` so that a filter on any one of several number or date columns reads few files.

    A sort serves its first column best and the others hardly.  Here every column is cut into equal
    parts of the rows, and the bits of a row's part numbers, taken in turn, place it on a space-filling
    (Morton) curve: rows near each other on it are near in all columns.  Each file holds a stretch.
    """
    numbers = {c: (F.unix_date(c) if df.schema[c].dataType == T.DateType() else F.col(c)).cast("double") for c in columns}
    cuts = [i / 2**CURVE_BITS for i in range(1, 2**CURVE_BITS)]
    found = df.agg(*[F.percentile_approx(number, cuts).alias(c) for c, number in numbers.items()]).first()
    place = F.lit(0).cast("long")
    for at, (c, number) in enumerate(numbers.items()):
        part = F.size(F.filter(F.array(*map(F.lit, found[c] or [])), lambda cut: cut <= number))
        for bit in range(CURVE_BITS):
            taken = F.shiftright(part, bit).bitwiseAND(F.lit(1)).cast("long")
            place = place.bitwiseOR(F.shiftleft(taken, bit * len(columns) + at))
    placed = df.withColumn("_place", F.coalesce(place, F.lit(0)))
    order = [*partition_by, "_place"]
    writer = placed.repartitionByRange(files, *order).sortWithinPartitions(*order).drop("_place").write
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
