"""Validation of JSON records against the studio's create shapes.

A create request carries one JSON object.  :func:`validate_records` checks
a whole column of them at once: required fields, field types, e-mail
syntax, and defaults for optional fields left out.  Every check is a
column expression over the parsed object, so validation runs in the scan
with no Python.

Each row gets ``errors`` (``field:problem`` texts, empty when valid),
``valid``, and ``record``: the typed record with defaults filled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# local@domain.tld with no white space: the approximation of e-mail syntax used here.
EMAIL_PATTERN = r"^[^\s@]+@[^\s@]+\.[^\s@]+$"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?$"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str                 # text, email, int, money, bool, date, time
    required: bool = True
    default: object = None


# Field lists of the create requests: client, booking, staff, room and package.
SHAPES: dict[str, list[Field]] = {
    "client": [
        Field("first_name", "text"), Field("last_name", "text"), Field("email", "email"),
        Field("phone", "text"), Field("is_problem_client", "bool", False, False),
        Field("notes", "text", False),
    ],
    "booking": [
        Field("client_id", "int"), Field("room_id", "int"), Field("photographer_id", "int"),
        Field("tariff_package_id", "int"), Field("session_date", "date"),
        Field("session_start_time", "time"), Field("session_end_time", "time"),
        Field("total_price", "money"), Field("status", "text", False, "new"),
        Field("notes", "text", False),
    ],
    "staff": [
        Field("first_name", "text"), Field("last_name", "text"), Field("email", "email"),
        Field("phone", "text", False), Field("role", "text"), Field("hourly_rate", "money"),
        Field("is_active", "bool", False, True),
    ],
    "room": [
        Field("name", "text"), Field("capacity", "int"), Field("base_equipment", "text", False),
        Field("status", "text", False, "available"), Field("hourly_rate", "money"),
    ],
    "package": [
        Field("name", "text"), Field("session_type", "text"), Field("duration_minutes", "int"),
        Field("base_price", "money"), Field("included_photos", "int", False),
        Field("included_edits", "int", False), Field("description", "text", False),
        Field("is_active", "bool", False, True),
    ],
}


def _typed(kind: str, raw: Column) -> Column:
    """The raw JSON value as the field's type, NULL when it does not convert."""
    if kind in ("text", "email"):
        return raw
    if kind == "int":
        return F.when(raw.rlike(r"^-?[0-9]+(\.0+)?$"), raw.try_cast("decimal(38,10)").try_cast("bigint"))
    if kind == "money":
        return raw.try_cast("decimal(38,10)").try_cast("double")
    if kind == "bool":
        return F.when(F.lower(raw).isin("true", "false"), F.lower(raw) == "true")
    if kind == "date":
        return F.when(raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(raw, "yyyy-MM-dd"))
    if kind == "time":
        parts = F.split(raw, ":")
        secs = (F.get(parts, 0).cast("int") * 3600 + F.get(parts, 1).cast("int") * 60
                + F.coalesce(F.floor(F.get(parts, 2).try_cast("double")).cast("int"), F.lit(0)))
        return F.when(raw.rlike(TIME_PATTERN), secs)
    raise ValueError(kind)


def validate_records(records: DataFrame, text_col: str, shape: str) -> DataFrame:
    """Add ``errors``, ``valid`` and the typed ``record`` for a column of JSON objects."""
    fields = SHAPES[shape]
    values = F.from_json(F.col(text_col), "map<string,string>")
    keys = F.json_object_keys(F.col(text_col))
    problems = [F.when(keys.isNull(), F.lit("record:not_an_object"))]
    typed = []
    for f in fields:
        present = F.coalesce(F.array_contains(keys, F.lit(f.name)), F.lit(False))
        raw = values[f.name]
        value = _typed(f.kind, raw)
        if f.required:
            problems.append(F.when(keys.isNotNull() & raw.isNull(), F.lit(f"{f.name}:missing")))
        problems.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"{f.name}:bad_type")))
        if f.kind == "email":
            problems.append(F.when(raw.isNotNull() & ~raw.rlike(EMAIL_PATTERN), F.lit(f"{f.name}:bad_email")))
        default = F.lit(f.default) if f.default is not None else F.lit(None)
        typed.append(F.when(present, value).otherwise(default.cast(_spark_type(f.kind))).alias(f.name))
    errors = F.filter(F.array(*problems), lambda e: e.isNotNull())
    return records.select("*", errors.alias("errors")).select(
        "*", (F.size("errors") == 0).alias("valid"), F.struct(*typed).alias("record"))


def _spark_type(kind: str) -> str:
    return {"text": "string", "email": "string", "int": "bigint", "money": "double",
            "bool": "boolean", "date": "date", "time": "int"}[kind]
