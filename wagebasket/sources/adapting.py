"""Conform a source to its declared schema when column types, order or name casing differ.

Integers of any width are accepted as codes and years, and dates and timestamps are
interchangeable. Timezone-aware timestamps are converted to UTC, and doubles are read as their
shortest round-trip decimal representation.

Prices and wages are averaged, so they keep full precision: if the source type has more than two
decimal places, they are cast to ``WIDE_DECIMAL_TYPE``. A value that would still lose precision
fails the job. GDP is only compared with other GDP values, so it is rounded to two decimal places.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from wagebasket.functions.arithmetic import shortest_decimal
from wagebasket.functions.text import sql_literal, quoted
from wagebasket.sources.schemas import SOURCE_COLUMNS

WIDE_DECIMAL_TYPE = "decimal(38,20)"


class SchemaError(ValueError):
    """Raised when a required source column is missing or has an incompatible type."""


def find_schema_errors(
    schema: StructType, table: str, columns: Iterable[str]
) -> list[str]:
    """Return an error message for each given column that is missing or has an incompatible type."""
    errors = []
    for column in columns:
        field = _find_field(schema, column)
        target_type = SOURCE_COLUMNS[table][column]
        if field is None or not _is_compatible_type(field.dataType, target_type):
            source_type = field.dataType.simpleString() if field else "missing"
            errors.append(
                f"{table}.{column} should be {target_type} but is {source_type}"
            )
    return errors


def build_cast_expressions(
    schema: StructType, table: str, in_cents: bool = False
) -> list[str]:
    """Build SQL expressions that cast rows with ``schema`` to the table's declared columns.

    A column reported by ``find_schema_errors`` fails only the jobs that read it. Set ``in_cents``
    for target tables that store amounts with two decimal places.
    """

    def build_cast(column: str, target_type: str) -> str:
        if errors := find_schema_errors(schema, table, [column]):
            return f"CAST(raise_error({sql_literal(errors[0])}) AS {target_type})"
        field = _find_field(schema, column)
        expr = quoted(field.name)
        source_type = field.dataType
        if isinstance(source_type, TimestampType):
            expr = f"timestampadd(MICROSECOND, unix_micros({expr}), TIMESTAMP_NTZ '1970-01-01')"
        if source_type.simpleString() == target_type:
            return expr
        if (
            not isinstance(source_type, NumericType)
            or target_type in ("string", "double")
            or column == "gdp"
        ):
            return f"CAST({expr} AS {target_type})"
        if column == "value" and not in_cents and _has_excess_scale(source_type):
            target_type = WIDE_DECIMAL_TYPE
        return _build_lossless_cast(expr, source_type, target_type, f"{table}.{column}")

    return [
        f"{build_cast(*column)} AS {column[0]}"
        for column in SOURCE_COLUMNS[table].items()
    ]


def _find_field(schema: StructType, column: str) -> StructField | None:
    return next((field for field in schema if field.name.lower() == column), None)


def _is_compatible_type(source_type: DataType, target_type: str) -> bool:
    if target_type == "string":
        return isinstance(source_type, NullType | StringType | IntegralType)
    if target_type in ("date", "timestamp_ntz"):
        return isinstance(
            source_type, NullType | DateType | TimestampNTZType | TimestampType
        )
    return isinstance(source_type, NullType | NumericType)


def _has_excess_scale(source_type: NumericType) -> bool:
    return (
        source_type.scale > 2
        if isinstance(source_type, DecimalType)
        else isinstance(source_type, FractionalType)
    )


def _build_lossless_cast(
    expr: str, source_type: NumericType, target_type: str, qualified_name: str
) -> str:
    is_float_to_decimal = isinstance(
        source_type, DoubleType | FloatType
    ) and target_type.startswith("decimal")
    cast_expr = f"try_cast({shortest_decimal(expr) if is_float_to_decimal else expr} AS {target_type})"
    is_lossless = f"try_cast({cast_expr} AS {source_type.simpleString()}) <=> {expr}"
    error_message = f"concat('{qualified_name} holds ', string({expr}), ', which does not fit {target_type}')"
    return f"if({is_lossless}, {cast_expr}, raise_error({error_message}))"
