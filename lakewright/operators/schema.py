"""Schema conformance, type widening and safe casting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from lakewright.functions.parsing import parse_sql
from lakewright.sqltext import as_schema, quote_columns, quote, text_literal

RESCUED_DATA_COLUMN = "rescued_data"

_INTEGRAL_TYPES = [ByteType(), ShortType(), IntegerType(), LongType()]
_NESTED_TYPES = (StructType, ArrayType, MapType)


def widen_type(old: DataType, new: DataType) -> DataType:
    """Return the narrowest common type of ``old`` and ``new``, falling back to string.

    Structs are merged recursively: existing fields keep their order and new fields are appended.
    Field names are matched case-insensitively, as in Spark.
    """
    if old == new:
        return old
    if isinstance(old, StructType) and isinstance(new, StructType):
        fields: dict[str, StructField] = {}
        for field in [*old, *new]:
            existing = fields.get(field.name.lower(), field)
            data_type = widen_type(existing.dataType, field.dataType)
            fields[field.name.lower()] = StructField(existing.name, data_type)
        return StructType(list(fields.values()))
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return ArrayType(widen_type(old.elementType, new.elementType))
    if old in _INTEGRAL_TYPES and new in _INTEGRAL_TYPES:
        return max(old, new, key=_INTEGRAL_TYPES.index)
    if _is_integral(old) and _is_integral(new):
        return DecimalType(38, 0)
    if isinstance(old, NumericType) and isinstance(new, NumericType):
        return DoubleType()
    return StringType()


def _is_integral(data_type: DataType) -> bool:
    return data_type in _INTEGRAL_TYPES or getattr(data_type, "scale", None) == 0


def type_sql(data_type: DataType) -> str:
    """Render a data type as SQL, quoting nested field names and omitting nullability."""
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"{quote(f.name)}: {type_sql(f.dataType)}" for f in data_type
        )
        return f"struct<{fields}>"
    if isinstance(data_type, ArrayType):
        return f"array<{type_sql(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<{type_sql(data_type.keyType)}, {type_sql(data_type.valueType)}>"
    return data_type.simpleString()


def conform_sql(
    source: StructType, target: StructType, exact: bool = False
) -> list[str]:
    """Build the SQL select expressions that convert the ``source`` schema to ``target``."""
    exprs = [
        _convert_sql(quote(f.name), _field_type(source, f.name), f.dataType, exact)
        for f in target
    ]
    return [f"{expr} AS {quote(name)}" for expr, name in zip(exprs, target.names)]


def conform_to_schema(
    df: DataFrame, schema: str | StructType, exact: bool = False
) -> DataFrame:
    """Cast and reorder columns to ``schema``, matching columns and nested fields by name.

    Fields missing from ``df`` are filled with null, and fields not in ``schema`` are dropped. With
    ``exact``, the job fails if a cast would round, truncate or nullify a value.
    """
    return df.selectExpr(*conform_sql(df.schema, as_schema(schema), exact))


def _field_type(struct: StructType, name: str) -> DataType | None:
    return next((f.dataType for f in struct if f.name.lower() == name.lower()), None)


def _convert_sql(
    expr: str, source: DataType | None, target: DataType, exact: bool
) -> str:
    if source is None:
        return f"CAST(NULL AS {type_sql(target)})"
    if type_sql(source) == type_sql(target):
        return expr
    if isinstance(source, StructType) and isinstance(target, StructType):
        fields = ", ".join(
            f"{text_literal(f.name)}, "
            + _convert_sql(
                f"{expr}.{quote(f.name)}",
                _field_type(source, f.name),
                f.dataType,
                exact,
            )
            for f in target
        )
        return f"if({expr} IS NULL, NULL, named_struct({fields}))"
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        element_expr = _convert_sql(
            "item", source.elementType, target.elementType, exact
        )
        return f"transform({expr}, item -> {element_expr})"
    if isinstance(source, _NESTED_TYPES) and isinstance(target, StringType):
        return f"to_json({expr})"
    if isinstance(source, StringType) and isinstance(target, _NESTED_TYPES):
        return f"from_json({expr}, {text_literal(type_sql(target))})"
    if exact and not isinstance(source, (NullType, MapType)) and target != StringType():
        return _lossless_cast_sql(expr, source, target)
    return f"CAST({expr} AS {type_sql(target)})"


def _lossless_cast_sql(expr: str, source: DataType, target: DataType) -> str:
    cast = f"try_cast({expr} AS {type_sql(target)})"
    if not isinstance(source, StringType):
        is_lossless = f"try_cast({cast} AS {type_sql(source)}) = {expr}"
    elif isinstance(target, DecimalType):
        is_lossless = f"double({cast}) = try_cast({expr} AS double)"
    else:
        is_lossless = f"{cast} IS NOT NULL"
    error_message = text_literal(
        f" in {expr} does not fit the stored type {type_sql(target)}"
    )
    error_expr = f"raise_error(string({expr}) || {error_message})"
    return f"if({expr} IS NULL OR {is_lossless}, {cast}, {error_expr})"


def convert_or_null_sql(
    source: StructType, field: StructField, allow_exponents: bool = False
) -> str:
    """Build SQL that casts the matching ``source`` column to the type of ``field``.

    The result is null if the column is missing or the cast fails. Strings are parsed strictly
    (see :mod:`lakewright.functions.parsing`).
    """
    source_type = _field_type(source, field.name)
    if isinstance(source_type, StringType):
        return parse_sql(field.name, field.dataType, allow_exponents)
    expr = "NULL" if source_type is None else quote(field.name)
    return f"try_cast({expr} AS {type_sql(field.dataType)})"


def cast_with_rescued_data(
    df: DataFrame,
    schema: str | StructType,
    carry: Sequence[str] = (),
    allow_exponents: bool = False,
) -> DataFrame:
    """Cast columns to ``schema``, preserving invalid values in ``rescued_data`` instead of failing.

    A value that cannot be cast becomes null. Its original text, and the values of any columns not
    in ``schema``, are stored in ``rescued_data`` as a JSON object sorted by column name. That column
    is null when there is nothing to rescue. The ``carry`` columns pass through unchanged. Supports
    both batch and streaming DataFrames.
    """
    fields_by_alias = {
        f"_typed_{index}": field for index, field in enumerate(as_schema(schema))
    }
    aliases_by_name = {
        field.name.lower(): alias for alias, field in fields_by_alias.items()
    }
    cast_exprs = [
        f"{convert_or_null_sql(df.schema, field, allow_exponents)} AS {alias}"
        for alias, field in fields_by_alias.items()
    ]
    rescue_exprs = {
        name: f"if({aliases_by_name.get(name.lower(), 'NULL')} IS NULL, string({quote(name)}), NULL)"
        for name in sorted(set(df.columns) - set(carry))
    }
    struct_args = ", ".join(
        f"{text_literal(name)}, {expr}" for name, expr in rescue_exprs.items()
    )
    has_rescued_data = (
        f"coalesce({', '.join([*rescue_exprs.values(), 'NULL'])}) IS NOT NULL"
    )
    rescued_json = (
        f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'true'))"
    )
    return df.selectExpr("*", *cast_exprs).selectExpr(
        *[
            f"{alias} AS {quote(field.name)}"
            for alias, field in fields_by_alias.items()
        ],
        f"if({has_rescued_data}, {rescued_json}, NULL) AS {RESCUED_DATA_COLUMN}",
        *quote_columns(carry),
    )
