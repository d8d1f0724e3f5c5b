"""Strict parsing of JSON string columns.

Spark's parser stops after the first value and ignores the rest, so it accepts lines with trailing
garbage. To detect this, the input is wrapped in the array ``[<text>,null]``: trailing content then
either makes the array malformed or changes its length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    col,
    concat,
    contains,
    element_at,
    forall,
    from_json,
    get,
    inline,
    isnotnull,
    json_array_length,
    lit,
    map_keys,
    map_values,
    regexp_like,
    regexp_replace,
    reverse,
    schema_of_variant,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, VariantType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Sentinel made of Unicode noncharacters, which should not appear in source data.
_NUMBER_MARKER = "\ufdd0\ufdd1\ufdd0"
_BEFORE_FLOAT_PATTERN = r"""(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?\d++(?![.eE])|[^"\d-])*+"""
_FLOAT_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*[,\]}])"


def escape_numbers(json_col: Column) -> Column:
    """Replace non-integer JSON numbers with strings prefixed by a sentinel.

    Spark converts these numbers to doubles when reading them as strings, altering their formatting.
    """
    escaped = regexp_replace(
        json_col,
        rf"\G({_BEFORE_FLOAT_PATTERN})({_FLOAT_PATTERN})",
        f'$1"{_NUMBER_MARKER}$2"',
    )
    return when(json_col.rlike(r"\d[.eE]"), escaped).otherwise(json_col)


def unescape_numbers(value: Column) -> Column:
    """Restore the original number literals in a string field parsed from escaped JSON."""
    unescaped = regexp_replace(
        value, rf'\A{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"', "$1"
    )
    return when(value.contains(_NUMBER_MARKER), unescaped).otherwise(value)


def _closes_wrapper_array(json_col: Column | str) -> Column:
    """Detect input that only looks valid because its own ``,null]`` closes the wrapper array."""
    is_candidate = contains(json_col, lit("]")) & regexp_like(
        json_col, lit(r"null\s*\]")
    )
    padded_length = json_array_length(concat(lit("["), json_col, lit(",null,null]")))
    return is_candidate & (padded_length == 2)


def with_json_value(
    df: DataFrame, json_col: Column | str, schema: DataType, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into ``output_col`` as a single struct, map or array; null if invalid."""
    wrapped = concat(lit("["), json_col, lit(",null]"))
    parsed = col(output_col)
    is_single_value = (array_size(parsed) == 2) & get(parsed, 1).isNull()
    return df.withColumn(
        output_col, from_json(wrapped, ArrayType(schema), _STRICT_JSON_OPTIONS)
    ).withColumn(
        output_col,
        when(is_single_value & ~_closes_wrapper_array(json_col), get(parsed, 0)),
    )


def with_json_records(
    df: DataFrame, json_col: str, record_schema: DataType, output_col: str
) -> DataFrame:
    """Parse a JSON object or array of objects into an array of records in ``output_col``.

    Any other input (null, blank, malformed, a scalar, an array with non-objects) yields null.
    """
    is_object = col(json_col).rlike(r"\A\s*\{")
    as_array = when(is_object, concat(lit("["), json_col, lit("]"))).otherwise(
        col(json_col)
    )
    is_valid = when(is_object, array_size(output_col) == 1).otherwise(
        forall(output_col, isnotnull)
    )
    parsed_df = with_json_value(df, as_array, ArrayType(record_schema), output_col)
    return parsed_df.withColumn(output_col, when(is_valid, col(output_col)))


def explode_json_fields(df: DataFrame, json_col: str, *keep_cols: str) -> DataFrame:
    """Explode JSON objects into one row per top-level field; duplicate keys keep the last value.

    Rows contain ``keep_cols``, all the object's ``names``, ``field_name`` and its variant ``value``.
    """
    parsed_df = with_json_value(
        df, json_col, MapType(StringType(), VariantType()), "fields"
    )
    reversed_df = parsed_df.select(
        *keep_cols,
        reverse(map_keys("fields")).alias("names"),
        reverse(map_values("fields")).alias("values"),
    )

    def get_last_entry(name: Column) -> Column:
        value = element_at("values", array_position("names", name).cast("int"))
        return struct(name.alias("field_name"), value.alias("value"))

    fields = transform(array_distinct("names"), get_last_entry)
    return reversed_df.select(*keep_cols, "names", inline(fields))


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a variant: string, number, boolean, array, object or null."""
    sql_type = schema_of_variant(value)
    return (
        when(sql_type.isNull() | (sql_type == "VOID"), "null")
        .when(sql_type == "STRING", "string")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type.startswith("ARRAY"), "array")
        .when(sql_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def json_number(value: Column) -> Column:
    """Cast a numeric variant to double. Other values, including numeric strings, yield null."""
    return when(json_type(value) == "number", value.cast("double"))
