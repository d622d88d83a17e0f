"""Read JSON files with one object per line or one document per file.

Files are read as text and then parsed, because Spark's JSON source ignores anything after the first
value in a line or document, and infers the schema of many small documents in a single task.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    explode_outer,
    expr,
    from_json,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    ltrim,
    regexp_count,
    regexp_replace,
    row_number,
    schema_of_variant_agg,
    some,
    sort_array,
    struct,
    try_parse_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from lakewright import filesystem
from lakewright.operators.lookups import join_dimension
from lakewright.scratch import materialize, step
from lakewright.sources.records import (
    MALFORMED_COLUMN,
    SOURCE_COLUMN,
    source_metadata_column,
)

# By default Spark accepts single quotes and NaN, which are not valid JSON.
_STRICT_JSON_OPTIONS = {"allowsinglequotes": "false", "allownonnumericnumbers": "false"}


class JsonFiles:
    """Reads a set of JSON files, inferring a nested schema across all of them.

    With the ``multiline`` option, each file is one object or one array of objects; otherwise each
    line is one object. Option names must be lowercase.

    Attributes:
        schema: The inferred schema. Fields with conflicting types or only nulls are strings.
        untyped: The names of the fields that are null in every record.
    """

    def __init__(
        self, spark: SparkSession, paths: Sequence[str], options: Mapping[str, str]
    ) -> None:
        is_multiline = options.get("multiline", "false").lower() == "true"
        self._parsing = {
            **_STRICT_JSON_OPTIONS,
            **options,
            "columnnameofcorruptrecord": MALFORMED_COLUMN,
        }
        read_options = {**options, "linesep": "{"} if is_multiline else options
        raw_df = filesystem.load(
            spark, spark.read.format("text").options(**read_options), paths
        )
        if is_multiline:
            with step() as scope:
                self._items = scope.keep(materialize(self._items_of_documents(raw_df)))
        else:
            self._items = _parse_json_lines(raw_df)

        is_object = ltrim("item", lit(" \t")).startswith("{")
        schema_agg = schema_of_variant_agg(when(is_object, try_parse_json("item")))
        inferred_schema = _parse_variant_schema(
            self._items.agg(schema_agg).collect()[0][0]
        )
        self.schema = StructType(
            [StructField(f.name, _to_storage_type(f.dataType)) for f in inferred_schema]
        )
        self.untyped = [
            field.name for field in inferred_schema if field.dataType == NullType()
        ]

    def scan(self) -> DataFrame:
        """Return one row per JSON object. Other input yields malformed rows with only raw text."""
        parse_schema = StructType(
            [*self.schema, StructField(MALFORMED_COLUMN, StringType())]
        )
        record = from_json("item", parse_schema, self._parsing)
        # explode() blocks predicate pushdown, which would otherwise repeat the parse per filter.
        return self._items.withColumn("record", explode(array(record))).select(
            *[col("record")[name].alias(name) for name in self.schema.names],
            coalesce("invalid", col("record")[MALFORMED_COLUMN]).alias(
                MALFORMED_COLUMN
            ),
            col(SOURCE_COLUMN)
            .withField("segment", col("segment"))
            .alias(SOURCE_COLUMN),
        )

    def _items_of_documents(self, chunks_df: DataFrame) -> DataFrame:
        """Return values of valid files as ``item`` and segments of malformed files as ``invalid``.

        Each ``segment`` is completed into a standalone JSON array. A file is valid if all of its
        segments parse.
        """
        text = col("text")
        is_valid = isnull("is_faulty")
        is_first = col("segment") == 0
        is_last = col("is_last")
        prefix = when(~is_first, "[")
        suffix = when(~is_last, "null]")
        json_text = col("closed")
        json_array = when(json_text.rlike(r"\A\s*\["), json_text).otherwise(
            _wrap_in_brackets(json_text)
        )
        items = when(
            _is_single_json_value(json_text),
            from_json(json_array, "array<string>", self._parsing),
        )
        parsed_df = materialize(
            _split_documents(chunks_df)
            .withColumn("closed", concat_ws("", prefix, text, suffix))
            .select(SOURCE_COLUMN, "segment", text, items.alias("items"))
        )
        malformed_files_df = materialize(
            parsed_df.filter("items IS NULL")
            .select(SOURCE_COLUMN, lit(True).alias("is_faulty"))
            .distinct()
        )
        return (
            join_dimension(parsed_df, malformed_files_df, [SOURCE_COLUMN])
            .select(
                explode_outer(when(is_valid, col("items"))).alias("item"),
                when(~is_valid, text).alias("invalid"),
                when(is_valid, 0).otherwise(col("segment")).alias("segment"),
                SOURCE_COLUMN,
            )
            .filter(isnotnull("item") | isnotnull("invalid"))
        )


def _wrap_in_brackets(text: Column) -> Column:
    return concat(lit("["), text, lit("]"))


def _is_single_json_value(text: Column) -> Column:
    return json_array_length(_wrap_in_brackets(text)).eqNullSafe(1)


def _parse_json_lines(lines_df: DataFrame) -> DataFrame:
    """Return each non-blank line as ``item`` if it is a single JSON value, else as ``invalid``."""
    text, is_valid = col("value"), col("is_valid")
    return (
        lines_df.filter(text.rlike(r"\S"))
        .select(
            text,
            _is_single_json_value(text).alias("is_valid"),
            source_metadata_column(),
        )
        .select(
            when(is_valid, text).alias("item"),
            when(~is_valid, text).alias("invalid"),
            SOURCE_COLUMN,
        )
        .withColumn("segment", lit(0).cast("long"))
    )


def _sum_preceding_rows(value: Column | str, window: WindowSpec) -> Column:
    return zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _count_delimiters_per_split(chunks_df: DataFrame) -> DataFrame:
    """Restore each chunk's brace and count its quotes and brackets, with running totals per split.

    Whether a file split starts inside a string literal is not yet known, so the change in nesting
    depth (opening minus closing brackets) is computed for both cases: ``depth_0`` assumes the split
    starts outside a string, and ``depth_1`` assumes it starts inside one.
    """

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def compute_depth_delta(quotes_at_start: int) -> Column:
        in_string = (col("quotes_before") + quotes_at_start) % 2 == 1
        without_strings = regexp_replace(
            concat_ws("", when(in_string, '"'), without_escapes), '"[^"]*"?', ""
        )
        return count_matches(without_strings, r"[\[{]") - count_matches(
            without_strings, r"[\]}]"
        )

    split_window = Window.partitionBy(SOURCE_COLUMN, "split").orderBy("line")
    without_escapes = regexp_replace("value", r"(?s)\\.", "")
    follows_brace = (col("split") > 0) | (row_number().over(split_window) > 1)
    position_exprs = (
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
    )
    return (
        chunks_df.select("value", source_metadata_column(), *map(expr, position_exprs))
        .withColumn("quotes", count_matches(without_escapes, '"'))
        .withColumns(
            {
                "quotes_before": _sum_preceding_rows("quotes", split_window),
                "value": concat_ws("", when(follows_brace, "{"), "value"),
            }
        )
        .withColumns({f"depth_{n}": compute_depth_delta(n) for n in (0, 1)})
        .withColumns(
            {
                f"depth_{n}_before": _sum_preceding_rows(f"depth_{n}", split_window)
                for n in (0, 1)
            }
        )
    )


def _split_documents(chunks_df: DataFrame) -> DataFrame:
    """Split documents before each object in the top-level array, so no row holds the whole array.

    ``chunks_df`` holds the text between opening braces. Running counts of quotes and brackets
    identify the braces that are outside string literals and directly inside the array. The counts
    are computed within each file split, and only one row of totals per split is combined per file.
    """
    split_keys = [SOURCE_COLUMN, "split"]
    file_window = Window.partitionBy(SOURCE_COLUMN)
    ordered_file_window = file_window.orderBy("split")
    split_window = Window.partitionBy(*split_keys).orderBy("line")

    def select_depth_delta(suffix: str = "") -> Column:
        delta_outside, delta_inside = (col(f"depth_{n}{suffix}") for n in (0, 1))
        return when(col("quotes_at_start") % 2 == 0, delta_outside).otherwise(
            delta_inside
        )

    counts_df = materialize(_count_delimiters_per_split(chunks_df))
    totals = [F.sum(name).alias(name) for name in ("quotes", "depth_0", "depth_1")]
    # Only a file's first chunk can match, because all others start with an opening brace.
    starts_with_array = some(col("value").rlike(r"\A\s*\[")).alias("is_array")
    split_offsets_df = (
        counts_df.groupBy(*split_keys)
        .agg(*totals, starts_with_array)
        .withColumn(
            "quotes_at_start", _sum_preceding_rows("quotes", ordered_file_window)
        )
        .select(
            *split_keys,
            "quotes_at_start",
            _sum_preceding_rows(select_depth_delta(), ordered_file_window).alias(
                "depth_at_start"
            ),
            some("is_array").over(file_window).alias("is_array"),
        )
    )
    is_outside_string = (col("quotes_at_start") + col("quotes_before")) % 2 == 0
    is_top_level = col("depth_at_start") + select_depth_delta("_before") == 1
    flagged_df = counts_df.join(split_offsets_df, split_keys).withColumn(
        "opens", col("is_array") & is_top_level & is_outside_string
    )
    segment_offsets_df = (
        flagged_df.groupBy(*split_keys)
        .agg(count_if("opens").alias("opened"))
        .select(
            *split_keys,
            _sum_preceding_rows("opened", ordered_file_window).alias(
                "segment_at_start"
            ),
            F.sum("opened").over(file_window).alias("last_segment"),
        )
    )
    sorted_chunks = sort_array(collect_list(struct("split", "line", "value")))
    return (
        flagged_df.join(segment_offsets_df, split_keys)
        .withColumn(
            "segment", col("segment_at_start") + count_if("opens").over(split_window)
        )
        .groupBy(
            SOURCE_COLUMN,
            "segment",
            (col("segment") == col("last_segment")).alias("is_last"),
        )
        .agg(concat_ws("", sorted_chunks["value"]).alias("text"))
    )


def _parse_variant_schema(variant_schema: str) -> StructType:
    """Parse the output of ``schema_of_variant_agg``, which uses OBJECT where DDL uses STRUCT."""
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    parsed = DataType.fromDDL(ddl)
    return parsed if isinstance(parsed, StructType) else StructType()


def _to_storage_type(data_type: DataType) -> DataType:
    """Convert an inferred type to a table column type, dropping all-null nested fields."""
    if isinstance(data_type, StructType):
        typed_fields = [field for field in data_type if field.dataType != NullType()]
        fields = [
            StructField(field.name, _to_storage_type(field.dataType))
            for field in typed_fields
        ]
        return StructType(fields) if fields else StringType()
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storage_type(data_type.elementType))
    if isinstance(data_type, DecimalType) and (
        data_type.scale or data_type.precision < 19
    ):
        return DoubleType()
    return StringType() if isinstance(data_type, (NullType, VariantType)) else data_type
