"""Profile source columns to help choose the types, sizes and attributes for a load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from spanhouse.errors import InvalidSpec
from spanhouse.functions.conversion import (
    empty_to_null,
    fraction_digits,
    is_number,
    to_text,
    whole_digits,
)
from spanhouse.functions.literals import struct_array
from spanhouse.layout import (
    column,
    declared_size,
    find_field,
    is_exact_number,
    is_text,
    quoted,
)
from spanhouse.operators.mapping import text_length
from spanhouse.operators.periods import build_valid_time_periods
from spanhouse.sources.catalog import (
    known_column_length,
    infer_text_length,
    type_label,
    type_name,
)
from spanhouse.spec import END, MAX_PRECISION, START, Number, Text


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and required size, in a single scan.

    ``null_rows`` includes empty strings. ``max_bytes`` applies to text and ``whole_digits`` to
    exact numerics; each is null for other types and for columns with no values. ``type_name``,
    ``data_length`` and the label ``type_length`` describe the column as a load form would, using
    the measured length for text with no declared length.
    """
    fields = df.schema.fields
    field_metadata = struct_array(
        map(_describe_field, fields),
        "column_name string, data_type string, declared_size int, type_name string, length int",
    )
    stats_df = df.selectExpr(
        f"array({', '.join(map(_column_stats_sql, fields))}) AS extents"
    )
    exploded_df = stats_df.select(F.posexplode("extents").alias("at", "extent"))
    digit_counts = (
        whole_digits(F.col(f"extent.{bound}")) for bound in ("lowest", "highest")
    )
    inferred_length = infer_text_length(
        F.col("declared.type_name"), F.col("extent.max_bytes")
    )
    profile_df = exploded_df.withColumn("declared", field_metadata[F.col("at")]).select(
        "declared.column_name",
        (F.col("at") + 1).alias("column_no"),
        "declared.data_type",
        "declared.declared_size",
        "extent.null_rows",
        "extent.max_bytes",
        F.greatest(*digit_counts).alias("whole_digits"),
        "declared.type_name",
        F.coalesce("declared.length", inferred_length).alias("data_length"),
    )
    return profile_df.withColumn("type_length", type_label("type_name"))


def suggest_types(df: DataFrame) -> DataFrame:
    """Suggest the narrowest lossless type and size for each text column."""
    col_names = [field.name for field in df.schema if is_text(field.dataType)]
    if not col_names:
        raise InvalidSpec("the table has no text column to suggest a type for")
    text_values = [empty_to_null(column(name)) for name in col_names]
    numeric_values = [
        F.when(is_number(text, exponent=False), text) for text in text_values
    ]
    classified_df = df.select(
        *(text.alias(f"text_{i}") for i, text in enumerate(text_values)),
        *(number.alias(f"number_{i}") for i, number in enumerate(numeric_values)),
    )
    suggestions = [
        _suggest_type(name, F.col(f"text_{i}"), F.col(f"number_{i}"))
        for i, name in enumerate(col_names)
    ]
    return aggregate_to_rows(classified_df, suggestions)


def find_oversized_values(
    df: DataFrame, target_types: Mapping[str, Number | Text], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per value that exceeds its target size, along with ``keep_cols``.

    ``allowed`` and ``needed`` are bytes for text, and digits before the decimal point for numbers.
    """
    requirements = [
        _size_requirement(find_field(df.schema, name), target)
        for name, target in target_types.items()
    ]
    sizes_df = df.select(*keep_cols, F.inline(F.array(*requirements)))
    return sizes_df.filter(F.col("needed") > F.col("allowed"))


def compare_grains(
    df: DataFrame, required: Sequence[str], optional: Mapping[str, str], time_col: str
) -> DataFrame:
    """Compute statistics for the dimension that each subset of optional attributes would produce.

    ``optional`` maps each optional attribute to the flag column indicating whether a subset
    includes it. The source is aggregated once at the finest grain, then rolled up to the others.
    """
    finest_grain_df = build_valid_time_periods(
        df, [*required, *optional], time_col, F.count("*").alias("_rows")
    )
    masks = list(product((True, False), repeat=len(optional)))
    grains = [
        [*required, *(attr for attr, included in zip(optional, mask) if included)]
        for mask in masks
    ]
    periods_df = finest_grain_df.groupingSets(grains, *required, *optional).agg(
        F.grouping_id().alias("_choice"),
        F.min(START).alias(START),
        F.max(END).alias(END),
        F.sum("_rows").alias("_rows"),
    )

    def summarize_grain(grouping_id: int, mask: Sequence[bool]) -> Column:
        in_grain = F.col("_choice") == grouping_id
        return F.struct(
            *(
                F.lit(included).alias(flag)
                for flag, included in zip(optional.values(), mask)
            ),
            F.count_if(in_grain).alias("periods"),
            F.count_if(in_grain & (F.col(START) == F.col(END))).alias(
                "instant_periods"
            ),
            F.count_if(in_grain & F.col(START).isNull()).alias("undated_periods"),
            F.zeroifnull(F.max(F.when(in_grain, F.col("_rows")))).alias(
                "largest_group"
            ),
        )

    # grouping_id numbers the subsets in the same order as itertools.product yields them.
    return aggregate_to_rows(
        periods_df, [summarize_grain(*item) for item in enumerate(masks)]
    )


def aggregate_to_rows(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Compute structs of global aggregates and return one row per struct."""
    return df.agg(F.array(*aggregates).alias("_results")).select(F.inline("_results"))


def _describe_field(field: StructField) -> tuple:
    spark_type = field.dataType.simpleString()
    return (
        field.name,
        spark_type,
        declared_size(field),
        type_name(field),
        known_column_length(field),
    )


def _column_stats_sql(field: StructField) -> str:
    """Build a column's aggregates as SQL, so that even a very wide table is planned in one call."""
    value = quoted(field.name)
    length = "int(NULL)"
    number = "int(NULL)"
    if is_text(field.dataType):
        value = length = f"nullif(octet_length({value}), 0)"
    elif is_exact_number(field.dataType):
        number = value
    return f"""named_struct(
        'null_rows', count(*) - count({value}),
        'max_bytes', max({length}),
        'lowest', try_cast(min({number}) AS STRING),
        'highest', try_cast(max({number}) AS STRING)
    )"""


def _suggest_type(name: str, text: Column, number: Column) -> Column:
    non_null_count = F.count(text)
    numeric_count = F.count(number)
    scale = F.max(fraction_digits(number))
    precision = F.greatest(scale + F.max(whole_digits(number)), F.lit(1))
    fits_number = (
        (non_null_count > 0)
        & (non_null_count == numeric_count)
        & (precision <= MAX_PRECISION)
    )
    text_size = F.greatest(F.max(F.octet_length(text)), F.lit(1)).cast("string")
    size = F.when(fits_number, F.concat_ws(",", precision, scale)).otherwise(text_size)
    return F.struct(
        F.lit(name).alias("column_name"),
        non_null_count.alias("filled_rows"),
        numeric_count.alias("numeric_rows"),
        F.when(fits_number, "NUMBER").otherwise("VARCHAR2").alias("new_type"),
        size.alias("new_size"),
    )


def _size_requirement(field: StructField, target: Number | Text) -> Column:
    value = column(field.name)
    if isinstance(target, Text):
        allowed_size = target.size
        required_size = text_length(to_text(value, field.dataType), target)
    elif is_exact_number(field.dataType):
        allowed_size = target.precision - target.scale
        required_size = whole_digits(F.round(value, target.scale))
    else:
        raise InvalidSpec(
            f"{field.name} is not an exact number, so it has no digits to count"
        )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(allowed_size).alias("allowed"),
        required_size.alias("needed"),
    )
