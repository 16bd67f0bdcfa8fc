"""SQL expressions that assemble feature columns, by name, into fixed-length arrays."""

from collections.abc import Iterable, Mapping
from itertools import groupby

from pyspark.sql.types import ArrayType, StructType

from clicktable.features import (
    DenseFeature,
    EmbeddedFeature,
    Feature,
    ListFeature,
    filter_by_type,
)
from clicktable.functions import sql


def _concat_padded(
    segments: Iterable[tuple[str, int | None]], dtype: str, pad_value: str
) -> str:
    """Concatenate scalars (width None) and arrays, truncating or padding each array to its width."""
    arrays = []
    for is_scalar, group in groupby(segments, key=lambda segment: segment[1] is None):
        if is_scalar:
            arrays.append(
                sql.array(f"{dtype}({scalar_expr})" for scalar_expr, _ in group)
            )
            continue
        for array_expr, width in group:
            non_null_expr = f"coalesce(CAST({array_expr} AS ARRAY<{dtype}>), array())"
            arrays.append(
                f"slice(concat({non_null_expr}, array_repeat({dtype}({pad_value}), {width})), 1, {width})"
            )
    return " || ".join(arrays) or f"CAST(array() AS ARRAY<{dtype}>)"


def numbers(
    schema: StructType, widths: Mapping[str, int], zero_nulls: bool = False
) -> str:
    """Assemble scalar and array columns into an array of doubles, truncating or zero-padding each to its width."""

    def build_segment(column: str, width: int) -> tuple[str, int | None]:
        name = sql.name(column)
        if isinstance(schema[column].dataType, ArrayType):
            return (
                f"transform({name}, value -> coalesce(value, 0))"
                if zero_nulls
                else name
            ), width
        scalar_expr = f"coalesce(DOUBLE({name}), 0)" if zero_nulls else name
        return (scalar_expr, None) if width == 1 else (sql.array([scalar_expr]), width)

    return _concat_padded(
        (build_segment(*entry) for entry in widths.items()), "DOUBLE", "0"
    )


def dense_values(schema: StructType, features: Iterable[Feature]) -> str:
    """The numbers of the dense features, 0 where one is missing."""
    widths = {
        feature.name: feature.width
        for feature in filter_by_type(features, DenseFeature)
    }
    return numbers(schema, widths, zero_nulls=True)


def slot_ids(features: Iterable[Feature]) -> str:
    """Assemble an id array with one slot per sparse feature and list element. Padding slots are null."""

    def build_segment(feature: EmbeddedFeature) -> tuple[str, int | None]:
        name = sql.name(feature.name)
        if not isinstance(feature, ListFeature):
            return name, None
        if feature.length_name is None:
            return f"transform({name}, entry -> nullif(entry, 0))", feature.width
        return (
            f"slice({name}, 1, least(greatest({sql.name(feature.length_name)}, 0), {feature.width}))",
            feature.width,
        )

    return _concat_padded(
        map(build_segment, filter_by_type(features, EmbeddedFeature)), "BIGINT", "NULL"
    )
