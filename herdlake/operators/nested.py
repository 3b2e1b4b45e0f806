"""Choosing fields of nested tables, and writing whole rows as JSON."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "timeZone": "UTC"}


def choose_fields(df: DataFrame, keep: list[str] | None = None, leave_out: tuple[str, ...] = ()) -> DataFrame:
    """The rows with only the fields in ``keep`` (default: all) and without those in ``leave_out``.

    A field is named by its path, such as ``metadata.id``; the path of a field
    in an array of records goes through the array (``events.exitcode``).  NULL
    records stay NULL and arrays keep every element.
    """
    def wanted(path: str) -> bool:
        kept = keep is None or any(path == k or path.startswith(f"{k}.") or k.startswith(f"{path}.") for k in keep)
        return kept and path not in leave_out

    return df.select(*(_chosen(F.col(f"`{f.name}`"), f.dataType, f.name, wanted).alias(f.name) for f in df.schema if wanted(f.name)))


def _chosen(value: Column, kind: T.DataType, path: str, wanted: Callable[[str], bool]) -> Column:
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
        return F.transform(value, lambda element: _chosen(element, kind.elementType, path, wanted))
    if isinstance(kind, T.StructType):
        fields = [f for f in kind if wanted(f"{path}.{f.name}")]
        return F.when(value.isNotNull(), F.struct(*(_chosen(value[f.name], f.dataType, f"{path}.{f.name}", wanted).alias(f.name) for f in fields)))
    return value


def rows_as_json(df: DataFrame) -> Column:
    """Each row as one JSON object with every column; NULL, NaN and infinite values are null, times are UTC."""
    return F.to_json(F.struct(*(_finite(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema)), _JSON_OPTIONS)


def _finite(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda element: _finite(element, kind.elementType))
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*(_finite(value[f.name], f.dataType).alias(f.name) for f in kind)))
    return value
