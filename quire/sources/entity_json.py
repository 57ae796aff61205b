"""Entity JSON in the list-of-values payload form, e.g.
``{"nid": [{"value": 1}], "title": [{"value": "A"}]}``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _values(element: T.DataType) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField("value", element)]))


BASE_FIELDS = {"nid": T.LongType(), "title": T.StringType(), "status": T.BooleanType(),
               "langcode": T.StringType(), "uuid": T.StringType()}


def entity_schema(fields: dict[str, T.DataType] | None = None) -> T.StructType:
    fields = fields or BASE_FIELDS
    return T.StructType([T.StructField(name, _values(dtype)) for name, dtype in fields.items()])


def read_entity_json(spark: SparkSession, paths: Sequence[str], fields: dict[str, T.DataType] | None = None,
                     id_field: str = "nid") -> DataFrame:
    """Read JSON lines of entities with a declared schema (no inference),
    take the first value of each base field and skip records without an ID."""
    schema = entity_schema(fields)
    df = spark.read.schema(schema).json(list(paths))
    firsts = [F.try_element_at(F.col(f.name), F.lit(1))["value"].alias(f.name) for f in schema.fields]
    return df.select(*firsts).filter(F.col(id_field).isNotNull())


def entity_payload(df: DataFrame, bundle_col: str = "bundle", base: Sequence[str] = ("title", "status"),
                   list_fields: Sequence[str] = ("field_identifier",)) -> Column:
    """A JSON payload per row: ``type`` as a node-type reference, base fields
    and list fields as lists of ``{"value": v}``; a list field that is NULL
    or empty is omitted."""
    parts = [F.array(F.struct(F.col(bundle_col).alias("target_id"),
                              F.lit("node_type").alias("target_type"))).alias("type")]
    parts += [F.array(F.struct(F.col(c).alias("value"))).alias(c) for c in base]
    for c in list_fields:
        parts.append(F.when(F.size(F.coalesce(F.col(c), F.array())) > 0,
                            F.transform(c, lambda v: F.struct(v.alias("value")))).alias(c))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "true"})


def write_entity_json(df: DataFrame, path: str, id_col: str = "node_id", **kwargs) -> None:
    """Write one payload per line."""
    df.select(entity_payload(df, **kwargs).alias("value")).write.text(path)
