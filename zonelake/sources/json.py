"""JSON payloads of a map feature service: ``{"features": [{"attributes": {...}, "geometry": {...}}]}``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonelake.schemas import SHOP_FEATURE
from zonelake.sources.csv import file_snapshot_date


def read_features_json(
    spark: SparkSession, path: str, feature_schema: T.StructType = SHOP_FEATURE, field: str = "features",
) -> DataFrame:
    """One row per element of each document's ``features`` array, as ``attributes`` and ``geometry``.

    ``snapshot_date`` comes from the payload's name.

    Each file is one (possibly multi-line) JSON document; a folder of
    payloads is read in parallel, one document per task.  A feature with
    no geometry gives NULL coordinates; an empty array gives no rows.
    """
    doc = T.StructType([T.StructField(field, T.ArrayType(feature_schema))])
    return spark.read.schema(doc).option("multiLine", True).option("recursiveFileLookup", True).json(path).select(
        file_snapshot_date().alias("snapshot_date"), F.inline(field))


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Expand nested structs into ``parent<sep>child`` columns; arrays and maps stay whole."""

    def fields(dtype: T.StructType, prefix: list[str]):
        for f in dtype.fields:
            path = prefix + [f.name]
            if isinstance(f.dataType, T.StructType):
                yield from fields(f.dataType, path)
            else:
                yield path

    columns = []
    for path in fields(df.schema, []):
        col = F.col(f"`{path[0]}`")
        for part in path[1:]:
            col = col.getField(part)
        columns.append(col.alias(sep.join(path)))
    return df.select(*columns)
