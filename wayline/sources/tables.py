"""Declared schemas of the behaviour and pose tables and their readers.

Reading with a declared schema (instead of inferring one) keeps types stable across
files and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "user_profiles": _schema(("userid", L), ("gender", S), ("province", S), ("age", S)),
    "user_spine": _schema(("userid", L), ("split", S), ("orderType", I)),
    "app_actions": _schema(("userid", L), ("actionType", I), ("actionTime", L), ("seq", L)),
    "trip_orders": _schema(("userid", L), ("orderid", L), ("orderTime", L), ("orderType", I),
                           ("city", S), ("country", S), ("continent", S)),
    "order_reviews": _schema(("userid", L), ("orderid", L), ("rating", D), ("tags", S),
                             ("commentsKeyWords", S)),
    "pose_images": _schema(("image_id", L), ("file_name", S), ("height", I), ("width", I), ("source", S)),
    "person_annotations": _schema(("ann_id", L), ("image_id", L), ("seq", L), ("bbox", T.ArrayType(D)),
                                  ("area", D), ("num_keypoints", I), ("iscrowd", I),
                                  ("keypoints", T.ArrayType(I))),
    "mask_cells": _schema(("image_id", L), ("position", I), ("iscrowd", I), ("num_keypoints", I),
                          ("y", I), ("x", I)),
    "keypoint_detections": _schema(("image_id", L), ("category_id", I), ("keypoints", T.ArrayType(I)),
                                   ("score", D)),
    "score_maps": _schema(("image_id", L), ("channel", I), ("y", I), ("x", I), ("value", T.FloatType())),
    "scaled_maps": _schema(("image_id", L), ("factor", D), ("channel", I), ("y", I), ("x", I), ("value", T.FloatType())),
    "stored_tensors": _schema(("sample_id", L), ("build", S), ("plane", S), ("channel", I), ("y", I),
                              ("cells", T.ArrayType(T.FloatType()))),
    "predicted_maps": _schema(("sample_id", L), ("stage", I), ("channel", I), ("y", I),
                              ("cells", T.ArrayType(T.FloatType()))),
    "image_pixels": _schema(("image_id", L), ("y", I), ("pixels", T.ArrayType(I))),
    "face_manifest": _schema(("line", S)),
    "face_images": _schema(("path", S), ("height", I), ("width", I), ("pixels", T.ArrayType(I))),
    "embeddings": _schema(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I)),
}

BEHAVIOUR_TABLES = ("user_profiles", "user_spine", "app_actions", "trip_orders", "order_reviews")


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under folder ``base`` (a ``name.parquet`` file or folder)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema.

    ``fmt`` may be ``parquet`` or ``csv`` (headered UTF-8, blanks trimmed before numbers,
    as the raw competition files are delivered).
    """
    schema = SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(base, name))
    if fmt == "csv":
        return (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
                .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
                .csv(os.path.join(base, f"{name}.csv")))
    raise ValueError(f"unknown format {fmt!r}")


def read_tables(spark: SparkSession, base: str, names=BEHAVIOUR_TABLES, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several tables at once, keyed by name."""
    return {n: read_table(spark, base, n, fmt) for n in names}
