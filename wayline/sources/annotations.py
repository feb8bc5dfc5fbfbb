"""Keypoint annotation files: one JSON object with the lists ``images`` and ``annotations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

IMAGE = "id bigint, file_name string, height int, width int"
ANNOTATION = ("id bigint, image_id bigint, bbox array<double>, area double, num_keypoints int, iscrowd int, "
              "keypoints array<int>")
DETECTION = "image_id bigint, category_id int, keypoints array<int>, score double"


def read_annotations(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The image table and the annotation table of the files at ``path``, in the files' order.

    ``position`` is an image's or annotation's 0-based place in its list. Annotations also carry
    ``image_position``; those whose image is not listed are left out, after counting. Of images that
    repeat an id, the first counts. Missing values are NULL. A JSON object cannot be split, so each
    file is parsed by one task; its elements are spread over all of them at once.
    """
    lists = f"images array<struct<{fields(IMAGE)}>>, annotations array<struct<{fields(ANNOTATION)}>>"
    files = spark.read.schema(lists).option("multiLine", True).option("mode", "FAILFAST").json(path)

    def elements(name: str) -> DataFrame:
        return files.select(F.posexplode(name).alias("position", "_e")).select("position", "_e.*").repartition("id")

    images = elements("images").withColumnRenamed("id", "image_id").withColumn("position", F.col("position").cast("long"))
    first = images.groupBy("image_id").agg(F.min("position").alias("image_position"))
    annotations = elements("annotations").withColumnRenamed("id", "ann_id").join(first, "image_id")
    return images, annotations.select("ann_id", "image_id", F.col("position").cast("long").alias("position"), "image_position", "bbox",
                                      "area", "num_keypoints", "iscrowd", "keypoints")


def fields(columns: str) -> str:
    """The fields of a struct, from a list of columns."""
    return ", ".join(":".join(column.split(" ", 1)) for column in columns.split(", "))


def read_detections(spark: SparkSession, path: str) -> DataFrame:
    """Detections from JSON files that hold an array of objects; repeated ones stay."""
    return spark.read.schema(DETECTION).option("multiLine", True).option("mode", "FAILFAST").json(path)
