"""File sources and sinks: delimited vectors, CSV, labelled binary files, image folders, caption JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.functions.paths import label_from_path, parent_folder
from lumen.sources.text import read_lines, write_lines

IMAGE_GLOB = "*.{jpg,jpeg,JPG,JPEG}"
# caption files list images with their sentences
CAPTION_SCHEMA = "images array<struct<imgid: long, filename: string, sentences: array<struct<raw: string>>>>"


def parse_vector(text: Column, sep: str = " ") -> Column:
    """Delimited doubles → array<double>; the text is trimmed first, so a trailing separator is fine."""
    fields = F.split(F.trim(text), "\\s+" if sep == " " else sep)
    return F.transform(fields, lambda x: F.trim(x).cast("double"))


def read_vectors(spark: SparkSession, path: str, sep: str = " ") -> DataFrame:
    """One vector per line: ``file, line_no, features array<double>``."""
    return read_lines(spark, path).where(F.trim("text") != "").select("file", "line_no", parse_vector(F.col("text"), sep).alias("features"))


def read_labeled_vectors(spark: SparkSession, path: str, sep: str = " ") -> DataFrame:
    """``label,v1 v2 …`` lines → ``label double, features array<double>``."""
    lines = read_lines(spark, path).where(F.trim("text") != "")
    label = F.substring_index(F.col("text"), ",", 1)
    rest = F.expr("substring(text, length(substring_index(text, ',', 1)) + 2)")
    return lines.select(F.trim(label).cast("double").alias("label"), parse_vector(rest, sep).alias("features"))


def write_vectors(df: DataFrame, path: str, features: str = "features", label: str | None = None, sep: str = " ") -> None:
    """Write vectors as text lines, optionally prefixed by ``label,``."""
    body = F.array_join(F.transform(features, lambda v: v.cast("string")), sep)
    line = F.concat(F.col(label).cast("string"), F.lit(","), body) if label else body
    write_lines(df, path, line)


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A CSV file with a header, keeping the named columns (types inferred from the header row's data)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path).select(*columns)


def read_labeled_files(spark: SparkSession, root: str, glob: str = IMAGE_GLOB, normalize: bool = False) -> DataFrame:
    """Files under ``root/<class>/`` matching ``glob`` with their bytes: ``path, label_name, content``.

    Classes without matching files do not appear.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(root)
    label = label_from_path("path") if normalize else parent_folder("path")
    return files.select("path", label.alias("label_name"), "content")


def read_images(spark: SparkSession, root: str) -> DataFrame:
    """Decoded images of a folder (undecodable files skipped): ``path, label, height, width, channels, pixels``.

    Pixels are row-major interleaved bytes in the reader's channel order (BGR for colour).
    """
    img = spark.read.format("image").option("dropInvalid", True).option("recursiveFileLookup", "true").load(root)
    return img.select(
        F.col("image.origin").alias("path"),
        parent_folder(F.col("image.origin")).alias("label"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("channels"),
        F.col("image.data").alias("pixels"),
    )


def read_frames(spark: SparkSession, root: str) -> DataFrame:
    """Numbered frame images ``<root>/<video>/new<j>.jpg`` → ``video_id, frame_no`` plus image columns."""
    imgs = read_images(spark, root)
    return imgs.select(
        F.col("label").alias("video_id"),
        F.regexp_extract(F.col("path"), r"(\d+)\.[^./]+$", 1).cast("long").alias("frame_no"),
        "height", "width", "channels", "pixels", "path",
    )


def read_captions(spark: SparkSession, path: str) -> DataFrame:
    """Caption JSON (``images[].sentences[].raw``, may start with a byte-order mark) →
    one row per image and caption: ``image_id, filename, caption_no, raw``."""
    text = spark.read.text(path, wholetext=True).select(F.regexp_replace("value", "^\ufeff", "").alias("value"))
    doc = text.select(F.from_json("value", CAPTION_SCHEMA).alias("d"))
    images = doc.select(F.posexplode("d.images").alias("image_no", "img"))
    return images.select(
        F.col("img.imgid").alias("image_id"), F.col("img.filename").alias("filename"),
        F.posexplode("img.sentences").alias("caption_no", "s"),
    ).select("image_id", "filename", "caption_no", F.col("s.raw").alias("raw"))
