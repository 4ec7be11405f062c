"""Photo operators: inventory and quarantine, class audit, hash split, pixel features, copies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from lumen.functions import images as im
from lumen.functions.partitions import row_udf, spread
from lumen.functions.paths import MAX_FILES_PER_CLASS, file_ext, hash_key, hash_split, label_from_path, sha1_mod_2_27

IMAGE_TYPES = ("jpg", "jpeg", "png")
MIN_PER_CLASS = 20


def declared_size() -> Column:
    return F.col("width").cast("long") * F.col("height").cast("long") * F.col("channels").cast("long")


def decodable() -> Column:
    """Pixels present and exactly width × height × channels bytes long."""
    return F.col("pixels").isNotNull() & (F.octet_length("pixels").cast("long") == declared_size())


def photo_inventory(photos: DataFrame) -> DataFrame:
    """``photo_id, path, label, ext, status`` with status no_pixels, truncated, bad_type, repeat or ok.

    'repeat' marks a row whose path an earlier (lower) photo_id already lists.
    """
    base = photos.select(
        "photo_id",
        "path",
        label_from_path("path").alias("label"),
        file_ext("path").alias("ext"),
        F.col("pixels").isNull().alias("_null"),
        (F.octet_length("pixels").cast("long") != declared_size()).alias("_short"),
    )
    first = photos.groupBy("path").agg(F.min("photo_id").alias("_first"))
    status = (
        F.when(F.col("_null"), F.lit("no_pixels"))
        .when(F.coalesce(F.col("_short"), F.lit(True)), F.lit("truncated"))
        .when(~F.coalesce(F.col("ext").isin(*IMAGE_TYPES), F.lit(False)), F.lit("bad_type"))
        .when(F.col("photo_id") > F.col("_first"), F.lit("repeat"))
        .otherwise(F.lit("ok"))
    )
    return base.join(first, "path", "left").select("photo_id", "path", "label", "ext", status.alias("status"))


def split_inventory(photos: DataFrame, inventory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable photos with their label, quarantined rows with status) from an inventory."""
    joined = photos.join(inventory.select("photo_id", "label", "status"), "photo_id")
    return joined.where(F.col("status") == "ok").drop("status"), inventory.where(F.col("status") != "ok")


def class_audit(inventory: DataFrame) -> DataFrame:
    """Usable photos per label with a flag for classes too small or too large to train on.

    Raises ValueError when fewer than two labels remain.
    """
    counts = inventory.where(F.col("status") == "ok").groupBy("label").agg(F.count("*").alias("n"))
    flag = (
        F.when(F.col("n") < MIN_PER_CLASS, F.lit("too_few"))
        .when(F.col("n") > MAX_FILES_PER_CLASS, F.lit("too_many"))
        .otherwise(F.lit(None).cast("string"))
    )
    audited = counts.withColumn("flag", flag)
    labels = audited.count()
    if labels < 2:
        raise ValueError(f"need at least two classes with usable photos, found {labels}")
    return audited


def photo_hash_split(photos: DataFrame) -> DataFrame:
    """``photo_id, path, label, hash_mod, split`` from a SHA-1 of the path without its _nohash_ suffix."""
    key = hash_key("path")
    return photos.select(
        "photo_id",
        "path",
        label_from_path("path").alias("label"),
        sha1_mod_2_27(key).alias("hash_mod"),
        hash_split(key).alias("split"),
    )


# ---------------------------------------------------------------- pixel features


@row_udf(ArrayType(DoubleType()))
def grey_values(pixels, width, height, channels) -> np.ndarray | None:
    """Grey values / 255, row-major; NULL when the bytes do not fit the size."""
    img = im.as_array(pixels, width, height, channels)
    return None if img is None else (im.grey(img) / 255.0).ravel()


def grey_resized(size: int):
    """A pandas UDF: grey values / 255 bilinearly resized to size × size."""

    @row_udf(ArrayType(DoubleType()))
    def resized(pixels, width, height, channels) -> np.ndarray | None:
        img = im.as_array(pixels, width, height, channels)
        return None if img is None else np.clip(im.resize_bilinear(im.grey(img) / 255.0, size, size), 0.0, 1.0).ravel()

    return resized


def grey_pixel_vectors(photos: DataFrame) -> DataFrame:
    """``photo_id, label, width, height, features`` for every decodable photo."""
    return spread(photos.where(decodable())).select(
        "photo_id",
        label_from_path("path").alias("label"),
        "width",
        "height",
        grey_values("pixels", "width", "height", "channels").alias("features"),
    )


def prepare_images(photos: DataFrame, resize: int = 346, crop: int = 299) -> DataFrame:
    """Scale to [0, 1], bilinear-resize to resize × resize, centre-crop crop × crop, rescale to [−1, 1].

    Returns ``photo_id, label, height, width, channels (3), tensor binary``: the prepared
    image as little-endian float32 values, row-major RGB, ready to feed a network. Only
    the cropped window of the resized image is computed.
    """

    top = (resize - crop) // 2

    def prepare(pixels, width, height, channels) -> bytes | None:
        img = im.as_array(pixels, width, height, channels)
        if img is None:
            return None
        x = im.resize_bilinear_window(im.rgb(img) / 255.0, resize, resize, top, top, crop, crop)
        return ((x - 0.5) * 2.0).astype("<f4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:  # a tensor takes about a megabyte, so a few rows make a batch of output
            for start in range(0, len(batch), 32):
                part = batch.iloc[start : start + 32]
                tensors = [prepare(*row) for row in zip(part.pixels, part.width, part.height, part.channels)]
                yield pd.DataFrame({"photo_id": part.photo_id, "label": part.label, "height": crop, "width": crop, "channels": 3, "tensor": tensors})

    rows = spread(photos.where(decodable())).select("photo_id", label_from_path("path").alias("label"), "pixels", "width", "height", "channels")
    return rows.mapInPandas(run, "photo_id long, label string, height int, width int, channels int, tensor binary")


def _seeded(seed: int, photo_id: int, copy: int) -> np.random.Generator:
    return np.random.default_rng([int(seed) & 0xFFFFFFFF, int(photo_id) & 0xFFFFFFFFFFFF, int(copy)])


def augment_geometry(
    photos: DataFrame,
    copies: int = 1,
    crop_pct: float = 10.0,
    scale_pct: float = 10.0,
    flip: bool = True,
    brightness_pct: float = 10.0,
    seed: int = 0,
) -> DataFrame:
    """Randomly distorted training copies: enlarge by (1 + crop%)·U(1, 1 + scale%), random crop
    back to the original size, optional mirror, multiply by U(1 ± brightness%).

    Draws come from (seed, photo_id, copy), so reruns give the same copies.
    Returns ``photo_id, copy, label, height, width, channels (3), pixels array<float>`` in [0, 1].
    """

    @row_udf(ArrayType(ArrayType(FloatType())))
    def distort(photo_id, pixels, width, height, channels) -> list[np.ndarray] | None:
        img = im.as_array(pixels, width, height, channels)
        if img is None:
            return None
        x, h, w = im.rgb(img) / 255.0, int(height), int(width)
        out = []
        for k in range(copies):
            rng = _seeded(seed, photo_id, k)
            factor = (1.0 + crop_pct / 100.0) * rng.uniform(1.0, 1.0 + scale_pct / 100.0)
            bh, bw = max(int(round(h * factor)), h), max(int(round(w * factor)), w)
            big = im.resize_bilinear(x, bh, bw)
            top = int(rng.integers(0, bh - h + 1))
            left = int(rng.integers(0, bw - w + 1))
            y = im.crop_or_pad(big, h, w, top, left)
            if flip and rng.uniform() < 0.5:
                y = y[:, ::-1]
            y = y * rng.uniform(1.0 - brightness_pct / 100.0, 1.0 + brightness_pct / 100.0)
            out.append(np.clip(y, 0.0, 1.0).astype(np.float32).ravel())
        return out

    made = spread(photos.where(decodable())).select(
        "photo_id", label_from_path("path").alias("label"), "height", "width",
        distort("photo_id", "pixels", "width", "height", "channels").alias("_copies"),
    )
    return made.select(
        "photo_id", F.posexplode("_copies").alias("copy", "pixels"), "label", "height", "width"
    ).select("photo_id", "copy", "label", "height", "width", F.lit(3).alias("channels"), "pixels")


def augment_color(photos: DataFrame, seed: int = 0) -> DataFrame:
    """Colour-jittered copies: random mirror, then brightness ±32/255, saturation 0.5–1.5,
    hue ±0.032 and contrast 0.5–1.5 in one of two orders (chosen by photo_id parity),
    clipped to [0, 1]. Returns ``photo_id, label, order, height, width, channels, pixels``.
    """

    @row_udf(ArrayType(FloatType()))
    def jitter(photo_id, pixels, width, height, channels) -> np.ndarray | None:
        img = im.as_array(pixels, width, height, channels)
        if img is None:
            return None
        rng = _seeded(seed, photo_id, 0)
        x = im.rgb(img) / 255.0
        if rng.uniform() < 0.5:
            x = x[:, ::-1]
        bright = rng.uniform(-32.0 / 255.0, 32.0 / 255.0)
        sat = rng.uniform(0.5, 1.5)
        hue = rng.uniform(-0.032, 0.032)
        con = rng.uniform(0.5, 1.5)
        x = np.clip(x + bright, 0, 1)
        if int(photo_id) % 2 == 0:
            x = np.clip(im.adjust_saturation(x, sat), 0, 1)
            x = np.clip(im.adjust_hue(x, hue), 0, 1)
            x = im.adjust_contrast(x, con)
        else:
            x = np.clip(im.adjust_contrast(x, con), 0, 1)
            x = np.clip(im.adjust_saturation(x, sat), 0, 1)
            x = im.adjust_hue(x, hue)
        return np.clip(x, 0.0, 1.0).astype(np.float32).ravel()

    return spread(photos.where(decodable())).select(
        "photo_id",
        label_from_path("path").alias("label"),
        F.when(F.pmod(F.col("photo_id"), F.lit(2)) == 0, F.lit("brightness,saturation,hue,contrast"))
        .otherwise(F.lit("brightness,contrast,saturation,hue"))
        .alias("order"),
        "height",
        "width",
        F.lit(3).alias("channels"),
        jitter("photo_id", "pixels", "width", "height", "channels").alias("pixels"),
    )


# ---------------------------------------------------------------- descriptors and embeddings

_KP_TYPE = ArrayType(
    StructType([StructField("x", FloatType()), StructField("y", FloatType()), StructField("descriptor", ArrayType(FloatType()))])
)


@row_udf(_KP_TYPE)
def _grid_keypoints(pixels, width, height, channels) -> list[dict]:
    img = im.as_array(pixels, width, height, channels)
    if img is None:
        return []
    return [{"x": float(x), "y": float(y), "descriptor": d.astype(np.float32)} for x, y, d in im.grid_descriptors(im.grey(img))]


def extract_descriptors(photos: DataFrame) -> DataFrame:
    """One row per keypoint: ``item_id, label, kp_id, x, y, descriptor`` (128 values, 0–255).

    The descriptor is a gradient-orientation histogram on a fixed grid; label is kept.
    """
    kps = spread(photos.where(decodable())).select(
        F.col("photo_id").alias("item_id"),
        label_from_path("path").alias("label"),
        _grid_keypoints("pixels", "width", "height", "channels").alias("_kps"),
    )
    return kps.select("item_id", "label", F.posexplode("_kps").alias("kp_id", "_kp")).select(
        "item_id", "label", F.col("kp_id").cast("int").alias("kp_id"), "_kp.x", "_kp.y", "_kp.descriptor"
    )


class ProjectionEmbedder:
    """A fixed network: grey 32×32 input, a seeded random projection to ``width`` values and a ReLU.

    It stands in for a pretrained network; any object with ``embed(batch) -> array`` and
    ``width`` can replace it.
    """

    def __init__(self, width: int = 128, side: int = 32, seed: int = 2048):
        self.width, self.side = width, side
        rng = np.random.default_rng(seed)
        self.weights = rng.normal(0.0, 1.0 / side, size=(side * side, width))

    def embed(self, batch: np.ndarray) -> np.ndarray:
        return np.maximum(batch @ self.weights, 0.0)


_MODELS: dict[tuple[str, str, str], object] = {}


def loaded_model(factory, key: str):
    """The model that ``factory`` makes, made once in each Python process.

    Tasks look this function up by name, so they share what it remembers.
    """
    name = (getattr(factory, "__module__", ""), getattr(factory, "__qualname__", repr(factory)), key)
    if name not in _MODELS:
        _MODELS[name] = factory()
    return _MODELS[name]


def embed_images(photos: DataFrame, model_factory=ProjectionEmbedder, model_key: str = "projection-v1") -> DataFrame:
    """``photo_id, path, label, embedding array<float>`` from a model loaded once per Python worker."""

    @F.pandas_udf(ArrayType(FloatType()))
    def embed(pixels: pd.Series, width: pd.Series, height: pd.Series, channels: pd.Series) -> pd.Series:
        model = loaded_model(model_factory, model_key)
        side = model.side
        rows, keep = [], []
        for p, w, h, c in zip(pixels, width, height, channels):
            img = im.as_array(p, w, h, c)
            keep.append(img is not None)
            if img is not None:
                rows.append(im.resize_bilinear(im.grey(img) / 255.0, side, side).ravel())
        vecs = iter(model.embed(np.array(rows)).astype(np.float32)) if rows else iter(())
        return pd.Series([next(vecs) if k else None for k in keep])

    return spread(photos.where(decodable())).select(
        "photo_id", "path", label_from_path("path").alias("label"),
        embed("pixels", "width", "height", "channels").alias("embedding"),
    )


# ---------------------------------------------------------------- copies


def duplicate_photos(photos: DataFrame) -> DataFrame:
    """Groups of two or more photos with byte-identical pixels and equal size.

    A SHA-256 of the pixels finds candidate groups cheaply; only candidates are then
    grouped on the full bytes, so equality is exact.
    """
    base = photos.where(F.col("pixels").isNotNull()).select(
        "photo_id", "path", "width", "height", "channels", "pixels", F.sha2("pixels", 256).alias("_digest")
    )
    shape = ["width", "height", "channels", "_digest"]
    candidates = base.groupBy(*shape).agg(F.count("*").alias("_n")).where(F.col("_n") >= 2).drop("_n")
    members = base.join(candidates, shape, "left_semi")
    groups = members.groupBy("width", "height", "channels", "pixels").agg(
        F.min("photo_id").alias("first_photo_id"),
        F.array_sort(F.collect_list("photo_id")).alias("photo_ids"),
        F.count("*").alias("n"),
        F.array_sort(F.collect_set("path")).alias("paths"),
    )
    return groups.where(F.col("n") >= 2).select("first_photo_id", "photo_ids", "n", "paths")
