"""Expressions over file paths: labels from folders, file names, extensions, hash splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^27 - 1: the largest number of files one class may hold for the hash split
MAX_FILES_PER_CLASS = 134217727


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: str | Column) -> Column:
    """The last segment of a '/'-separated path."""
    return F.substring_index(_col(path), "/", -1)


def parent_folder(path: str | Column) -> Column:
    """The folder that holds the file; NULL for a bare file name."""
    parts = F.split(_col(path), "/")
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2))


def normalize_label(text: str | Column) -> Column:
    """Lower-case, turn each run outside a-z and 0-9 into one space, trim.

    "Aircraft-Side" and "aircraft_side" both give "aircraft side".
    """
    return F.trim(F.regexp_replace(F.lower(_col(text)), "[^a-z0-9]+", " "))


def label_from_path(path: str | Column) -> Column:
    """The normalised parent folder of a path: the class label of a labelled file."""
    return normalize_label(parent_folder(path))


def file_ext(path: str | Column) -> Column:
    """Lower-cased text after the last dot of the file name; NULL without a dot."""
    name = file_name(path)
    return F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1)))


def file_stem(path: str | Column) -> Column:
    """The file name without its last extension."""
    return F.regexp_replace(file_name(path), r"\.[^.]*$", "")


def hash_key(path: str | Column) -> Column:
    """The path with the first '_nohash_' and everything after it removed.

    Copies of one source share the part before the marker and so share a split.
    """
    return F.regexp_replace(_col(path), "(?s)_nohash_.*$", "")


def sha1_mod_2_27(key: str | Column) -> Column:
    """SHA-1 of the key's UTF-8 bytes as a big-endian integer, modulo 2^27.

    2^27 divides 16^7, so the last seven hex digits decide the remainder.
    """
    tail = F.conv(F.substring(F.sha1(F.encode(_col(key), "UTF-8")), 34, 7), 16, 10).cast("long")
    return F.pmod(tail, F.lit(134217728))


def hash_split(key: str | Column, validation_pct: float = 10.0, testing_pct: float = 10.0) -> Column:
    """'validation', 'testing' or 'training' from the key's hash percentage."""
    pct = sha1_mod_2_27(key) * F.lit(100.0) / F.lit(float(MAX_FILES_PER_CLASS))
    return (
        F.when(pct < F.lit(validation_pct), F.lit("validation"))
        .when(pct < F.lit(validation_pct + testing_pct), F.lit("testing"))
        .otherwise(F.lit("training"))
    )
