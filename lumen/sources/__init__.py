"""Readers and writers: Parquet tables, text lines, dictionaries and reusable stages."""

from lumen.sources.tables import read_table, table_path, stream_table
from lumen.sources.stages import materialize, stage_exists
from lumen.sources.files import (
    read_captions, read_csv, read_frames, read_images, read_labeled_files, read_labeled_vectors, read_vectors, write_vectors,
)

__all__ = [
    "read_table", "table_path", "stream_table",
    
    "materialize", "stage_exists",
    "read_captions", "read_csv", "read_frames", "read_images", "read_labeled_files", "read_labeled_vectors",
    "read_vectors", "write_vectors",
]
