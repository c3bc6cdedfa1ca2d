"""Directory layout of raw review files, and parsing of the category and file name from a path.

Files are stored at ``<root>/<category>/<file name>``. A very large file may instead be a directory of that
name containing part files ordered by name. Directory names may also use Hive-style ``column=value`` partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from starsift.sources.files import resolve_hadoop_path, list_folder

FILE_KEY = ["category", "file_name"]

# Placeholder that Spark writes in a directory name for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_GLOB_ESCAPES = str.maketrans({character: f"\\{character}" for character in "\\*?[]{}"})


@dataclass(frozen=True)
class RawFiles:
    """A set of raw input files.

    If ``category`` is set, ``root`` is a single file or a directory of files, all in that category. ``only``
    restricts the set to the given files or directories under ``root``.
    """

    root: str
    category: str | None = None
    only: tuple[str, ...] = ()

    @property
    def paths(self) -> list[str]:
        """Input paths with glob characters escaped, so that Spark readers treat them literally."""
        return [path.translate(_GLOB_ESCAPES) for path in self.only or (self.root,)]

    def reader(self, spark: SparkSession) -> DataFrameReader:
        """Return a reader that lists files recursively, without partition discovery."""
        return spark.read.option("recursiveFileLookup", True)

    def name_position(self, spark: SparkSession) -> int:
        """Return the 1-based position of the file name among a path's segments."""
        file_system, root_path = resolve_hadoop_path(spark, self.root)
        if self.category is None:
            return root_path.depth() + 2
        return root_path.depth() + (
            1 if file_system.getFileStatus(root_path).isDirectory() else 0
        )

    def identify(self, spark: SparkSession, uri: Column) -> dict[str, Column]:
        """Derive the ``category`` and ``file_name`` columns from a file's URI."""
        position = self.name_position(spark)
        segments = split_path_segments(uri)
        file_name = _parse_partition_value(F.get(segments, position - 1), "file_name")
        if self.category is not None:
            return {"category": F.lit(self.category), "file_name": file_name}
        layout_error = F.raise_error(
            F.concat(F.lit("file outside any category folder: "), uri)
        )
        category = F.when(F.size(segments) < position, layout_error).otherwise(
            F.get(segments, position - 2)
        )
        return {
            "category": _parse_partition_value(category, "category"),
            "file_name": file_name,
        }


def split_path_segments(uri: Column) -> Column:
    """Split a URI's path into percent-decoded segments."""
    return F.split(_percent_decode(F.regexp_replace(uri, "^[^/]*(//[^/]*)?/", "")), "/")


def list_category_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Map each category to its directory under ``root``."""
    folders = {}
    for name in list_folder(spark, root):
        category = (
            unquote(name.removeprefix("category="))
            if name.startswith("category=")
            else name
        )
        folders["" if category == _HIVE_DEFAULT_PARTITION else category] = (
            f"{root}/{name}"
        )
    return folders


def _parse_partition_value(segment: Column, partition_col: str) -> Column:
    value = _percent_decode(
        F.regexp_replace(segment, f"^{partition_col}=({_HIVE_DEFAULT_PARTITION}$)?", "")
    )
    return F.when(segment.startswith(f"{partition_col}="), value).otherwise(segment)


def _percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes only; ``url_decode`` alone would turn a plus into a space."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
