"""Locate source files in a delivery directory."""

from pyspark.sql import SparkSession

from sitemart.errors import MissingSourceError
from sitemart.model.sources import SOURCES
from sitemart.model.spec import Source
from sitemart.storage.files import FileSystem


def locate_sources(
    spark: SparkSession, source_dir: str, extension: str
) -> dict[Source, str]:
    """Return the paths of all ten sources, or raise a single error listing every missing source.

    A source is a ``<name>.<extension>`` file or directory, or a ``source_name=<name>`` directory.
    A directory without files indicates a failed transfer, so it counts as missing, not as empty.
    """
    fs = FileSystem(spark, source_dir)
    entries = set(fs.list_names(source_dir))
    locations = {
        source: f"{source_dir}/{entry}"
        for source in SOURCES
        for entry in (f"source_name={source.name}", f"{source.name}.{extension}")
        if entry in entries and fs.holds_data(f"{source_dir}/{entry}")
    }
    missing = [source.name for source in SOURCES if source not in locations]
    if missing:
        raise MissingSourceError(source_dir, missing)
    return locations
