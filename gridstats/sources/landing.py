"""The landing-folder listing: which files are inputs, and of which country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstats.functions import country_code, country_or_unknown, file_name
from gridstats.sources import DEFAULT_CSV_FOLDER


def folder_prefix(folder: str) -> str:
    return folder if folder.endswith("/") else folder + "/"


def directly_in(path: Column | str, folder: str) -> Column:
    """True when path is a file directly inside folder, not in a subfolder."""
    path = F.col(path) if isinstance(path, str) else path
    prefix = folder_prefix(folder)
    rest = F.substring(path, len(prefix) + 1, 1 << 30)
    return path.startswith(prefix) & ~rest.contains("/") & (F.length(rest) > 0)


def is_result_file(path: Column | str) -> Column:
    """Earlier report outputs are recognised by 'result' in the file name."""
    return file_name(path).contains("result")


def discover_files(
    listing: DataFrame, folder: str = DEFAULT_CSV_FOLDER, extension: str = ".csv"
) -> DataFrame:
    """Data files of one landing folder, without descending into subfolders.

    Hidden files ('.' prefix), markers ('_' prefix) and files with another
    extension are not inputs; empty files are.
    """
    name = file_name("file_path")
    return listing.where(
        directly_in("file_path", folder)
        & name.endswith(extension)
        & ~name.startswith(".")
        & ~name.startswith("_")
    ).select("file_path", name.alias("file_name"), "size_bytes", "modified_at")


def tag_country(listing: DataFrame) -> DataFrame:
    """Country of each listed file from its XX_ file-name prefix, else 'unknown'."""
    return listing.select("file_path", country_or_unknown("file_path").alias("country"))


def country_codes(listing: DataFrame) -> DataFrame:
    """Two-letter file-name prefix of each listed file, '' when there is none."""
    return listing.select("file_path", country_code("file_path").alias("code"))


def exclude_result_files(listing: DataFrame) -> DataFrame:
    """Listed files except earlier report outputs."""
    return listing.where(~is_result_file("file_path")).select(
        "file_path", "size_bytes", "modified_at"
    )
