"""Slowly changing dimension (SCD Type 2) history of each track's title, label and artists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwright.functions.text import split_on_commas
from chartwright.schemas import Table

TRACKED_COLUMNS = ("track_name", "source", "artist_names")
TRACK_VERSIONS = Table(
    "track_versions",
    {
        "uri": "string",
        "version_no": "bigint",
        **dict.fromkeys(TRACKED_COLUMNS, "string"),
        "valid_from": "date",
        "valid_to": "date",
        "row_count": "bigint",
    },
)


def build_track_versions(staging: DataFrame) -> DataFrame:
    """Build one version per URI and run of dates with unchanged attributes, valid until the next version starts.

    Only the latest row per URI and date is used, and spaces around artist names are ignored. Deduplicating before
    the window limits each window partition to one row per date, however often the URI was staged.
    """
    latest = (
        staging.dropna(subset=["uri", "end_date"])
        .groupBy("uri", "end_date")
        .agg(F.max_by(F.struct(*TRACKED_COLUMNS), "id").alias("details"))
    )
    trimmed_names = F.array_join(
        F.transform(split_on_commas("details.artist_names"), lambda name: F.trim(name)),
        ", ",
    )
    normalised = latest.withColumn(
        "details", F.col("details").withField("artist_names", trimmed_names)
    )

    uri_window = Window.partitionBy("uri").orderBy("end_date")
    flagged = normalised.withColumn(
        "changed", ~F.col("details").eqNullSafe(F.lag("details").over(uri_window))
    )
    versions = (
        flagged.withColumn("version_no", F.count_if("changed").over(uri_window))
        .groupBy("uri", "version_no", "details")
        .agg(F.min("end_date").alias("valid_from"), F.count("*").alias("row_count"))
    )
    valid_to = (
        F.lead("valid_from")
        .over(Window.partitionBy("uri").orderBy("version_no"))
        .alias("valid_to")
    )
    return versions.select(
        "uri", "version_no", "details.*", "valid_from", valid_to, "row_count"
    )
