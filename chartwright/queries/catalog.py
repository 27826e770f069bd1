"""Queries that build the catalog tables from staging rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwright.operators import charts, normalise
from chartwright.operators.numbering import next_id, number_rows
from chartwright.operators.profile import profile_columns
from chartwright.operators.relational import union_all
from chartwright.operators.track_history import TRACK_VERSIONS, build_track_versions
from chartwright.plans import normalising
from chartwright.schemas import (
    ARTISTS,
    CATALOG_TABLES,
    RECORD_COMPANIES,
    SONGS,
    STAGING,
)
from chartwright.sources.tables import (
    output_warehouse,
    read_table,
    make_table_reader,
    working_warehouse,
    write_tables,
)


def write_chart_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create and load the six tables, truncate them, reload them in two appends, and profile the stored data."""
    read = make_table_reader(spark, data_dir)
    tables = {table: read(table) for table in (STAGING, *CATALOG_TABLES)}
    warehouse = output_warehouse(spark, output_dir)
    write_tables(warehouse, tables)

    draft = warehouse.open()
    for table in tables:
        draft.reset(table)
    draft.commit()

    has_even_id = F.col("id") % 2 == 0
    for batch_filter in (has_even_id, ~has_even_id):
        write_tables(
            warehouse,
            {table: df.filter(batch_filter) for table, df in tables.items()},
            append=True,
        )

    snapshot = warehouse.open()
    return union_all(
        profile_columns(snapshot.read(table)).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in tables
    )


def assign_arrival_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive song ids to staging rows in load order, starting after the highest existing id."""
    read = make_table_reader(spark, data_dir)
    df = read(STAGING).select("loaded_at", F.col("id").alias("staging_id"))
    return number_rows(
        df, df.columns, "new_id", start=next_id(read(SONGS).select("id"))
    ).drop("loaded_at")


def split_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each staged artist list into one row per name, in credit order."""
    return normalise.split_artist_names(read_table(spark, data_dir, STAGING))


def extract_artists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append staged artists that are missing from the artist table."""
    warehouse = working_warehouse(spark, data_dir, output_dir)
    return normalising.append_new_names(
        warehouse, ARTISTS, read_table(spark, data_dir, STAGING)
    )


def extract_record_companies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append staged labels that are missing from the label table."""
    warehouse = working_warehouse(spark, data_dir, output_dir)
    return normalising.append_new_names(
        warehouse, RECORD_COMPANIES, read_table(spark, data_dir, STAGING)
    )


def extract_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one song per staging row, looking up its label id in the label table."""
    read = make_table_reader(spark, data_dir)
    return normalise.extract_songs(read(STAGING), read(RECORD_COMPANIES))


def link_song_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the credits linking staged songs to existing artists, in credit order."""
    read = make_table_reader(spark, data_dir)
    return normalise.link_song_artists(read(STAGING), read(ARTISTS))


def load_weekly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact per staging row, leaving the start date null for the backfill."""
    return normalise.load_weekly_facts(read_table(spark, data_dir, STAGING))


def normalise_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and validate the catalog from staging, and return each song with its label, artists and fact."""
    warehouse = output_warehouse(spark, output_dir)
    normalising.rebuild_catalog(warehouse, read_table(spark, data_dir, STAGING))
    catalog = warehouse.catalog()
    credits = charts.song_credits(catalog.song_artist, catalog.artists).select(
        "song_id", "artist_ids", "artist_names"
    )
    songs = charts.join_song_labels(catalog, "left").join(credits, "song_id", "left")
    return songs.join(catalog.weeks_songs.drop("id"), "song_id")


def append_staged_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the staged weeks into the catalog, reusing existing ids and overwriting restated facts."""
    warehouse = working_warehouse(spark, data_dir, output_dir)
    return normalising.append_batch(warehouse, read_table(spark, data_dir, STAGING))


def track_detail_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each track's title, label and artists to preserve renames and label changes."""
    warehouse = output_warehouse(spark, output_dir)
    write_tables(
        warehouse,
        {TRACK_VERSIONS: build_track_versions(read_table(spark, data_dir, STAGING))},
    )
    return warehouse.read(TRACK_VERSIONS)
