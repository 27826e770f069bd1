"""Table schemas and the constraints their rows are expected to satisfy.

A *label* is a record company, a *credit* is a ``song_artist`` row and a *fact* is a ``weeks_songs`` row.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and column types. If ``by_week`` is set, the table is partitioned by ``end_date``."""

    name: str
    columns: Mapping[str, str]
    by_week: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns from ``df`` in order, cast to their declared types."""
        return df.select(
            *(F.col(name).cast(data_type) for name, data_type in self.columns.items())
        )


# The fields of an input CSV record, in positional order.
FEED_COLUMNS = {
    "rank": "int",
    "uri": "string",
    "artist_names": "string",
    "track_name": "string",
    "source": "string",
    "peak_rank": "int",
    "previous_rank": "int",
    "weeks_on_chart": "int",
    "streams": "bigint",
    "end_date": "date",
}
FACT_COLUMNS = {
    "song_id": "bigint",
    "start_date": "date",
    "end_date": "date",
    "streams": "bigint",
}

STAGING = Table(
    "staging", {"id": "bigint", **FEED_COLUMNS, "loaded_at": "timestamp_ntz"}
)
ARTISTS = Table("artists", {"id": "bigint", "name": "string"})
RECORD_COMPANIES = Table("record_companies", {"id": "bigint", "name": "string"})
SONGS = Table(
    "songs", {"id": "bigint", "track_name": "string", "record_company_id": "bigint"}
)
SONG_ARTIST = Table(
    "song_artist", {"id": "bigint", "song_id": "bigint", "artist_id": "bigint"}
)
WEEKS_SONGS = Table("weeks_songs", {"id": "bigint", **FACT_COLUMNS}, by_week=True)
NAME_TABLES = (ARTISTS, RECORD_COMPANIES)
# In dependency order: each table comes after the tables it references.
CATALOG_TABLES = (ARTISTS, RECORD_COMPANIES, SONGS, SONG_ARTIST, WEEKS_SONGS)

CHART_LINES = Table(
    "chart_lines",
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line": "string",
        "received_at": "timestamp_ntz",
    },
)
FACT_UPDATES = Table(
    "fact_updates",
    {"update_id": "bigint", **FACT_COLUMNS, "received_at": "timestamp_ntz"},
)
CHART_REQUESTS = Table(
    "chart_requests",
    {
        "request_id": "bigint",
        "find_date": "date",
        "song_id": "bigint",
        "requested_at": "timestamp_ntz",
    },
)
DELETE_REQUESTS = Table(
    "delete_requests",
    {
        "request_id": "bigint",
        "record_company_id": "bigint",
        "artist_id": "bigint",
        "song_id": "bigint",
    },
)

WEEKLY_CHARTS = Table(
    "weekly_charts",
    {
        "end_date": "date",
        "song_id": "bigint",
        "rank": "bigint",
        "track_name": "string",
        "artist_names": "string",
        "record_company_name": "string",
        "streams": "bigint",
        "previous": "bigint",
        "move": "bigint",
        "type_move": "string",
        "peak": "bigint",
    },
    by_week=True,
)
REJECTED_LINES = Table("rejected_lines", {**CHART_LINES.columns, "reason": "string"})
REJECTED_UPDATES = Table(
    "rejected_updates", {**FACT_UPDATES.columns, "reason": "string"}
)

# Natural keys for stored songs, staged songs and facts.
SONG_KEY = ("track_name", "record_company_id")
STAGED_SONG_KEY = ("track_name", "source")
FACT_KEY = ("song_id", "start_date", "end_date")


class ForeignKey(NamedTuple):
    """A foreign key from ``child.column`` to ``parent.id``, with cascading deletes."""

    child: Table
    column: str
    parent: Table


FOREIGN_KEYS = (
    ForeignKey(SONGS, "record_company_id", RECORD_COMPANIES),
    ForeignKey(SONG_ARTIST, "song_id", SONGS),
    ForeignKey(SONG_ARTIST, "artist_id", ARTISTS),
    ForeignKey(WEEKS_SONGS, "song_id", SONGS),
)
UNIQUE_KEYS = {ARTISTS: ("name",), RECORD_COMPANIES: ("name",), WEEKS_SONGS: FACT_KEY}

# Column limits as (min, max): length in code points for strings, value range for numbers.
INT32_RANGE = (-2147483648, 2147483647)
VALUE_LIMITS = {
    STAGING: {
        "uri": (0, 255),
        "artist_names": (0, 355),
        "track_name": (0, 355),
        "source": (0, 255),
        "streams": INT32_RANGE,
    },
    ARTISTS: {"name": (0, 120)},
    RECORD_COMPANIES: {"name": (0, 120)},
    SONGS: {"track_name": (0, 355)},
    WEEKS_SONGS: {"streams": INT32_RANGE},
}


@dataclass(frozen=True)
class Catalog:
    """The five normalised tables that charts are computed from."""

    artists: DataFrame
    record_companies: DataFrame
    songs: DataFrame
    song_artist: DataFrame
    weeks_songs: DataFrame

    @classmethod
    def of(cls, table_reader: Callable[[Table], DataFrame]) -> "Catalog":
        """Build a catalog by calling ``table_reader`` for each catalog table."""
        return cls(**{table.name: table_reader(table) for table in CATALOG_TABLES})

    def __getitem__(self, table: Table) -> DataFrame:
        return getattr(self, table.name)
