"""Generate small random tables with nulls, duplicates, ties, orphaned foreign keys and edge-case strings.

All values are synthetic, and the malformed CSV lines are intentional.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from chartwright import schemas
from chartwright.operators.shipments import LINEITEM, PART
from chartwright.streaming.charts import EVENTS
from tests.support import make_arrow_table, week_end_date

NAMES = [
    "Ana",
    "ana",
    " Ana",
    "Bo",
    "Bo\t",
    "Cy\xa0Cy",
    "cy cy",
    "\xc9n",
    "E\u0301n",
    "🌙",
    "ｚ",
    "",
    "NULL",
    "x" * 121,
]
TITLES = [
    "Alpha",
    "alpha",
    "Alpha!",
    "Beta",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "a,b",
    "\\",
    "🌙🌙🌙",
    "",
    "y" * 356,
]
STREAMS = [0, -1, 5, 5, 5, 7, 100, 900, 2**31 - 1, 2**31, -(2**31) - 1]
END_DATES = [
    week_end_date(n) for n in (-1, 0, 0, 1, 1, 2, 3, 20, 21, 21, 22, 22, 22, 23, 52)
] + [date(2022, 6, 5)]
FILE_NAMES = [
    "a.csv",
    "A.csv",
    "_b c+d.csv",
    "é/50%25=[x]{y}*.csv",
    "2022",
    "",
    "late.csv",
    "bad.csv",
    "worse.csv",
]
MALFORMED_LINES = [
    "",
    '1,u,"cut, off',
    '1,u,a,st"ray,s,1,1,1,5,2022-01-06',
    "1,u,a,t,s,1,1,1,5",
    "1,u,a,t,s,1,1,1,5,2022-01-06,",
    " 1,u,a,t,s,1,1,1,5,2022-01-06",
    "2147483648,u,a,t,s,1,1,1,5,2022-01-06",
    '1,u,a,t,s,1,1,1,"",2022-01-06',
    "1,u,a,t,s,1,1,1,5,2022-02-30",
    "1,u,a,t,s,1,1,1,5,2022-01-06\r",
    "1,u,a,t,s,1,1,1,5,2022-01-06\n1,u,a,t,s,1,1,1,5,2022-01-06",
    '1,u,"cut\nlater',
]


class EdgeCaseGenerator(random.Random):
    def pick(self, values, null_probability=0.1):
        return None if self.random() < null_probability else self.choice(values)

    def ids(self, count):
        """Sample distinct, non-contiguous IDs that may be negative or exceed 32 bits."""
        return self.sample([*range(-3, 2 * count), 2**40, 2**40 + 1], count)

    def pointer(self, parent_ids):
        return self.pick([*parent_ids, max(parent_ids) + 1, -9])

    def moment(self):
        return datetime(2022, 6, 1) + timedelta(
            hours=self.choice([0, 0, 23, 24, 192, 383, 384, 719, 720, 5000])
        )

    def period(self):
        end_date = self.pick(END_DATES)
        return (
            self.pick(
                [
                    (end_date or week_end_date(0)) - timedelta(days=days)
                    for days in (6, 6, 6, 6, 6, 6, 7)
                ]
            ),
            end_date,
        )

    def feed_row(self):
        artists = self.choice([",", ", "]).join(
            self.choices([*NAMES, "New", "Dee, The Third"], k=self.randint(0, 3))
        )
        rank, peak_rank, previous_rank, weeks = (
            self.pick([-1, 1, 2, 3, 2**31 - 1]) for _ in range(4)
        )
        uri = self.pick(["t:a", "t:A", "t:b", "t:c", "t:d", ""])
        source = self.pick([*NAMES[:4], "", "Fresh"])
        text_fields = (uri, self.pick([artists]), self.pick(TITLES), source)
        return (
            rank,
            *text_fields,
            peak_rank,
            previous_rank,
            weeks,
            self.pick(STREAMS),
            self.pick(END_DATES),
        )

    def csv_field(self, value):
        text = "" if value is None else str(value)
        needs_quotes = value == "" or any(char in text for char in '",\r\n')
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or (text and self.random() < 0.3)
            else text
        )

    def delivered_lines(self):
        files = {
            name: [
                ",".join(map(self.csv_field, self.feed_row()))
                for _ in range(self.randint(5, 30))
            ]
            for name in FILE_NAMES
        }
        files["bad.csv"].append(self.choice(MALFORMED_LINES))
        files["worse.csv"] += MALFORMED_LINES
        files |= {
            "again.csv": files["a.csv"][::-1],
            "twice.csv": files["a.csv"] * 2,
            "bare.csv": [],
            "void.csv": [],
        }
        files |= {
            "bad-resent.csv": files["bad.csv"][:-1],
            "a-resent.csv": files["worse.csv"],
            "A-resent.csv": [],
        }
        files |= {
            "twice-resent.csv": files["twice.csv"],
            "new-resent.csv": files["late.csv"],
        }
        lines = [
            (
                name,
                line_number,
                line,
                self.moment() if name == "late.csv" else datetime(2022, 6, 1),
            )
            for name, records in files.items()
            for line_number, line in enumerate(['a "header', *records], 1)
        ]
        return [(line_id, *line) for line_id, line in zip(self.ids(len(lines)), lines)]


def generate_edge_case_tables(seed):
    rng = EdgeCaseGenerator(seed)
    artist_ids = rng.ids(14)
    label_ids = rng.ids(6)
    song_ids = rng.ids(30)
    updates = [
        (i, rng.pointer(song_ids[:8]), *rng.period(), rng.pick(STREAMS), rng.moment())
        for i in rng.ids(80)
    ]
    request_dates = [
        end_date + timedelta(days=offset)
        for end_date in END_DATES
        for offset in (-6, 0, 1)
    ]
    ship_times = [
        datetime(1994, 12, 29, 23) + timedelta(hours=hours)
        for hours in (0, 1, 168, 169, 400, 700)
    ]
    quantities = [1.0, 1.9, -0.5, 3.0, 1e9, 2e9, float("nan"), float("inf")]
    return {
        schemas.ARTISTS: [(i, rng.pick(NAMES)) for i in artist_ids],
        schemas.RECORD_COMPANIES: [(i, rng.pick([*NAMES[:4], ""])) for i in label_ids],
        schemas.SONGS: [
            (i, rng.pick(TITLES), rng.pointer(label_ids)) for i in song_ids
        ],
        schemas.SONG_ARTIST: [
            (i, rng.pointer(song_ids), rng.pointer(artist_ids)) for i in rng.ids(70)
        ],
        schemas.WEEKS_SONGS: [
            (i, rng.pointer(song_ids), *rng.period(), rng.pick(STREAMS))
            for i in rng.ids(400)
        ],
        schemas.STAGING: [(i, *rng.feed_row(), rng.moment()) for i in rng.ids(300)],
        schemas.CHART_LINES: rng.delivered_lines(),
        schemas.FACT_UPDATES: updates + rng.sample(updates, 15),
        schemas.CHART_REQUESTS: [
            (i, rng.pick(request_dates), rng.pointer(song_ids), rng.moment())
            for i in rng.ids(80)
        ],
        schemas.DELETE_REQUESTS: [
            (
                i,
                rng.pick(label_ids, 0.7),
                rng.pointer(artist_ids),
                rng.pointer(song_ids),
            )
            for i in rng.ids(5)
        ],
        EVENTS: [
            (rng.randrange(9), rng.pick([rng.moment()]), rng.pick([-1, 0, 1, 2]))
            for _ in range(150)
        ],
        PART: [(i, rng.pick(NAMES[7:12]), rng.pick(NAMES[:2])) for i in range(12)],
        LINEITEM: [
            (rng.pick(range(14)), rng.pick(quantities), rng.pick(ship_times))
            for _ in range(150)
        ],
    }


def write_tables(output_dir, tables):
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(table.ddl, rows),
            Path(output_dir) / f"{table.name}.parquet",
        )
    return str(output_dir)
