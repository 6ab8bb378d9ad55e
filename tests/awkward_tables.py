"""Small edge-case input tables with many ties, nulls, duplicates, boundary values and hot keys.

All values, including the deliberately malformed ones, are synthetic test data.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from clipgauge.sources.tables import SCHEMAS, STATS_COLUMNS, table_path
from tests.helpers import make_arrow_table

VIDEOS = [f"v{i}" for i in range(130)]
USERS = [-7, 0, 1, 2**32 + 1, 2**62, *range(10, 30)]
ITEMS = [-3, 5, 2**32 + 5, *range(100, 125)]
WORDS = [
    "red",
    "Red",
    "blue",
    "sky",
    "x2",
    "Café_24",
    "한글",
    "a",
    "don't",
    "ΟΔΟΣ",
    "İz",
    "\u212aelvin",
    "null",
    "😀",
]
TAGS = [*WORDS, "", " red ", "a  b", "\tc"]
EDGE_CASE_TITLES = [
    None,
    "",
    " ",
    'say "hi", \\ twice\nand\r\nagain ',
    "e\u0301te\u0301",
    "#1",
    "\uffee",
    "\U00010400",
]
CHANNELS = [
    None,
    "",
    " pad ",
    "Pad",
    'The "Q", Co',
    "ünï",
    *(f"c{i}" for i in range(60)),
]
EDGE_CASE_COUNTS = [
    None,
    "",
    "0",
    "-5",
    "+5",
    " 7",
    "1.5",
    "1,200",
    "١٢",
    "0001000",
    "999",
    "1200\n",
    str(2**63),
    str(2**40),
]
EDGE_CASE_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-3-1",
    "2024-03-01 ",
    "2024-03-01\n",
    "2023-12-31",
    "1969-12-31",
    "9999-12-31",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "soon",
    "2024-03-01",
    "2024-02-30T10:00:00Z",
    "2024-03-01T24:00:00Z",
    "2024-03-10T02:30:00+05:30",
]
FLAGS = ["False"] * 20 + [None, "", "True", "TRUE", " true", "yes"]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def mostly(self, default, alternatives, alternative_rate=0.15):
        return (
            self.random.choice(alternatives)
            if self.random.random() < alternative_rate
            else default
        )

    def skewed(self, values):
        """Sample with skew: the last value is returned about a third of the time."""
        return self.mostly(values[-1], values, 2 / 3)

    def with_copies(self, rows):
        rows_with_duplicates = (
            rows + self.random.sample(rows, len(rows) // 10) + rows[:1] * 50
        )
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def reading(self) -> dict:
        choice = self.random.choice
        trending_date = date(2024, 2, 20) + timedelta(days=self.skewed(range(25)))
        published_at = datetime(
            2024,
            choice([1, 2, 3, 5]),
            choice([1, 9, 10]),
            choice([0, 2, 9, 10, 23]),
            30,
        )
        return {
            "video_id": self.mostly(
                self.skewed(VIDEOS), [None, "", "#ERROR", "V1"], 0.08
            ),
            "trending_date": self.mostly(str(trending_date), EDGE_CASE_DATES),
            "title": self.mostly(
                " ".join(self.random.choices(WORDS, k=4)), EDGE_CASE_TITLES
            ),
            "channel_title": self.skewed(CHANNELS),
            "category_id": self.mostly(
                self.skewed(["1", "010", "30", "24"]),
                [None, "x", "2147483648", "2147483647"],
            ),
            "publish_time": self.mostly(
                f"{published_at.isoformat()}.000Z", EDGE_CASE_TIMESTAMPS
            ),
            "tags": self.mostly(
                "|".join(self.random.choices(TAGS, k=3)), [None, "| |"]
            ),
            "views": self.mostly(
                str(choice([1000, 1024, 2048, 4096])), EDGE_CASE_COUNTS
            ),
            "likes": self.mostly(
                str(choice([0, 8, 16, 16, 32])), EDGE_CASE_COUNTS[:-1]
            ),
            "dislikes": self.mostly("0", EDGE_CASE_COUNTS, 0.02),
            "comment_count": self.mostly(str(choice([0, 0, 8])), EDGE_CASE_COUNTS[:-1]),
            "thumbnail_link": choice([None, "link"]),
            "comments_disabled": choice(FLAGS),
            "ratings_disabled": choice(FLAGS),
            "video_error_or_removed": choice(FLAGS),
            "description": choice(
                [None, "plain", 'one\n\n"two",\nthree"', "ends in \\"]
            ),
        }

    def csv_text(self) -> str:
        columns = self.random.sample(
            [*STATS_COLUMNS, "market", "Views"], self.random.choice([15, 17, 18])
        )
        newline = self.random.choice(["\n", "\r\n"])
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=newline,
            quoting=self.mostly(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL], 0.3),
        )
        writer.writerow(self.mostly(column, [f" {column}\t"]) for column in columns)
        for _ in range(self.random.choice([0, 3, 10, 40])):
            record = self.reading()
            fields = [record.get(column, "other") for column in columns]
            writer.writerow(
                self.mostly(fields, [fields[:9], [*fields, "surplus"], [], [""], [" "]])
            )
        return self.mostly(
            buffer.getvalue(),
            [buffer.getvalue().removesuffix(newline), newline + buffer.getvalue()],
            0.4,
        )

    def exports(self) -> list[tuple]:
        contents = [self.csv_text() for _ in range(18)]
        filenames = [
            "a.csv",
            "A.csv",
            "_hidden.csv",
            ".dot",
            "sub/dir.csv",
            "50% + [x]*.csv",
            "ü:.csv",
            "b.csv.gz",
        ]
        filenames += [f"stats_{i}.csv" for i in range(10)]
        return [
            (
                i - 2,
                filenames[i % len(filenames)],
                datetime(2024, 3, self.random.randint(1, 4)),
                content,
            )
            for i, content in enumerate(
                [*contents, None, "", "\n", contents[0], contents[0], contents[5]]
            )
        ]

    def action(self, action_id: int) -> tuple:
        choice = self.random.choice
        # Bursts span a daylight-saving gap and a week boundary, in steps that land exactly on the time thresholds.
        burst_start = choice(
            [
                datetime(2024, 2, 12, 8),
                datetime(2024, 3, 10, 1),
                datetime(2024, 3, 17, 22),
            ]
        )
        event_time = burst_start + timedelta(
            minutes=30 * self.random.randrange(8), microseconds=choice([0, 0, 0, 1, -1])
        )
        delay = choice(
            [
                timedelta(seconds=-5),
                timedelta(hours=2),
                timedelta(hours=2, microseconds=1),
                timedelta(40),
            ]
        )
        return (
            action_id,
            self.mostly(self.skewed(USERS), [None, 999]),
            self.mostly(
                choice(["watch", "watch", "like"]),
                [None, "", "Watch", "like ", "share", "comment"],
            ),
            self.mostly(str(event_time.date()), EDGE_CASE_DATES),
            self.mostly(self.skewed(VIDEOS[-8:]), [None, "", "unknown"]),
            self.mostly(event_time, [None], 0.05),
            event_time + delay,
        )

    def rating(self) -> tuple:
        rated_at = self.mostly(datetime(2024, self.random.randint(1, 4), 1), [None])
        return (
            self.skewed(USERS[:15]),
            self.skewed(ITEMS),
            float(self.random.choice([1, 3, 4, 4, 5])),
            rated_at,
        )


def write_edge_case_tables(output_dir, seed: int = 1) -> None:
    """Write all seven tables to ``output_dir`` as Parquet."""
    generator = _RowGenerator(seed)
    viewer_names = [None, "", "Ana", "ana", " Zoë"]
    tables = {
        "video_stats": generator.with_copies(
            [generator.reading() for _ in range(1500)]
        ),
        "video_exports": generator.exports(),
        "video_categories": [
            (1, "Reels"),
            (10, "Songs"),
            (30, "Songs"),
            (77, "Unused"),
            (2**32 + 24, "Far"),
        ],
        "video_register": list(zip(ITEMS[2:], reversed(VIDEOS))),
        "viewers": generator.with_copies(
            [
                (generator.skewed([*USERS, 555, None]), generator.skewed(viewer_names))
                for _ in range(90)
            ]
        ),
        "viewer_actions": generator.with_copies(
            [generator.action(action_id) for action_id in range(900)]
        ),
        "video_ratings": generator.with_copies(
            [generator.rating() for _ in range(400)] + [(40, 41, 5.0, None)]
        ),
    }
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[table_name], rows),
            table_path(output_dir, table_name),
        )
