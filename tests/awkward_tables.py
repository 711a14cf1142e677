"""Small synthetic test tables with a high rate of edge-case values, duplicates and ties.

All IDs, dates and malformed lines are synthetic. The first value in each list is sampled for about
a third of the rows, so every key is skewed toward a hot value.
"""

import random
from datetime import date, timedelta

from adtally.sources.tables import table_path
from tests.support import write_parquet_table

DAYS = [
    (date(2018, 12, 26) + timedelta(n)).strftime("%Y%m%d") for n in range(17) if n != 9
]
BAD_DATES = [
    "",
    "2019-01-07",
    "20190103 ",
    "20190229",
    "2019017",
    "00000000",
    "２０１９０１０２",
    "a/b=%",
]
OUTLIER_DATES = ["19700101", "20160229", "20370615"]
ADVERTISERS = [
    "apple",
    "birch",
    "cedar",
    "Apple",
    "apple ",
    "",
    "null",
    "a/b=%2F",
    '"q',
    "ａ",
    "🍏",
    None,
]
AREAS = ["1", "2", "3", "9", "10", "11", "12", "13", "01", " 1", "", None]
TERMINALS = [
    "1.1",
    "1.2",
    "2.1",
    "2.2",
    "3.1",
    "4.1",
    "5.1",
    "6.1",
    "1.10",
    "7.1",
    "",
    None,
]
DURATIONS = [
    "15",
    "16",
    "30",
    "31",
    "0",
    "015",
    "-1",
    "15.0",
    "30s",
    "1234567890",
    "１５",
    "",
    None,
]
POSITIONS = ["1", "2", "10", "top", "", None]
VIEW_TYPES = [1, 1, 1, 2, 2, 2, 3, -1, None]
DEVICES = [
    "0" * 16,
    "",
    "D1",
    "d1 ",
    "ｄ",
    "😀",
    "x" * 2000,
    None,
    *[f"d{n}" for n in range(110)],
]
NAMES = ["广东", "Same", "Same", " padded ", "null", "", '"quoted"', "ａ", "🌍", None]
MEASURES = [1, 0, 0, 2, 3, 25, -4, 2**24 + 1, 2**31, 2**40 + 1, None]
VIEW_TYPE_TEXTS = [
    "01",
    "+1",
    "+2",
    "-0",
    "x",
    "1.0",
    " 1",
    "2 ",
    "2147483648",
    "-2147483648",
    "１",
    "+",
]
NUMBER_TEXTS = [
    "+4",
    "007",
    "-0",
    "1,204",
    "3.0",
    " 5",
    "",
    "9223372036854775808",
    "７",
]
WORDS = [
    "\ufeffa",
    "A",
    "a",
    "",
    " ",
    "a b",
    "é",
    "é",
    "词",
    "ａ",
    "😀",
    "\x85",
    " ",
    '"',
    "\\",
]
FOLDERS = ["edge_0", "edge: 1", "edge+%2", "x=1.parquet", "sum_user_count_inbox"]


def write(folder, size=1500):
    """Write each table as a directory of three Parquet files, with row counts scaled by ``size``."""
    generator = RandomDataGenerator(20190107)
    tables = {
        "ad_log": generator.log(size),
        "ad_log_lines": generator.filed(
            [
                generator.damaged(row[:9], 6, VIEW_TYPE_TEXTS)
                for row in generator.log(size)
            ],
            [
                "ad_20190107.txt",
                "ad_20181231.txt",
                "a:d [2]+%41.gz",
                "_ad_20190107.txt",
                ".ad.tmp",
            ],
        ),
        "area_feed_lines": generator.filed(
            [
                generator.damaged(row, 2, NUMBER_TEXTS)
                for row in generator.feed(size // 3, 2)
            ],
            [
                "sum_user_count_1.txt",
                "part:0.gz",
                "Sum_User_Count",
                "old_sum_user_count",
                "_a=b",
            ],
        ),
        "word_lines": generator.filed(
            [generator.text("\t") for _ in range(size)], ["w1", "w:2.parquet", "_w3"]
        ),
        "area_traffic": [row for row in generator.feed(size // 4, 2) if row[1] != "3"],
        "area_audience": [row for row in generator.feed(size // 5, 1) if row[1] != "9"],
        "area_info": [
            (7 * n, generator.choice(AREAS), generator.choice(NAMES))
            for n in range(size // 75)
        ],
        "documents": [(n, generator.document()) for n in range(size // 5)],
    }
    for table, rows in tables.items():
        generator.shuffle(rows)
        for part in range(3):
            write_parquet_table(
                f"{table_path(folder, table)}/{part}.parquet", table, rows[part::3]
            )
    return str(folder)


class RandomDataGenerator(random.Random):
    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def log_date(self):
        if self.random() < 0.1:
            return self.choice([*BAD_DATES, *OUTLIER_DATES, None])
        return self.choice(DAYS)

    def log(self, size):
        rows = []
        while len(rows) < size:
            event_id = self.choice([None, "", "0", *[str(self.randrange(size))] * 12])
            value_pools = [
                ADVERTISERS,
                DURATIONS,
                POSITIONS,
                AREAS,
                TERMINALS,
                VIEW_TYPES,
                DEVICES,
            ]
            event = (event_id, *map(self.skewed, value_pools), self.log_date())
            for _ in range(self.choice([1] * 20 + [2, 2, 3, 7])):
                on_time = event[-1] in DAYS and self.random() < 0.6
                rows.append((*event, event[-1] if on_time else self.choice(DAYS)))
        for _ in range(size // 60):
            device, area, day = (
                self.choice(DEVICES[:24]),
                self.choice(AREAS[:6]),
                self.choice(DAYS[:3]),
            )
            clicks = range(self.randrange(4, 7))
            rows += [
                (f"7{n}", "birch", "15", "1", area, "1.1", 2, device, day, day)
                for n in clicks
            ]
        return rows

    def feed(self, size, n_measures):
        dates = [*DAYS * 3, *BAD_DATES, "20181101", None]
        rows = [
            (
                self.choice(dates),
                self.skewed(AREAS),
                *[self.skewed(MEASURES) for _ in range(n_measures)],
            )
            for _ in range(size)
        ]
        return rows + rows[::10]

    def damaged(self, row, number_index, number_texts):
        fields = ["" if value is None else str(value) for value in row]
        if self.random() < 0.15:
            fields[number_index] = self.choice(number_texts)
        line = "\t".join(fields)
        truncated = "\t".join(fields[: self.randrange(len(fields))])
        variants = [
            "",
            "\t\t",
            truncated,
            truncated,
            line + "\t\t",
            line + "\textra",
            "\t" + line,
            line + line,
        ]
        return self.choice(variants) if self.random() < 0.25 else line

    def filed(self, lines, file_names):
        return [
            (self.skewed(FOLDERS), self.skewed(file_names), n, line)
            for n, line in enumerate(lines)
        ]

    def text(self, separator):
        words = [*WORDS, f"rare{self.randrange(10_000)}"]
        return separator.join(self.skewed(words) for _ in range(self.randrange(7)))

    def document(self):
        terminators = ["\n", "\r\n", "\r", "\n\n", "\t", ""]
        text = "".join(
            self.text(" ") + self.choice(terminators) for _ in range(self.randrange(4))
        )
        return None if self.random() < 0.05 else text
