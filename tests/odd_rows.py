"""Synthetic input tables with nulls, duplicates, ties, hot keys and malformed records.

Values are sampled from small pools so that they collide often. The first value in each pool is
picked about a third of the time.
"""

import csv
import io
import json
import random

from placelex.sources.schemas import EVENT_COLUMNS
from tests.rows import CSV_HEADER, make_csv_file, day, make_request

WORDS = [
    *"chess yoga wine hiking salsa python board games night club run 5k go 2025".split(),
    *["Café", "STRASSE", "straße", "東京都", "шахматы", "𝒳𝒴𝒵", "𝒳𝒴", "ｆｕｌｌ", "x²½"],
    *["The", "and", "of", "don't", "éclair"],
]
SEPARATORS = [" "] * 9 + [
    "  ",
    ", ",
    ". ",
    "\t",
    "\n",
    "\r",
    "\r\n",
    "\v",
    "\f",
    "\xa0",
    "😀",
    '"',
    "\\",
]
CITIES = [
    *["Port Alba", " port  alba 12345", "PORT ALBA\t", "Port Alba, NC", "Port Albx"],
    *[
        "Bree",
        "Brée",
        "Bree\xa0",
        "X",
        "Dun 7 Eaves",
        "a|b",
        "𝒳ville",
        "12345",
        " ",
        "",
        None,
    ],
]
POSITIONS = [
    *[
        (-78.6, 35.8),
        (-78.601, 35.8),
        (-78.602, 35.801),
        (-78.6, 35.8025),
        (-78.7, 35.9),
    ],
    *[
        (35.8, -78.6),
        (179.9995, -17.0),
        (-179.9995, -17.0),
        (10.0, 89.9999),
        (-170.0, 89.9999),
    ],
    *[
        (0.0, 0.0),
        (-0.0, 5.0),
        (0.0, 5.0),
        (200.0, 5.0),
        (float("nan"), 5.0),
        (None, 5.0),
    ],
    *[(float("inf"), 5.0), (None, None)],
]
MARKUP = [
    *[
        "<p>",
        "</p>",
        "<BR/>",
        "<a href='x'\n>",
        "<!-- a > b -->",
        "<script>a<b</SCRIPT >",
    ],
    *["<script>", "<style>p{}</style>", "&amp;", "&#233;", "&#xE9", "&nbsp"],
    *[" & ", " < ", ">", "<!--"],
]
DAY_OFFSETS = [14, 0, -30, -1, -1e-6, 0.5, 2, 6.999, 7, 12, 13.999, 16, 21, 27]
EVENT_IDS = ["e", "E", "e ", "é1", "1", "a,b", "", None, *(f"e{n}" for n in range(60))]
NUMBERS = [7, 0, -3, 2**63 - 1, None, *range(10, 45)]
SEEDS = [
    ("Port Alba", "NC"),
    ("Port Alba ", "NC"),
    ("Brée", "VA"),
    ('O"Hare, W', ""),
    ("Zed", "ZZ"),
]
STOP_LINES = ["the", "The ", "AND\r", "of", "of", "", "  ", "Don't", "x²½"]


class _RowGenerator(random.Random):
    def pick(self, pool: list):
        return pool[0] if self.random() < 0.3 else self.choice(pool)

    def text(self, max_words: int, separators: list[str] = SEPARATORS) -> str | None:
        if self.random() < 0.15:
            return self.choice([None, "", " \t", "the of", "!!"])
        word_indices = range(self.randint(1, max_words))
        return "".join(self.pick(WORDS) + self.choice(separators) for _ in word_indices)

    def flat_event(self) -> dict:
        values = [
            *[
                self.pick(EVENT_IDS),
                self.text(4),
                self.text(40),
                self.pick(NUMBERS),
                "USA",
            ],
            *[self.pick(CITIES), self.text(1), self.text(1), *self.pick(POSITIONS)],
            *[
                self.pick(NUMBERS),
                self.text(3),
                self.text(1),
                *self.pick(POSITIONS),
                self.text(1),
            ],
        ]
        return dict(zip(EVENT_COLUMNS, values, strict=True))

    def some_of(self, **fields) -> dict:
        """Return the given fields, randomly omitting a few and setting a few to null."""
        included_names = (name for name in fields if self.random() > 0.07)
        return {
            name: fields[name] if self.random() > 0.05 else None
            for name in included_names
        }

    def nested_event(self) -> dict:
        lon, lat = self.pick(POSITIONS[:8])
        return self.some_of(
            id=self.choice(EVENT_IDS + [f"n{n}" for n in range(200)]),
            name=self.text(4),
            description=self.text(25, SEPARATORS + MARKUP),
            group=self.some_of(
                id=self.pick(NUMBERS), name=self.text(3), who=self.text(1)
            ),
            venue=self.some_of(
                id=self.pick(NUMBERS), city=self.pick(CITIES), lon=lon, lat=lat
            ),
        )

    def answer(self) -> dict:
        results = [self.nested_event() for _ in range(self.randint(1, 4))]
        if self.random() < 0.75:
            return {"meta": {"count": len(results)}, "results": results}
        return self.choice(
            [
                {"problem": "throttled"},
                {"problem": "", "meta": {"count": 1}, "results": results},
                {"meta": {"count": 0}, "results": []},
                {"meta": {"count": 0}, "results": results},
                {"meta": {"count": 9}, "results": [None, *results], "problem": None},
                {"meta": {"count": -1}, "results": results},
                {"meta": {"count": 2}, "results": None},
                {"meta": {"count": None}, "results": results},
                {"results": results},
            ]
        )

    def fetch(self) -> dict:
        crawl_id = self.pick(list(range(24)))
        city, state = (
            SEEDS[crawl_id]
            if crawl_id < len(SEEDS)
            else (f"Town {crawl_id // 2}", "NC")
        )
        offset = self.choice([0, 0, 0, 1, 1, 2, 3, 5, 2**63 - 1])
        fetched_at = day(self.pick(DAY_OFFSETS))
        return dict(
            crawl_id=crawl_id,
            city=city,
            state=state,
            page_offset=offset,
            fetched_at=fetched_at,
        )

    def body(self) -> str | None:
        json_options = dict(
            indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        payload = json.dumps(
            {"Problem": "unknown member"} | self.answer(), **json_options
        )
        malformed = [
            payload[:-1],
            payload + "}",
            payload + payload,
            f"[{payload}]",
            "<html>",
            "{}",
            " ",
            None,
        ]
        return payload if self.random() < 0.88 else self.choice(malformed)

    def export(self) -> str:
        line_end = self.choice(["\n", "\r\n"])
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, lineterminator=line_end, quoting=self.choice([0, csv.QUOTE_ALL])
        )
        for _ in range(self.randint(0, 12)):
            fields = list(self.flat_event().values())
            malformed = [
                fields[:-1],
                [*fields, "x"],
                [*fields[:3], "n/a", *fields[4:]],
                EVENT_COLUMNS,
            ]
            writer.writerow(
                fields if self.random() < 0.8 else self.choice([*malformed, []])
            )
        return (CSV_HEADER + line_end + buffer.getvalue()).removesuffix(
            self.choice([line_end, ""])
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + [self.pick(rows) for _ in range(len(rows) // 4)]
        return self.sample(rows, len(rows))


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    gen = _RowGenerator(seed)
    events = gen.with_copies([gen.flat_event() for _ in range(240)])
    row_ids = gen.sample(range(-50, 2000), len(events))
    routes = ["findcities", "findevents", "document", "FindEvents"]
    terms = CITIES + WORDS + ["bre", "ches", " YOGA\n", "x" * 500]
    terms += [gen.text(3) for _ in range(30)]
    exports = ["", CSV_HEADER, *(gen.export() for _ in range(12))]
    exports.append(exports[-1])
    return {
        "event_listings": [
            dict(row_id=row_id, crawled_at=day(gen.pick(DAY_OFFSETS)), **values)
            for row_id, values in zip(row_ids, events)
        ],
        "api_pages": gen.with_copies(
            [dict(page_id=n, **gen.fetch(), **gen.answer()) for n in range(90)]
        ),
        "api_responses": gen.with_copies(
            [dict(response_id=n, **gen.fetch(), body=gen.body()) for n in range(90)]
        ),
        "lookup_requests": gen.with_copies(
            [
                make_request(
                    n, gen.pick(routes), gen.pick(terms), gen.pick(DAY_OFFSETS)
                )
                for n in range(300)
            ]
        ),
        "event_csv_files": [
            make_csv_file(n - 1, text) for n, text in enumerate(exports)
        ],
        "crawl_cities": [
            dict(city=city, state=state)
            for city, state in [
                *SEEDS[:4],
                SEEDS[0],
                *((f"Town {n}", "NC") for n in range(14)),
            ]
        ],
        "stop_words": [{"word": line} for line in STOP_LINES],
    }
