"""Small synthetic landing tables with many ties, duplicates, nulls and malformed values."""

import json
import random

from shelfline.schemas import STATS_FIELDS
from tests import landed

_NUM_APPS = 14
_STUDIOS = [
    "Ash",
    "ash",
    " Ash ",
    "Birch, Ltd.",
    "Cedar's",
    "Élm",
    "\U0001f3b2",
    "～",
    "Fir",
    "Gum",
    "",
]


class EdgeCaseTableGenerator:
    """Generates random rows for all six tables from a seed."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        """Return shuffled rows by table name, with duplicates in the tables that allow them."""
        generated = {
            "app_stats": [self._stats_row() for _ in range(700)],
            "app_details": [self._details_row() for _ in range(130)],
            "app_lists": [self._list_entry() for _ in range(900)],
            "stats_pages": [self._page_response() for _ in range(110)],
            "detail_payloads": [self._detail_response() for _ in range(250)],
        }
        with_duplicates = {
            name: rows + self.rng.choices(rows, k=len(rows) // 5)
            for name, rows in generated.items()
        }
        tables = {**with_duplicates, "resume_log": self._logs()}
        return {name: self.rng.sample(rows, len(rows)) for name, rows in tables.items()}

    def _any(self, *choices):
        return self.rng.choice(choices)

    def _mostly(self, default, *edge_cases):
        return default if self.rng.random() < 0.8 else self._any(None, *edge_cases)

    def _some(self, factory, max_size: int = 3) -> list:
        return [factory() for _ in range(self.rng.randint(0, max_size))]

    def _appid(self) -> int:
        return self.rng.randint(1, _NUM_APPS)

    def _count(self) -> int | None:
        return self._mostly(self._any(0, 10, 10, 25, 50, 400), -1)

    def _stats_row(self) -> dict:
        day_offset = self._any(*range(-30, -12), *range(-10, 1))
        count_columns = (
            "positive",
            "negative",
            "ccu",
            "average_forever",
            "average_2weeks",
        )
        return landed.stats_row(
            self._mostly(self._appid()),
            day_offset,
            collector_id=self._any(1, 2),
            written_at=landed.make_timestamp(
                self._any(0, 86_399.5), day_offset + self._any(0, 0, 9)
            ),
            name=self._mostly("Name", "name", " ", ""),
            developer=self._mostly(self._any(*_STUDIOS)),
            publisher=self._mostly(self._any(*_STUDIOS)),
            owners=self._mostly(
                self._any("0 .. 20,000", "20,000 .. 50,000"), "5 .. 5", "many"
            ),
            price=self._mostly(
                self._any("0", "199", "499", "499.0", "999"), "", "4.99", "-1"
            ),
            initialprice=self._mostly("999", "499", "free"),
            discount=self._mostly(self._any("0", "0", "50", "80.0"), "101"),
            **{name: self._count() for name in count_columns},
        )

    def _record(self, appid: int) -> dict:
        def make_flag():
            return self._mostly(self._any(True, False), 1, "True")

        def fuzz_number(value):
            return self._mostly(value, str(value), float(value), 2**40)

        def make_tag(id_type):
            return self._mostly(
                {
                    "id": fuzz_number(id_type(self._any(1, 2, 3, 10))),
                    "description": self._any("a", "B"),
                },
                {},
            )

        offer = {
            "packageid": fuzz_number(5),
            "option_text": self._any("1\xa0x", 3),
            "is_free_license": make_flag(),
        }
        price = {
            "currency": self._mostly("USD", "EUR"),
            "final": fuzz_number(self._any(0, 499)),
            "discount_percent": 0.5,
        }
        return {
            "type": self._mostly(self._any("game", "game", "dlc"), "", "nan"),
            "name": self._mostly("Name", "name", "None"),
            "store_appid": self._mostly(appid, float(appid), self._appid(), "x"),
            "required_age": self._any(0, 0.0, "18+"),
            "is_free": make_flag(),
            "header_image": self._mostly("h"),
            "supported_languages": self._mostly(
                "English<b>*</b>, French<br>note", "English,english", ""
            ),
            "dlc": self._some(
                lambda: fuzz_number(self.rng.randint(1, 3 * _NUM_APPS)), 2
            ),
            "developers": self._some(lambda: self._mostly(self._any(*_STUDIOS), 4), 1),
            "publishers": self._mostly(
                self._some(lambda: self._any(*_STUDIOS), 1), "Ash", {}
            ),
            "pc_requirements": self._mostly(
                {"minimum": "Memory: <b>2 GB", "recommended": self._mostly("")}, []
            ),
            "package_groups": self._some(
                lambda: self._mostly({"name": "g", "subs": [offer, None]}, {"subs": {}})
            ),
            "platforms": {"windows": make_flag(), "mac": make_flag()},
            "metacritic": self._mostly(
                {"score": fuzz_number(self.rng.randint(40, 99)), "url": "u"},
                [{"score": 1}],
            ),
            "categories": self._mostly(
                self._some(lambda: make_tag(int), 4), {"id": 1}, {}
            ),
            "genres": self._mostly(self._some(lambda: make_tag(str)), {"id": " 2 "}),
            "screenshots": self._some(
                lambda: self._mostly({"path_full": self._mostly("f", 1)})
            ),
            "movies": self._some(
                lambda: {
                    "name": "False",
                    "mp4": self._mostly({"480": "s"}),
                    "highlight": make_flag(),
                }
            ),
            "recommendations": {"total": fuzz_number(7)},
            "release_date": {
                "coming_soon": make_flag(),
                "date": self._mostly("4 Mar, 2021", "Feb 30, 2020", "Q1", 2020),
            },
            "content_descriptors": {
                "ids": self._some(lambda: fuzz_number(2)),
                "notes": self._mostly("n"),
            },
            "price_overview": price
            | {"final_formatted": self._mostly("$5", "5\xa0€", "5\xa0€")},
        }

    def _damaged(self, text: str) -> str | None:
        return (
            text
            if self.rng.random() < 0.9
            else self._any(text[:-1], text[: len(text) // 2], "", "nan", None)
        )

    def _details_row(self) -> dict:
        week = self._any(-4, -3, -1)
        serialized_fields = {
            name: self._damaged(
                self._any(repr, json.dumps)(value)
                if isinstance(value, (list, dict))
                else str(value)
            )
            for name, value in self._record(self.rng.randint(3, 2 * _NUM_APPS)).items()
        }
        batch_metadata = {
            "collector_id": self._any(1, 3),
            "batch_num": self._any(1, 2, 4),
        }
        written_at = landed.make_timestamp(0.9, 7 * week + self._any(0, 8))
        return (
            landed.details_row(None, week, written_at=written_at, **batch_metadata)
            | serialized_fields
        )

    def _list_entry(self) -> dict:
        list_key = {
            "collector_id": self._any(1, 1, 3),
            "list_date": landed.day(7 * self._any(-4, -3, -2, -1)),
        }
        return landed.list_entry(
            self._mostly(self._appid()),
            name=self._mostly(self._any(*_STUDIOS)),
            **list_key,
        )

    def _logs(self) -> list[dict]:
        suffixes = [
            "(5).parquet,2",
            "(10).parquet,3 ",
            "(5).parquet,4",
            "(0).parquet,4",
            ",(5).parquet,2",
        ]
        return [
            landed.log_row(
                f"25-01-02-03:04:05,left{self._any(*suffixes)}",
                line_no,
                collector_id=collector,
            )
            | {"snapshot_date": landed.day(7 * week)}
            for collector in (1, 2, 3)
            for week in (-4, -3, -2)
            for line_no in (1, 2)
        ]

    def _page_response(self) -> dict:
        def make_entry():
            row = self._stats_row()
            return self._mostly(
                {
                    name: self._mostly(row.get(name), 7, "7")
                    for name in STATS_FIELDS.names
                },
                7,
                [],
                {},
            )

        body = self._damaged(json.dumps(dict(enumerate(self._some(make_entry)))))
        crawl_key = {"on": self._any(-1, 0, 1), "collector_id": self._any(1, 4)}
        page = self._any(*range(14), -1, 1001)
        return landed.page_response(
            page, body, http_status=self._mostly(200, 399, 400), **crawl_key
        )

    def _detail_response(self) -> dict:
        appid = self._any(1, 2, self._appid())
        envelope = {
            "success": self._mostly(True, False, "true"),
            "data": self._mostly(self._record(appid), []),
        }
        body = self._damaged(json.dumps({self._mostly(appid, 99): envelope}))
        return landed.detail_response(
            appid,
            self._any(0, 0.5, 299.999999, 300, 600, 600.5, 2400.5, 4200.500001, 86_399),
            self._any(-1, 0, 0, 6, 7),
            collector_id=self._any(1, 1, 4),
            name=self._mostly("Asked"),
            http_status=self._mostly(200, 500),
            body=self._any(body, body, "null"),
        )
