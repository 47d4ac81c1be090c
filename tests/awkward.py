"""Generate a small test catalogue from pools of edge-case values. All data is synthetic, including malformed JSON."""

import datetime as dt
import json
import random

from tests.building import responses

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = [None, "", " ", "Ann", "ann", "Ann ", "Ánn", 'O"Neil\n', "Ａ", "\U0001f3ac"]
TITLES = [f"ct{number}" for number in range(1, 25)] + [
    "CT1",
    "ct1 ",
    "",
    "Ａ",
    "\U0001f3ac",
]
PEOPLE = [None, "", "7", "ct1", *(f"pn{number}" for number in range(40))]
TYPES = [
    "movie",
    "tvMovie",
    "MOVIE",
    "tvSeries",
    "tvSeries",
    "tvSeries",
    "tvMiniSeries",
    "short",
    "",
]
DATES = [
    *(
        None,
        "",
        "TBA",
        "2019",
        "2021-07",
        "2023-02-30",
        "2024-3-1",
        " 2024-03-01",
        "2024-03-01T00:00",
        "2024-03-01\n",
    ),
    *(
        "2019-12-31",
        "2024-02-28",
        "2024-02-29",
        "2024-03-01",
        "2024-03-29",
        "2025-02-28",
        "2025-03-31",
        "2028-02-29",
    ),
]
RATINGS = [None, 1.0, 6.95, 6.999, 7.0, 7.05, 7.25, 8.35, 10.0]
RUNTIMES = [None, 0, 1, 44, 45, 46, 59, 60, 61, 90, 91, 120]
VOTES = [
    None,
    0,
    5,
    5,
    999,
    1000,
    1250,
    999_949,
    999_999,
    1_000_000,
    1_000_000_000,
    2_000_000_000,
]
MONEY = [
    None,
    0,
    3,
    999,
    1050,
    499_999_999,
    500_000_000,
    1_000_000_000,
    1_000_000_001,
    7_250_000_000,
]
POPULARITY = [
    None,
    0.0,
    -0.0,
    0.004,
    1.005,
    2.675,
    40.0,
    40.0,
    40.004,
    99_999_999.994,
    99_999_999.995,
    1e30,
    -3.125,
]
OVERVIEWS = [
    None,
    "",
    "x" * 299,
    "\U0001f3ac" * 299,
    "é" * 300,
    "\U0001f3ac" * 301,
    "line\nbreak " * 90,
]
ROLES = [
    None,
    "",
    "actor",
    "actor",
    "Actor",
    "ACTRESS",
    "director",
    "Director",
    "creator",
    "co-producer",
    "a_2nd_hand",
]
CHARACTERS = [None, [], [None], ["A"], ["A", None, "B"], ["B", "A"], [""]]
GENRES = [None, "", "Drama", "Drama", "drama", "Drama ", "Crime", "Ａ", "\U0001f3ac"]
NUMBERS = [None, 0, 1, 1, 2, 10, 100]
UNUSABLE_BODIES = [
    None,
    "",
    " ",
    "null",
    " null ",
    "{}",
    "{ \n}",
    "[]",
    "[{}]",
    "7",
    '"text"',
    '{"a": 1',
    '{"a":1} x',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    ids = generator.waiting_ids()
    return {
        "content_ids": ids,
        "api_responses": generator.landed_responses(ids),
        "record_batches": generator.record_batches(),
        "stg_popularity": generator.snapshots(),
        **generator.staging_tables(),
    }


class _EdgeCaseGenerator(random.Random):
    def record(self, **pools: list) -> dict:
        return {name: self.choice(pool) for name, pool in pools.items()}

    def rows(self, count: int, **pools: list) -> list[dict]:
        """Generate ``count`` random rows, plus some exact duplicates and copies with one field resampled."""
        rows = [self.record(**pools) for _ in range(count)]
        for row in self.sample(rows, count // 3):
            name = self.choice(list(pools))
            rows += [row, row | {name: self.choice(pools[name])}]
        self.shuffle(rows)
        return rows

    def document(self, **pools: list) -> dict:
        """Generate a JSON object with some fields randomly omitted."""
        return {
            name: value
            for name, value in self.record(**pools).items()
            if self.random() < 0.9
        }

    def lists(self, **pools: list) -> list:
        """Generate a pool of JSON object arrays of varying length, plus ``None``."""
        return [
            None,
            *([self.document(**pools) for _ in range(size)] for size in (0, 2, 4, 9)),
        ]

    def snapshots(self) -> list[dict]:
        days = [
            "2023-12-31",
            "2024-01-01",
            "2024-01-02",
            "2024-02-21",
            *(f"2024-02-{day}" for day in range(23, 30)),
        ]
        timestamps = [
            day + time
            for day in days
            for time in ("T06:00:00.000Z", "T06:00:00.000Z", "T18:00:00.000Z")
        ]
        timestamps += [
            "2024-02-28",
            "",
            "n/a",
            "2024-02-30T06",
            "2024-2-9T06",
            "2024-03-1T06",
            " 2024-03-01",
        ]
        scores = [
            *POPULARITY,
            float("nan"),
            float("inf"),
            *(self.uniform(0, 90) for _ in range(20)),
        ]
        return self.rows(
            200,
            id=[*TITLES, "gone"],
            ext_id=["x"],
            popularity=scores,
            load_date=timestamps,
        )

    def staging_tables(self) -> dict[str, list[dict]]:
        timestamps = [
            dt.datetime(2023, 12, 31, 23, 59),
            dt.datetime(2024, 2, 1, 6),
            dt.datetime(2024, 2, 1, 18),
        ]
        title_ids = [*TITLES, "gone", *["ct1"] * 8]
        series_ids = [*TITLES[:9], "gone"]
        org_ids = [None, *range(9)]
        common_pools = dict(
            primary_title=TEXTS,
            runtime_minutes=RUNTIMES,
            average_rating=RATINGS,
            vote_count=VOTES,
        )
        detail_pools = dict(
            content_type=TYPES, release_date=DATES, trailer=TEXTS, overview=OVERVIEWS
        )
        detail_pools |= dict(
            original_language=[None, "en", "en", "EN", "en ", "ß"],
            status=[None, "Ended", "ended", "On"],
        )
        detail_pools |= dict(
            budget=MONEY, revenue=MONEY, created_at=timestamps, updated_at=timestamps
        )
        credit_pools = dict(
            person_name=TEXTS,
            person_homepage=TEXTS,
            person_poster=TEXTS,
            role_type=ROLES,
        )
        credit_pools |= dict(character_names=CHARACTERS, order_no=[None, 1, 2, 3, 3, 4])
        season_pools = dict(
            content_id=series_ids, season_number=NUMBERS, air_date=DATES
        )
        episode_types = [
            None,
            "",
            "standard",
            "Standard",
            "mid_season",
            "finale",
            "FINALE",
            "pilot",
        ]
        return {
            "content_detail": self.rows(
                50, content_id=TITLES, **common_pools, **detail_pools
            ),
            "content_person": self.rows(
                110,
                content_id=[*TITLES[:14], "gone"],
                person_id=PEOPLE[:14],
                **credit_pools,
            )
            + self.rows(
                24, content_id=TITLES[13:], person_id=PEOPLE[25:], **credit_pools
            ),
            "content_genre": self.rows(60, content_id=title_ids, genre_name=GENRES),
            "content_interest": self.rows(
                30, content_id=title_ids, interest_name=TEXTS
            ),
            "content_production": self.rows(
                60,
                content_id=title_ids,
                company_id=[*org_ids, *range(30)],
                company_name=TEXTS,
                company_poster=TEXTS,
            ),
            "content_network": self.rows(
                50,
                content_id=title_ids,
                network_id=org_ids,
                network_name=TEXTS,
                network_poster=TEXTS,
            ),
            "content_season": self.rows(
                40,
                **season_pools,
                episode_count=[None, 0, 1, 2, 3],
                name=TEXTS,
                overview=OVERVIEWS,
            ),
            "content_episode": self.rows(
                130,
                **season_pools,
                **common_pools,
                episode_number=NUMBERS,
                episode_type=episode_types,
            ),
        }

    def waiting_ids(self) -> list[dict]:
        ext_ids = [None, "", *(f"tv/{number}" for number in range(20))]
        return self.rows(
            60, id=[None, " ", *TITLES], type=[None, *TYPES], ext_id=ext_ids
        )

    def landed_responses(self, ids: list[dict]) -> list[dict]:
        ext_ids = sorted({row["ext_id"] for row in ids} - {None})
        requests = {
            "movie_list": (["1", "2", "3"], self.list_page),
            "series_list": (["1", "2", "3"], self.list_page),
            "id_map": (TITLES, lambda: self.document(extId=[None, *ext_ids])),
            "title": ([" ", *TITLES], self.title_payload),
            "detail": (ext_ids, self.detail_payload),
            "season": (
                [f"{key}/season/{number}" for key in ext_ids for number in (0, 1, 100)],
                self.season_payload,
            ),
        }
        attempts = [
            (
                endpoint,
                key,
                status,
                (
                    generate_body()
                    if self.random() < 0.8
                    else self.choice(UNUSABLE_BODIES)
                ),
            )
            for endpoint, (keys, generate_body) in requests.items()
            for key in keys
            for status in self.choices(
                [200, 200, 200, 200, 404, 503, None], k=self.randint(1, 3)
            )
        ]
        self.shuffle(attempts)
        return responses(*attempts)

    def list_page(self) -> list:
        return [
            None,
            *(
                self.document(id=[None, *TITLES], type=[None, *TYPES])
                for _ in range(12)
            ),
        ]

    def title_payload(self) -> dict:
        ratings = [None, 7, 8.25, "6.5", "1e0", "N/A", "7,5", ""]
        common_pools = dict(
            primaryTitle=TEXTS,
            runtimeMinutes=RUNTIMES,
            averageRating=ratings,
            numVotes=VOTES,
        )
        person_pools = dict(
            id=[*PEOPLE[:6], 12], fullName=TEXTS, url=TEXTS, primaryImage=TEXTS
        )
        return self.document(
            **common_pools,
            releaseDate=DATES,
            genres=[None, [], GENRES],
            interests=CHARACTERS,
            directors=self.lists(**person_pools),
            cast=[
                *self.lists(**person_pools, job=ROLES, characters=CHARACTERS),
                [None, {}],
            ],
            episodes=self.lists(
                seasonNumber=[None, 1, 1, 100],
                episodeNumber=[None, 1, 100],
                **common_pools,
            ),
        )

    def detail_payload(self) -> dict:
        organisations = self.lists(
            id=[None, 1, 2**40], name=TEXTS, logo_path=[None, "", "/a.png"]
        )
        return self.document(
            overview=OVERVIEWS,
            status=TEXTS,
            revenue=MONEY,
            popularity=[*POPULARITY, 12],
            production_companies=organisations,
            networks=[*organisations, [None]],
            created_by=self.lists(id=[None, 7, 2**40], name=TEXTS),
            seasons=self.lists(
                season_number=NUMBERS,
                air_date=DATES,
                episode_count=NUMBERS,
                poster_path=TEXTS,
            ),
        )

    def season_payload(self) -> dict:
        return self.document(
            episodes=self.lists(
                episode_number=NUMBERS, still_path=TEXTS, episode_type=TEXTS
            )
        )

    def record_batches(self) -> list[dict]:
        def generate_item(depth: int):
            if depth < 2 and self.random() < 0.3:
                return [generate_item(depth + 1) for _ in range(self.randint(0, 3))]
            record = self.document(
                id=TEXTS,
                type=TYPES,
                ext_id=TEXTS,
                popularity=[*POPULARITY, 12],
                load_date=DATES,
            )
            return self.choice(
                [record, record, record, {}, None, 7, True, '{"id": "in text"}', "[1]"]
            )

        payloads = [
            json.dumps(
                [generate_item(0) for _ in range(size % 5)],
                indent=self.choice([None, 1]),
            )
            for size in range(40)
        ]
        payloads += [
            *UNUSABLE_BODIES,
            "[[],[null]]",
            '[{"id": "a"}, {"id"',
            '[{"id": "a"}]]',
            " \n[{}] ",
        ]
        keys = [
            None,
            "",
            " ",
            "a/b=c%20.parquet",
            "A",
            *(f"raw/{number}.parquet" for number in range(20)),
        ]
        return [
            dict(
                batch_id=batch_id,
                received_at=dt.datetime(2024, 3, 1),
                output_key=self.choice(keys),
                records=payload,
            )
            for batch_id, payload in enumerate(self.sample(payloads, len(payloads)))
        ]
