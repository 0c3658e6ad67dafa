"""A small dataset for the standard tables with a high density of edge cases.

All data is synthetic, including the passwords and the malformed responses. Values are drawn from very short lists, so
ties, duplicates and near matches are common. The data includes nulls in every nullable column, NaN, negative and
non-contiguous ids, timestamps on either side of a boundary, and coordinates at a pole and across the antimeridian.
"""

import csv
import io
import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from doorpin.schemas import ADDRESS_FIELDS, TABLE_SCHEMAS
from tests.brute_force import is_usable
from tests.support import create_arrow_table, timestamp_at

STREETS = [
    "Elm",
    "Elms",
    "Ölm",
    "Alm",
    "Lane",
    "St. Ann",
    "Mill Road",
    "A",
    "Old North Long Winding Upper Mill Pond Hill View Farm",
]
SUFFIXES = [" Street", " ST.", " Road", " rd", " Way", "", ""]
TOWNS = [
    ("Aldby", "QA", "01001", (40.5, -43.25)),
    ("Port Éd", "ZU", "25158", (-16.5, 180.0)),
    ("Top", "Qa", "00777", (90.0, 0.0)),
]
NAMES = [
    "Ash",
    "ash",
    "Öberg",
    "de la Rue",
    "O'Neil",
    'Bo "B"',
    "Cole, Jr",
    "",
    " ",
    "7",
    "𝒜da",
]
USERNAMES = (
    [f"user{number}" for number in range(150)]
    + ["hot"] * 70
    + ["Hot", "hot ", "", 'a,"b']
)


class _TestDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def ids(self, count: int) -> list[int]:
        return self.random.sample(range(-count // 4, count), count)

    def holes(self, row: dict, share: float = 0.03) -> dict:
        return {
            name: None if self.random.random() < share else value
            for name, value in row.items()
        }

    def rarely(self, default, *alternatives, share: float = 0.08):
        return self.pick(alternatives) if self.random.random() < share else default

    def moment(self):
        return timestamp_at(
            days=self.pick([12, 13, 14, 15]),
            seconds=self.pick([0, 0, 59, 60, 119, 180, 3600]),
            microseconds=self.pick([0, 0, -1, 50_000]),
        )

    def point(self, town) -> dict:
        lat, lng = town[3]
        if lat == 90:
            point = (
                90 - self.rarely(self.random.random() / 500, 0),
                self.random.uniform(-180, 180),
            )
        else:
            point = (
                lat + self.random.gauss(0, 0.001),
                (lng + self.random.gauss(0, 0.001) + 180) % 360 - 180,
            )
        lat, lng = self.rarely(
            point,
            town[3],
            town[3],
            (0.0, 0.0),
            (math.nan, 1.0),
            (91.0, 0.0),
            (1.0, math.inf),
            share=0.15,
        )
        return {"lat": lat, "lng": 0.0 if lat == 90 else lng}

    def place(self) -> dict:
        town = self.pick(TOWNS)
        house_number = self.rarely(
            f"{self.random.randint(1, 4)} ", "", "2b ", "1234567890 ", "007 "
        )
        address1 = self.rarely(
            house_number + self.pick(STREETS) + self.pick(SUFFIXES),
            "",
            " , .",
            "3",
            "St",
            share=0.04,
        )
        fields = {
            "address1": address1,
            "city": self.rarely(town[0], "", "Al\r\ndby"),
            "state": town[1],
            "country": "VLD",
        }
        return self.holes(
            fields
            | {"zip": self.rarely(town[2], f" {town[2]}\t", "")}
            | self.point(town),
            0.02,
        )

    def address(self, places: list[dict]) -> dict:
        place = self.rarely(
            self.pick(places), self.place(), self.place(), places[0], share=0.6
        )
        line = place["address1"] or ""
        zip_code = place["zip"] or ""
        noisy_variants = [
            line.upper(),
            f"\t{line},",
            line.replace(" ", "\xa0"),
            f"{line} Apt 4",
            f"{line} #2",
            f"{line} # Road",
            line[:-1],
        ]
        address = {
            "address1": self.rarely(line, *noisy_variants, share=0.3),
            "address2": self.pick(
                [
                    "",
                    "",
                    "Apt. 2",
                    "apt 2",
                    place["city"],
                    'say "hi", twice',
                    "back\\",
                    "two\r\nlines",
                ]
            ),
            "city": self.rarely(place["city"], "", " "),
            "state": self.rarely(place["state"], "", " qa."),
            "zip": self.rarely(
                zip_code,
                zip_code.lstrip("0"),
                f"{zip_code}-1234",
                f"{zip_code}1234",
                "12",
            ),
            "country": place["country"],
        }
        return self.holes(address, self.rarely(0.02, 1, share=0.01))

    def csv_line(self, values) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.rarely(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        ).writerow(values)
        return buffer.getvalue().replace("\r\n", "")

    def damaged(self, line: str, share: float) -> str:
        return self.rarely(
            line,
            "",
            "",
            "   ",
            ",,,,,,",
            line[:12],
            f'"{line}',
            f'{line},"open',
            f'"a"b{line}',
            '"',
            share=share,
        )

    def body(self) -> str | None:
        point = {
            name: value
            for name, value in self.point(self.pick(TOWNS)).items()
            if math.isfinite(value)
        }
        point = self.rarely(
            point,
            None,
            {"lat": "40.5", "lng": 1},
            {"lat": True, "lng": 1},
            {"lat": 40, "lng": -43},
            [1, 2],
        )
        first_result = self.rarely(
            {"place": 'Élm "St"', "point": point}, {"point": point}, None
        )
        response = json.dumps(
            {
                "status": "ok",
                "results": [first_result, {"point": {"lat": 1.5, "lng": 2.5}}],
                "more": {},
            }
        )
        failures = ['{"status": "not_found"}'] * 4 + [
            '{"status": "OK"}',
            '{"status": "denied"}',
            '{"status": 200}',
            '{"status": "ok"}',
        ]
        return self.rarely(
            response,
            *failures,
            None,
            "",
            "null",
            response[:-1],
            f"{response} x",
            f"[{response}]",
            "<html>",
            share=0.35,
        )


def _generate_gazetteer_tables(gen: _TestDataGenerator, places: list[dict]) -> dict:
    changed_ids = (
        [place["place_id"] for place in places[:60]]
        + [places[0]["place_id"]] * 25
        + list(range(9000, 9010))
    )
    changes = [
        gen.rarely(gen.place(), places[0], *places[:60], share=0.5)
        | {
            "change_id": change_id,
            "place_id": gen.pick(changed_ids),
            "change_kind": gen.pick(
                [
                    "upsert",
                    "upsert",
                    "upsert",
                    "merge",
                    "merge",
                    "merge",
                    "delete",
                    "UPSERT",
                ]
            ),
            "merged_into": gen.rarely(gen.pick(changed_ids), None, 9999),
            "changed_at": gen.moment(),
        }
        for change_id in gen.ids(160)
    ]
    for offset, (source, target) in enumerate(
        [(9100, 9101), (9101, 9100), (9102, 9100), (9103, 9103)]
    ):
        changes.append(
            {
                "change_id": 500 + offset,
                "place_id": source,
                "change_kind": "merge",
                "merged_into": target,
                "changed_at": timestamp_at(days=1),
            }
        )

    segments = []
    for segment_id in gen.ids(150):
        town = gen.pick(TOWNS)
        endpoints = {
            f"{end}_{axis}": value
            for end in ("from", "to")
            for axis, value in gen.point(town).items()
        }
        house_numbers = {
            name: gen.rarely(gen.random.randint(0, 8), -(2**31), 2**31 - 1)
            for name in ("from_number", "to_number")
        }
        street = {
            "street": gen.pick(STREETS) + gen.pick(SUFFIXES),
            "zip": gen.rarely(town[2], f" {town[2]}", ""),
        }
        segments.append(
            {"segment_id": segment_id}
            | gen.holes(street | house_numbers | endpoints, 0.02)
        )

    def build_polygon(lat: float, lng: float, size: float) -> list[dict]:
        vertex_offsets = [(-1, -1.1), (-0.9, 1), (1, 1.2), (0.03, 0.1), (1.1, -1)]
        return [
            {"lat": lat + north * size, "lng": lng + east * size}
            for north, east in vertex_offsets
        ]

    areas = [
        ("01001", "Aldby", "QA", "VLD", build_polygon(40.5, -43.25, 0.0015)),
        ("00999", "Over", "QA", "VLD", build_polygon(40.501, -43.2503, 0.0007)[::-1]),
        ("25158", "Port Éd", None, "VLD", build_polygon(-16.5, 179.9, 3)),
        ("99999", None, None, None, build_polygon(20, -20, 30)),
        ("00777", "Top", "QA", "VLD", None),
        ("00001", "Line", "QA", "VLD", build_polygon(40.5, -43.25, 1)[:2]),
        ("00002", "Hole", "QA", "VLD", [*build_polygon(40.5, -43.25, 1), None]),
        (
            "00003",
            "Blur",
            "QA",
            "VLD",
            [*build_polygon(40.5, -43.25, 1), {"lat": math.nan, "lng": 0.0}],
        ),
    ]
    return {
        "gazetteer": places,
        "gazetteer_changes": changes + changes[:15],
        "street_segments": segments,
        "postal_areas": areas,
    }


def _generate_record_tables(gen: _TestDataGenerator, places: list[dict]) -> dict:
    records = []
    for record_id in gen.ids(600):
        submitted_at = gen.moment()
        delay = timedelta(days=gen.pick([0, 0, 0, 1, 2]), microseconds=gen.pick([0, 1]))
        timestamps = {"submitted_at": submitted_at, "received_at": submitted_at + delay}
        records.append(
            {"record_id": record_id, "username": gen.pick([*USERNAMES, None])}
            | gen.address(places)
            | timestamps
        )

    valid_place = next(place for place in places if is_usable(place))
    records.append(records[0] | valid_place | {"record_id": -1000})

    requests = []
    for request_id in gen.ids(400):
        record = gen.rarely(gen.pick(records), records[0], share=0.2)
        query = "{}, {} {} {} {}".format(
            *(record[field] or "" for field in ADDRESS_FIELDS if field != "address2")
        )
        requests.append(
            (
                request_id,
                gen.pick([1, 1, 1, 2, 3, -4]),
                gen.rarely(record["record_id"], None, 7777),
                gen.rarely(query, " ,  ", " ".join(reversed(query.split()))),
                gen.moment(),
                gen.pick([None, 0, 1, 950, 2**31 - 1]),
                gen.body(),
            )
        )

    pairs = [
        (gen.pick(records)["record_id"], gen.pick(places)["place_id"])
        for _ in range(300)
    ] + [(7777, 0), (0, 7777)]
    reviews = [
        (review_id, *gen.pick(pairs), gen.pick([True, True, False, None]))
        for review_id in gen.ids(600)
    ]
    return {
        "address_records": records,
        "lookup_responses": requests + requests[:30] * 2,
        "match_reviews": reviews,
    }


def _generate_file_tables(gen: _TestDataGenerator, places: list[dict]) -> dict:
    lines = []
    for file_id, num_lines, corruption_rate in [
        (-1, 200, 0.2),
        (0, 1, 1),
        (7, 60, 0.05),
        *((file_id, 4, 0.1) for file_id in range(10, 20)),
    ]:
        for line_no in gen.ids(num_lines):
            line = gen.csv_line(
                [
                    gen.pick(USERNAMES),
                    *gen.address(places).values(),
                    *gen.pick([[], ["", "", ""]]),
                ]
            )
            lines.append(
                (
                    file_id,
                    line_no * 1000,
                    gen.damaged(line, corruption_rate),
                    gen.moment(),
                )
            )
    lines.append((99, 1, "", gen.moment()))

    roster = []
    for member_id in gen.ids(400):
        member = {
            "username": gen.pick(USERNAMES),
            "first_name": gen.pick(NAMES),
            "last_name": gen.pick(NAMES),
            "password": gen.pick(["dummy", 'du"m,my\n']),
            "flag": gen.pick([True, False]),
            "email": gen.rarely(
                "a@b.invalid",
                "",
                "@b",
                "a@",
                "a@@b",
                "a b@c",
                "a@b\n",
                "a\xa0@b",
                share=0.2,
            ),
        }
        roster.append({"member_id": member_id} | gen.holes(member))

    addresses = (
        gen.csv_line([*gen.address(places).values(), "", "", ""]) for _ in range(60)
    )
    return {
        "address_lines": lines,
        "member_roster": roster,
        "name_pool": [
            (
                idx,
                gen.pick(["", " ", "\t", "\xa0"])
                + gen.pick(NAMES)
                + gen.pick(["", "\x0b\x0c"]),
            )
            for idx in gen.ids(30)
        ],
        "address_pool": [
            (idx, gen.pick(["", " "]) + gen.damaged(line, 0.2))
            for idx, line in zip(gen.ids(60), addresses)
        ],
    }


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    gen = _TestDataGenerator(seed)
    places = [{"place_id": place_id} | gen.place() for place_id in gen.ids(260)]
    for name, rows in (
        _generate_gazetteer_tables(gen, places)
        | _generate_record_tables(gen, places)
        | _generate_file_tables(gen, places)
    ).items():
        pq.write_table(
            create_arrow_table(TABLE_SCHEMAS[name], rows),
            output_dir / f"{name}.parquet",
        )
