"""Generate a dataset with a high rate of edge cases. All data, including the corrupted text, is synthetic.

Values are sampled from short lists so that ties, duplicates and exact threshold values are common.
"""

import json
from datetime import datetime
from pathlib import Path
from random import Random

from tests.builders import (
    answer,
    timestamp_at,
    make_api_call,
    make_registry_entry,
    format_poll_time,
    make_reading,
    record,
    make_uuid,
    write_dataset,
)
from zonewatt.schemas import FUELS, MEASURES, POLL_TIME, TOTAL_FIELDS

INT_MAX = 2**31 - 1
ZONES = ["AA"] * 6 + [
    "BB",
    "BB",
    "CC",
    "CC",
    "DD",
    "aa",
    "AA ",
    "007",
    "Zö/ne=1",
    "\t",
    "\U0001f50c",
    "Ａ",
]
BLANK_ZONES = [None, "", "  "]
POWER_VALUES = [
    0,
    0,
    1,
    5,
    10,
    11,
    20,
    75,
    95,
    100,
    100,
    105,
    106,
    125,
    1000,
    1010,
    -1,
    -100,
]
INT_BOUNDARIES = [INT_MAX, -INT_MAX - 1]
INVALID_INTS = [1.5, 2.0, "7", "", INT_MAX + 1, 10**25, True, [1], {"zone": "ZZ"}]
INVALID_MAPS = [
    [],
    "",
    '{"wind": 1}',
    3,
    *({"wind": 1, "other": value} for value in INVALID_INTS),
]
INVALID_POLL_TIMES = [
    None,
    "",
    "soon",
    "2024-02-30 10:00:00",
    "2024-03-04T10:00:00",
    "2024-3-4 10:00:00",
]
INVALID_POLL_TIMES += [
    "2024-03-04 24:00:00",
    "2024-03-04 10:00:00\n",
    " 2024-03-04 10:00:00",
    "2024-03-04 10:00:00.5",
]
INVALID_SNAPSHOT_TIMES = [
    None,
    "2024/03/04T01h",
    "2024-03-04T01:00:00Z",
    "2024-02-30T01:00:00.000Z",
]
INVALID_IDS = [
    None,
    "",
    "17",
    make_uuid(1) + "\n",
    make_uuid(1).replace("-", ""),
    make_uuid(1).replace("a", "g"),
]
NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "plain text",
    "[]",
    '[{"zone": "AA"}]',
    "<html></html>",
]
FIELD_EDGE_CASES = {
    "zone": [*BLANK_ZONES, 12, True, {"a": [1]}],
    "datetime": [
        *INVALID_SNAPSHOT_TIMES,
        "2024-03-04T01:30:00.250Z",
        "1582-10-10T00:00:00.001Z",
    ],
    "updatedAt": [None, "later"],
    "isEstimated": ["true", 1, None],
    "powerConsumptionTotal": [None, *INVALID_INTS],
    "renewablePercentage": [None, INT_MAX, *INVALID_INTS],
    "powerConsumptionBreakdown": [None, {}, {"Wind": 5}, *INVALID_MAPS],
    "powerImportBreakdown": [None, [1], {"BB": 0.5}],
    "ZONE": ["BB"],
    "note": ['a "quoted" \\ text, {with} [brackets]: ⚡', {"id": [None, 1.25]}, 1e30],
}
METADATA_EDGE_CASES = {
    "id": [*INVALID_IDS, 5],
    "GetDataDateTime": [
        *INVALID_POLL_TIMES,
        "1582-10-10 00:00:00",
        "1969-12-31 23:59:59",
        "9999-12-30 23:59:59",
    ],
    "zoneid": [
        None,
        3,
        -3,
        "-3",
        "007",
        "+3",
        " 3",
        "3\n",
        "3.0",
        3.0,
        "tbd",
        "٣",
        str(INT_MAX + 1),
        [3],
    ],
}


class EdgeCaseGenerator:
    """Generate rows from a single seeded RNG so that failures are reproducible."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def time(self) -> datetime:
        hour = self.pick([0, 1, 2, 3, 4, 5, 6, 8, 10, 16, 22, 23])
        second = self.pick([0, 0, 0, 0, 0.5, 1, 59.999999, 60, 1800, 3599])
        return timestamp_at(
            hour, days=self.pick([0, 0, 1, 1, 2, 5, 6, 7, 8]), seconds=second
        )

    def figure(self) -> int:
        return self.pick(INT_BOUNDARIES if self.sometimes(0.01) else POWER_VALUES)

    def figures(self, names: list[str]) -> dict[str, int | None]:
        return {name: None if self.sometimes(0.05) else self.figure() for name in names}

    def with_faults(self, fields: dict, edge_cases: dict[str, list]) -> dict:
        for name, values in edge_cases.items():
            if self.sometimes(0.03):
                fields[name] = self.pick(values)
            elif self.sometimes(0.005):
                fields.pop(name, None)
        return fields

    def answer(self, zone: str, time: datetime) -> dict:
        fields = answer(
            zone,
            time,
            powerConsumptionBreakdown=self.figures(
                self.random.sample([*FUELS, "storage"], 9)
            ),
            powerProductionBreakdown=self.figures(
                self.random.sample([*FUELS, "storage"], 10)
            ),
            powerImportBreakdown=self.figures(
                self.random.sample([*ZONES, "", "FAR"], 3)
            ),
            powerExportBreakdown=self.figures(self.random.sample(ZONES, 2)),
            fossilFreePercentage=self.pick([0, 50, 60, 100]),
            renewablePercentage=self.pick([0, 49, 50, 51]),
            isEstimated=self.sometimes(0.4),
            estimationMethod=self.pick([None, "trend", "profile"]),
            **self.figures(list(TOTAL_FIELDS.values())),
        )
        return self.with_faults(fields, FIELD_EDGE_CASES)

    def text(self, fields: dict) -> str | None:
        payload = json.dumps(
            fields, indent=self.pick([None, 1]), ensure_ascii=self.sometimes(0.5)
        )
        if self.sometimes(0.06):
            truncated = payload[: self.random.randrange(len(payload))]
            return self.pick(
                [
                    self.pick(NON_OBJECT_PAYLOADS),
                    truncated,
                    payload + " x",
                    payload + payload,
                    f" {payload}\r\n",
                ]
            )
        return payload

    def records(self, count: int) -> list[dict]:
        records = []
        fields = {}
        offsets = {0: 0, 1: 65_000, 7: 2**32}
        for _ in range(count):
            if not fields or self.sometimes(0.8):
                time = self.time()
                fields = self.answer(self.pick(ZONES), time)
            poll_id = make_uuid(self.random.randrange(count))
            metadata = {
                "GetDataDateTime": format_poll_time(time),
                "id": self.pick([poll_id, poll_id.upper()]),
                "zoneid": "2",
            }
            value = self.text(fields | self.with_faults(metadata, METADATA_EDGE_CASES))
            if records and self.sometimes(0.1):
                value = self.pick(
                    [self.pick(records)["msg_value"]] * 9 + [b"\x8b\xad\xff"]
                )
            partition = self.pick(list(offsets))
            offsets[partition] += self.pick([1] * 30 + [2, 9, 70_000])
            delay = (
                timestamp_at(self.pick([0, 0, 0, 1, 1.01, 2, 2.01, -2, -2.01, 70]))
                - timestamp_at()
            )
            records.append(
                record(
                    offsets[partition],
                    value,
                    time.replace(microsecond=0) + delay,
                    partition,
                )
            )
        return records

    def readings(self, count: int) -> list[dict]:
        stuck_measures = self.figures(list(MEASURES))
        readings = []
        for index in range(count // 2, count // 2 + count):
            zone = self.pick(BLANK_ZONES if self.sometimes(0.03) else ZONES)
            time = None if self.sometimes(0.02) else self.time()
            measures = (
                stuck_measures
                if zone == "BB" and self.sometimes(0.85)
                else self.figures(list(MEASURES))
            )
            readings.append(
                make_reading(
                    index, zone, time, zoneid=self.pick([None, 0, 0, 4]), **measures
                )
            )
        return readings

    def archive(self, readings: list[dict]) -> list[dict]:
        rows = []
        for reading in readings:
            row = reading | {name: reading[name] or 0 for name in ["zoneid", *MEASURES]}
            row[POLL_TIME] = (
                self.pick(INVALID_POLL_TIMES)
                if self.sometimes(0.1)
                else format_poll_time(self.time())
            )
            for _ in range(self.pick([1, 1, 2, 3])):
                overrides = self.pick(
                    [
                        {},
                        {},
                        {"id": row["id"].upper()},
                        {"cons_wind": 7},
                        {"id": self.pick(INVALID_IDS)},
                    ]
                )
                rows.append(row | overrides)
        return rows

    def stale_copy(self, readings: list[dict]) -> list[dict]:
        overrides = [
            {},
            {},
            {"zone": None},
            {"zoneid": 0, "cons_gas": None},
            {POLL_TIME: timestamp_at(1)},
            {"prod_oil": 2**40},
        ]
        return [reading | self.pick(overrides) for reading in readings]

    def calls(self, count: int) -> list[dict]:
        calls = []
        for request_id in self.random.sample(range(count), count):
            zone, time = self.pick(ZONES), self.time()
            body = self.text(
                self.with_faults(self.answer(zone, time), METADATA_EDGE_CASES)
            )
            status = self.pick(
                [200] * 15 + [None, 199, 204, 299, 300, 401, 403, 429, 503]
            )
            calls.append(make_api_call(request_id, zone, body, status, time))
        return calls


def registry() -> list[dict]:
    entries = [
        ("9", "AA"),
        ("10", "AA"),
        ("2", "BB"),
        ("2", "BB"),
        ("0", "CC"),
        ("tbd", "DD"),
        ("05", "007"),
    ]
    entries += [
        ("5", "NEVER"),
        (None, "aa"),
        ("1234567890", "AA "),
        ("-1", "\t"),
        ("6", "Zö/ne=1"),
        ("7", "ZÖ/NE=1"),
    ]
    entries += [("8", None), ("11", " "), ("12\n", "Ａ")]
    malformed_entries = [
        make_registry_entry("13", "EE", ""),
        make_registry_entry("14", "FF", None),
        {"id": "15"},
        {"headers": {"zone": "GG"}},
        {},
    ]
    return [
        make_registry_entry(entry_id, zone) for entry_id, zone in entries
    ] + malformed_entries


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    """Write all six tables to `output_dir` and return its path."""
    generator = EdgeCaseGenerator(seed)
    readings = generator.readings(1600)
    return write_dataset(
        output_dir,
        zone_registry=registry(),
        api_responses=generator.calls(500),
        topic_records=generator.records(2000),
        live_readings=readings[200:],
        archive_readings=generator.archive(readings[:400]),
        warehouse_readings=generator.stale_copy(readings[100:600]),
    )
