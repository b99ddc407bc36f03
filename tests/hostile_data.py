"""Generate a small adversarial dataset of edge cases. All values are synthetic test data.

Values are sampled from short lists to produce duplicate keys, tied timestamps and timestamps
exactly on thresholds. The data is skewed towards one host, one source and one indicator.
"""

import json
import random
from datetime import timedelta

from tests.support import timestamp_at

HOT_ADDRESS = "203.0.113.7"
ADDRESSES = [HOT_ADDRESS] * 8 + [f"10.0.0.{n}" for n in range(1, 9)]
EDGE_CASE_ADDRESSES = [
    "240.1.2.0",
    "240.1.2.255",
    "240.1.3.0",
    "10.0.0.01",
    "300.1.1.1",
    "",
    "a=b",
]
HOSTS = ["gw"] * 6 + ["GW", "web", "db", "é", "𝔁", "ｚ", " gw", "", None]
USERS = ["root"] * 3 + ["ann", "Ann", "bo", "ü", ""]
DOMAIN_NAMES = [
    "bad.test",
    "x.bad.test",
    "A.X.Bad.Test.",
    "xbad.test",
    "bad.test..",
    ".",
    "ok",
    "a..b",
]
HASHES = ["ab12", "AB12", "cd34", "ef56", "0000", "1111", ""]
ACTIONS = [
    "login_ok",
    "login_failed",
    "login_failed",
    "session_open",
    "session_close",
    "conn_allow",
    "conn_deny",
    "dns_query",
    "http_get",
    "file_exec",
    "LOGIN_OK",
    "conn_denyx",
]
FREE_TEXT = [
    None,
    "",
    " ",
    'say "hi",\r\nthen\\',
    "\ufeffa\0b\r",
    "xsrc=1 login_ok",
    "<*> job 7",
]
TIMESTAMP_STRINGS = [
    None,
    "",
    "soon",
    "2024-02-30 00:00:00",
    "2024-03-10",
    " 2024-03-10 02:30:00",
    "2024-03-10 02:30:00\n",
    "2024-03-10T02:30:00.1234567",
    "2024-03-10 24:00:00",
]
ATTRIBUTE_VALUES = [
    *ADDRESSES,
    *DOMAIN_NAMES,
    *HASHES,
    f" {HOT_ADDRESS} ",
    "240.1.2.9/24",
    "240.1.2.0/25",
    "0.0.0.0/0",
    "10.0.0.4/32",
    "10.0.0.0/08",
    "HxXp://A[.]b/X",
    "a|10.0.0.1|c",
    None,
    "\tok",
]
ATTRIBUTE_TYPES = [
    "ip-src",
    "ip-dst",
    "ip-dst",
    "domain",
    "hostname",
    "url",
    "sha256",
    "md5",
    "text",
    None,
    "domain|ip",
    "ip-dst|port",
    "md5|sha256",
    "IP-SRC",
]
FLAGS = [True, True, True, False, None]
JSON_FLAGS = [True, True, False, None, "true", 1, [], {"a": 1}]
MALFORMED_BODIES = [
    None,
    "",
    " \r\n",
    "null",
    "7",
    "[]",
    "{}",
    "{'records': []}",
    "<html>",
    '{"records": [{}]',
    '{"records": [{}]} x',
    '{"records": []},{}',
    '{"records": {}}',
    '{"Records": [{}]}',
    '{"records": []}',
    '{"Event": {"id": null}}',
    '{"Event": 3}',
    '[{"Event": {"id": "1"}}]',
    '{"Feed": {"id": "1"}}',
    '{"Event": {"id": "1"}}}',
]
DOMAIN_INDICATORS = [
    dict(
        attribute_id=name,
        attribute_type="domain",
        attribute_to_ids=True,
        attribute_value=name,
    )
    for name in (" BAD.test. ", "x.bad.test", ".b", "test..")
]


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    return _AdversarialDataGenerator(seed).tables()


class _AdversarialDataGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        stored_logs = [self.log_line() for _ in range(2500)] + self.planted_lines()
        stored_logs += self.sample(stored_logs, 300)
        messages = [self.message(n) for n in range(150)]
        return {
            "syslog_stored": stored_logs,
            "syslog_exports": [
                self.export_line(n, stored_logs)
                for n in self.sample(range(-9, 900), 400)
            ],
            "export_files": [self.text_file(n) for n in range(4)],
            "feed_responses": [self.response(n, self.feed_list()) for n in range(40)],
            "event_responses": [
                self.response(n, self.event_document()) for n in range(120)
            ],
            "intel_events": [self.stored_event(n) for n in range(70)],
            "intel_attributes": [self.stored_attribute(n) for n in range(400)]
            + DOMAIN_INDICATORS,
            "intel_feeds": [{"id": str(n), "name": f"feed {n}"} for n in range(3)],
            "intel_orgs": [{"id": str(n), "name": f"owner {n}"} for n in (1, 2, 8)],
            "intel_orgcs": [{"id": str(n), "name": f"creator {n}"} for n in (2, 3, 9)],
            "hub_messages": self.sample(messages, 150) + self.sample(messages, 40),
        }

    def maybe(self, value):
        return None if self.random() < 0.07 else value

    def some(self, values, max_size: int) -> list:
        return self.choices(values, k=self.randint(0, max_size))

    def identifier(self, upper_bound: int) -> str | None:
        return self.maybe(
            str(
                self.choice(
                    [1, self.randrange(upper_bound), self.randrange(upper_bound)]
                )
            )
        )

    def time(self):
        day_offset = self.choice([0, 0, 0, 0, 1, 2, 5, 6, 13, -3]) * 86400
        return timestamp_at(
            day_offset
            + self.choice([0, 0, 7200, 43200])
            + self.randrange(14) * 300
            + self.jolt()
        )

    def jolt(self) -> float:
        return self.choice([0, 0, 0, 0, 1, 0.000001, 0.5])

    def time_text(self) -> str | None:
        if self.random() < 0.15:
            return self.choice(TIMESTAMP_STRINGS)
        tz_suffix = self.choice(["", "", "Z", "+04:00", "-00:30"])
        return self.time().isoformat(self.choice(" T")) + tz_suffix

    def log_message(self) -> str | None:
        if self.random() < 0.1:
            return self.choice(FREE_TEXT)
        fields = {
            "user": USERS,
            "session": ["1", "1", "2"],
            "src": ADDRESSES * 2 + EDGE_CASE_ADDRESSES,
            "dst": ADDRESSES * 2 + EDGE_CASE_ADDRESSES,
            "dport": ["22", "022", "65535", "65536", "-1", "x", "٣"],
            "bytes": ["0", "15", "999999999999", "1000000000000", "1.5"],
            "name": DOMAIN_NAMES,
            "url": ["http://a.b/x?q=1", "bad.test"],
            "path": ["/a", "/B"],
            "sha256": [*HASHES, f"r{self.randrange(40)}"],
        }
        pairs = [
            f"{name}={self.choice(fields[name])}"
            for name in self.choices(list(fields), k=22)
        ]
        separator = self.choice([" ", " ", " ", "  ", "\t", "\r\n", "\xa0"])
        return self.choice(["", "", " \n"]) + separator.join(
            [self.choice(ACTIONS), *pairs]
        )

    def log_line(self, **overrides) -> dict:
        return {
            "record_id": self.maybe(
                self.choice([7, self.randrange(900), self.randrange(900)])
            ),
            "timegenerated_utc": self.maybe(self.time()),
            "eventtime_utc": self.maybe(self.time()),
            "computer": self.choice(HOSTS),
            "hostip": self.maybe(self.choice(ADDRESSES[7:] + EDGE_CASE_ADDRESSES)),
            "facility": self.choice(["auth", "kern", "Kern", "", None]),
            "severity_level": self.choice(
                ["err", "ERR", "warning", "info", " err", "", None]
            ),
            "processname": self.choice(["a", "b", None]),
            "processid": self.maybe(self.randrange(4)),
            "duration_ms": self.choice(
                [None, 0.0, 1.5, -2.0, float("inf"), float("nan")]
            ),
            "syslogmessage": self.log_message(),
            **overrides,
        }

    def planted_lines(self) -> list[dict]:
        """Generate logs for a port scan, two beacons, brute-force logins and a long login chain."""

        def build_log(seconds: float, message: str, **overrides) -> dict:
            event_time = timestamp_at(seconds)
            return self.log_line(
                eventtime_utc=event_time,
                computer="gw",
                syslogmessage=message,
                **overrides,
            )

        logs = [
            build_log(7200 + n, f"conn_deny src=s dport={n} dst={n % 19}")
            for n in range(20)
        ]
        logs += [build_log(n * 1700.1, "conn_allow dst=steady") for n in range(10)]
        logs += [
            build_log(n * 900 + self.randrange(30), "conn_allow dst=shaky")
            for n in range(40)
        ]
        for action in ["login_failed"] * 70 + ["login_ok"] * 30:
            seconds = 7200 + self.randrange(30) * 150 + self.jolt()
            logs.append(
                build_log(seconds, f"{action} src=guesser user={self.choice(USERS)}")
            )
        hops = [HOT_ADDRESS, *(f"10.1.0.{n}" for n in range(14))]
        chain = enumerate(zip(hops, hops[1:]))
        return logs + [
            build_log(min(n, 12), f"login_ok src={src}", hostip=dst)
            for n, (src, dst) in chain
        ]

    def export_line(self, line_id: int, stored_logs: list[dict]) -> dict:
        row = {
            **self.choice(stored_logs),
            "line_id": line_id,
            "export_no": self.choice([-1, 2, 10]),
        }
        for prefix in ("timegenerated", "eventtime"):
            utc_time = row[f"{prefix}_utc"]
            local_time = utc_time and str(utc_time + timedelta(hours=4))
            row[f"{prefix}_local"] = (
                local_time if self.random() < 0.7 else self.time_text()
            )
        return {**row, "record_id": 5000 + line_id % 9} if self.random() < 0.1 else row

    def text_file(self, file_id: int) -> dict:
        def generate_line() -> str:
            priority = self.choice(["0", "007", "191", "192", "1000", ""])
            pid = self.choice(["-", "12", "1234567890", ""])
            host = self.choice(["-", "gw"])
            suffix = self.choice(["", " ", " a  b\r", "  - - x"])
            return f"<{priority}>1 {self.time_text()} {host} p {pid} - -{suffix}"

        lines = [
            self.choice([generate_line(), generate_line(), "", "junk"])
            for _ in range(file_id * 60)
        ]
        content = "\n".join(lines).encode()
        return {
            "file_id": file_id,
            "file_name": f"{file_id}.TxT",
            "landed_at": self.time(),
            "content": content,
        }

    def body(self, document) -> str | None:
        if self.random() < 0.25:
            return self.choice(MALFORMED_BODIES)
        return json.dumps(document, indent=self.choice([None, 1]), ensure_ascii=False)

    def members(self, **fields) -> dict:
        return {name: value for name, value in fields.items() if self.random() > 0.06}

    def elements(self, factory, max_size: int):
        if self.random() < 0.08:
            return self.choice([None, "none", {"id": "1"}])
        invalid_values = [None, 3, "x", [], [{"id": "2"}]]
        count = self.randint(0, max_size)
        return [
            factory() if self.random() > 0.05 else self.choice(invalid_values)
            for _ in range(count)
        ]

    def response(self, response_id: int, document) -> dict:
        return {
            "response_id": response_id,
            "fetched_at": self.time(),
            "body": self.body(document),
        }

    def feed(self) -> dict:
        return self.members(
            id=self.identifier(7),
            name=self.choice(["a", " b ", 5, True, {"k": [1]}]),
            enabled=self.choice(JSON_FLAGS),
            lookup_visible=self.choice(JSON_FLAGS),
            event_uuids=self.choice([[], ["u", "u", None], "u", None]),
            url="u",
        )

    def feed_list(self):
        return self.elements(lambda: self.members(Feed=self.feed()), 6)

    def attribute(self) -> dict:
        return self.members(
            id=self.choice([self.identifier(12), self.identifier(999), 5]),
            to_ids=self.choice([True] * 9 + JSON_FLAGS),
            deleted=self.choice([False] * 15 + JSON_FLAGS),
            value=self.choice(["STEADY "] * 4 + ["shaky", "s", HOT_ADDRESS, "", None]),
            type="text",
        )

    def event_document(self) -> dict:
        def generate_org():
            org = self.members(
                id=self.identifier(5), local=self.choice(JSON_FLAGS), name=self.random()
            )
            return self.choice([org, org, org, None, "org", [org]])

        def generate_object() -> dict:
            return self.members(
                id="9", Attribute=self.elements(self.attribute, 3), name="file"
            )

        event = self.members(
            id=self.identifier(90),
            published=self.choice(JSON_FLAGS),
            Feed=self.elements(self.feed, 3),
            Org=generate_org(),
            Attribute=self.elements(self.attribute, 8),
            Object=self.elements(generate_object, 3),
            Orgc=generate_org(),
            timestamp=self.randrange(9),
            date="2024-03-10",
            Info="wrong case",
        )
        return {"Event": event}

    def stored_event(self, event_id: int) -> dict:
        timestamps = [
            "0",
            "1710037800",
            "0000000001",
            "1710000000",
            "17100378000",
            "-5",
            "1e3",
            None,
        ]
        no_parent = ["", "x", None]
        parent_uuid = f"u{event_id - 1}" if event_id > 38 else f"u{self.randrange(40)}"
        return {
            "id": str(event_id),
            "org_id": self.identifier(5),
            "orgc_id": self.identifier(5),
            "feed_id": self.maybe(self.some(["0", "1", "2", "7", None], 4)),
            "event_date": self.choice(
                ["2024-03-10", "2024-03-11", "2023-02-29", "2024-3-1", None]
            ),
            "threat_level_id": self.choice(["1", "2", "3", "10", None]),
            "info": self.choice([" a \t\r\n b ", "", " c", None]),
            "published": self.choice(FLAGS),
            "uuid": f"u{event_id}" if event_id > 8 else self.choice(["u20", "", None]),
            "attribute_count": self.choice(["0", "2", "3", "03", None]),
            "event_timestamp": self.choice(timestamps),
            "publish_timestamp": self.choice(timestamps),
            "disable_correlation": self.choice([False] * 5 + [True, None]),
            "extends_uuid": (
                parent_uuid
                if event_id > 38
                else self.choice([parent_uuid] * 5 + no_parent)
            ),
            "event_creator_email": self.choice(["a@b@C.test", "a@", "none", None]),
        }

    def stored_attribute(self, index: int) -> dict:
        """Generate an attribute row. The first 60 chain events; the rest sample shared values."""
        in_chain = index < 60
        return {
            "attribute_id": str(index),
            "attribute_type": self.choice(ATTRIBUTE_TYPES),
            "attribute_category": self.choice(["Network activity", "network activity"]),
            "attribute_to_ids": self.choice(FLAGS),
            "attribute_event_id": (
                str(69 - index // 2) if in_chain else self.identifier(38)
            ),
            "attribute_deleted": not in_chain
            and self.choice([False] * 5 + [True, None]),
            "attribute_disable_correlation": not in_chain
            and self.choice([False] * 5 + [True, None]),
            "attribute_first_seen": self.maybe(self.time_text()),
            "attribute_last_seen": self.maybe(self.time_text()),
            "attribute_value": (
                f"r{(index + 1) // 2}" if in_chain else self.choice(ATTRIBUTE_VALUES)
            ),
        }

    def record(self) -> dict:
        def generate_string_array():
            return self.choice(
                [self.some(["a", "b", "c", "A", None], 6)] * 8 + [None, "a", {}]
            )

        counts = [0, 2, -1, 2147483647, 2147483648, 1.5, "3", None, [1]]
        other_types = [
            "A B",
            "A_B",
            "a b",
            "../x",
            "checkpoint",
            "é/%",
            "",
            None,
            "unknown",
            7,
        ]
        other_types += ["__HIVE_DEFAULT_PARTITION__", "long" * 80, "_hidden", "007"]
        details = self.members(
            alertsCount=self.choice(counts),
            tactics=generate_string_array(),
            techniques=generate_string_array(),
        )
        known_types = ["ThreatIntelligenceIndicator"] * 25 + ["SecurityIncident"] * 15
        return self.members(
            AdditionalData=self.choice(
                [{**details, "commentsCount": 1}] * 8 + [None, [1], "x"]
            ),
            Active=self.choice([True] * 5 + JSON_FLAGS),
            ConfidenceScore=self.choice([1, 2.5, None, "NaN", "7", True]),
            Owner=self.choice(
                [{"email": "A@x"}, {"email": "a@x", "x": 1}, {}, None, "me", []]
            ),
            Type=self.choice(known_types + other_types),
            TenantId=self.choice(["t", "t", "T", None]),
            TimeGenerated=self.choice([self.time_text()] * 20 + [1710037800]),
            ExternalIndicatorId=self.identifier(30),
            ThreatType=self.choice(["Botnet", "botnet", "C2", "", None]),
            Tags=self.choice(
                ['["a", "A", "", null, "b"]', ["c"], "[]", "a, b", '["a"] x', '"a"']
            ),
            NetworkSourceIP=self.choice(
                [*ADDRESSES, f" {HOT_ADDRESS}", "", None, None]
            ),
            DomainName=self.choice([*DOMAIN_NAMES, None]),
            **{self.choice(["url", "Url", "Extra", ""]): None},
        )

    def message(self, offset: int) -> dict:
        sequence = self.choice(
            [str(offset * 3 // 2)] * 8 + [f"0{offset}", f"x{offset}"]
        )
        return {
            "body": self.body({"records": self.elements(self.record, 12)}),
            "partition_id": self.choice(["0", "0", "2", "10"]),
            "message_offset": str(offset),
            "sequence_number": self.choice([sequence] * 9 + [f"{offset + 1}000000"]),
            "enqueued_time": self.time(),
            "properties": self.choice(
                [{"region": "east"}, {"region": None, "schema": "1"}, {}, None]
            ),
        }
