"""A small dataset in which nearly every row is a boundary case or malformed.

All names, email addresses, payloads and log lines are synthetic.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import product

from lapsewatch.functions.expiry import DAY
from lapsewatch.queries import DRY_RUN_AS_OF as NOW
from lapsewatch.sources import tables

_random = random.Random(7)
_pick = _random.choice
BIG = 2**59
RUNS = [NOW - 9 * DAY, NOW - 7 * DAY, NOW - 2 * DAY, NOW - DAY, NOW - DAY + 3600, NOW]


def _timestamp(seconds: int, micros: int = 0) -> datetime:
    return datetime.fromtimestamp(seconds, timezone.utc) + timedelta(
        microseconds=micros
    )


def _with_duplicates(rows: list) -> list:
    rows = rows + _random.choices(rows, k=len(rows) // 4) + [rows[0]] * 40
    _random.shuffle(rows)
    return rows


def _subscribers() -> list[tuple]:
    boundaries = [
        NOW + day * DAY + offset
        for day in (-7, -1, 0, 1, 2, 3, 4, 32)
        for offset in (-1, 0, 1)
    ]
    expiries = [None, 0, -1, 2**63 - 1, -(2**63), *boundaries]
    names = [
        "plain",
        "Ünï",
        'a "b"',
        "c\\d",
        " pad ",
        "two\nlines",
        "100%s",
        "🦊",
        "Жук",
        "1",
        "{",
    ]
    domains = ["@big.example"] * 9 + [
        "@BIG.example",
        "@mid.example",
        "@mid.example",
        "",
        "@a@b",
    ]
    rare_domains = [
        "@bgi.example",
        "@bid.example",
        "@big.example ",
        "@bíg.example",
        "@",
        "@x.example",
    ]
    rows = []
    for n, (validts, checked, valid) in enumerate(
        product(expiries * 2, *[(False, True)] * 2)
    ):
        domain = rare_domains.pop() if rare_domains and not checked else _pick(domains)
        row_id = n + 1 if n % 3 else BIG + n
        name = f"{_pick(names)}{n}"
        local_part = f"{_pick(names)}.{n}"
        rows.append(
            (row_id, name, validts, n % 5 == 0, checked, valid, local_part + domain)
        )
    return rows


SUBSCRIBERS = _subscribers()


def payload(row: tuple, **overrides) -> str:
    fields = dict(zip(tables.SUBSCRIBERS.columns, row))
    flags = {name: int(fields[name]) for name in ("confirmed", "checked", "valid")}
    return json.dumps({**fields, **flags, **overrides})


def _job_queue() -> list[tuple]:
    jobs = [(_pick(RUNS), payload(_pick(SUBSCRIBERS[:90]))) for _ in range(260)]
    overrides = [
        *({"id": value} for value in ("7", 7.5, 1e3, True, None, 2**63, -5, 999_999)),
        *({"checked": value} for value in ("0", True, 2, 1.0, None, 0, 1)),
        *(
            {"username": value}
            for value in (5, -1.5, True, None, [], {}, "", "5", "true", "[]")
        ),
        *(
            {"email": value}
            for value in (5, False, None, "", "NEW@big.example", "new@big.example")
        ),
        *(
            {"validts": value}
            for value in (None, "5", 1.5, True, [1], {"a": 1}, 2**70, NOW - 5)
        ),
        *({"confirmed": value} for value in (None, "1", True, 7, {"id": 3})),
        {
            "extra": {"id": 0, "list": [1, {"email": None}]},
            "problem": "x",
            "complete": False,
        },
    ]
    jobs += [
        (_pick(RUNS), payload(_pick(SUBSCRIBERS[20:40]), **override))
        for override in overrides
    ]
    valid_json = payload(SUBSCRIBERS[30])
    malformed = [
        None,
        "",
        " ",
        "null",
        "[]",
        "{}",
        "7",
        "ping",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json[:25],
    ]
    malformed += [
        valid_json + "}",
        valid_json + " x",
        valid_json + valid_json,
        valid_json.replace('"', "'"),
        f" {valid_json}\n",
    ]
    malformed += [
        valid_json.replace('"id"', '"ID"'),
        valid_json.replace("}", ', "x": oops}'),
    ]
    jobs += [(RUNS[1], text) for text in malformed] + [
        (NOW - 5 * DAY, "only corrupt jobs")
    ]
    rows = [
        (BIG + n, run, _timestamp(run + n, n), text)
        for n, (run, text) in enumerate(jobs)
    ]
    return _with_duplicates(rows)


def _worker_logs() -> list[tuple]:
    ids = [row[0] for row in SUBSCRIBERS[:30]]
    bodies = [f"#{{id}} {step}" for step in ("processing", "done", "charged")] * 6
    bodies += ["Mailed {email} text: hi text: again", "Checked {email}"] * 4
    bodies += [
        "#{id} stored",
        "#{id} error: a | b",
        "#{id} error: ",
        "#{id} error:",
        "# done",
    ]
    bodies += [
        "#{id} done ",
        "#{id} done\n",
        "#{id} Done",
        "#{id} not done",
        "#007 charged",
        "",
    ]
    bodies += [
        "#1234567890123456789 done",
        "#-1 charged",
        "#٣ done",
        "Checked ",
        "Checked",
    ]
    bodies += [
        "Mailed text: x",
        "Mailed  text: ",
        "Mailed cut",
        "Checked x Mailed y text: z",
    ]
    bodies += ["Worker started", "Worker stopped", "Worker stopped!"]
    undated_lines = [
        "Queue empty",
        "Queue empty ",
        "",
        "Stack trace:",
        "31.12.2023 00:0",
        "#5 done",
    ]
    invalid_times = [
        "31.02.2023 00:00:00",
        "01.12.2023 24:00:00",
        "01.12.2023 00:00:60",
        "1.1.23 0:0",
    ]
    undated_lines += [
        f"{time} | #5 {step}"
        for time in invalid_times
        for step in ("processing", "charged")
    ]
    rows = []
    for run, worker in product(RUNS[:4], range(3)):
        log_file = f"{_timestamp(run):%Y-%m-%d}-worker-{worker}.log"
        logged_at = run
        subscriber_id = ids[0]
        for line_no in range(1, 120):
            logged_at += _pick([0, 0, 1, 5, 20, 59, 60, 61, -3, 200])
            subscriber_id = _pick([subscriber_id] * 4 + [_pick(ids)])
            body = _pick(bodies).format(
                id=subscriber_id, email=_pick(["a@x", "A@x", " a@x", "b\nc"])
            )
            body = "Worker stopped" if line_no == 119 and worker else body
            line = f"{_timestamp(logged_at):%d.%m.%Y %H:%M:%S} | {body}"
            if _random.random() > 0.03:
                rows.append(
                    (log_file, line_no, _pick([line] * 9 + [_pick(undated_lines)]))
                )
    rows += [
        ("2023-03-12-worker-1.log", 1, "12.03.2023 02:30:00 | #1 done"),
        ("short", 1, "x"),
    ]
    rows += [
        ("", 1, "12.03.2023 02:30:00 | #1 charged"),
        ("a/b=c%d:e f.log", 2**62, "Queue empty"),
    ]
    return _with_duplicates(rows)


def _email_verdicts() -> list[tuple]:
    ids = [row[0] for row in SUBSCRIBERS[::2]] + [-9]
    verdicts = [True, False, None]
    return _with_duplicates(
        [
            (n, _pick(ids), _pick(verdicts), _timestamp(NOW - 10, _pick([0, 0, 1])))
            for n in range(300)
        ]
    )


def _delivery_receipts() -> list[tuple]:
    ids = [row[0] for row in SUBSCRIBERS[:100]] + [-9]
    statuses = ["sent", "failed", None, "SENT"]
    rows = []
    for n in range(700):
        run = _pick(RUNS)
        event_time = _timestamp(run + 600 * _pick([0, 1, 2, 50]), _pick([-1, 0, 1]))
        rows.append((n, run, _pick(ids), _pick(statuses), event_time))
    return _with_duplicates([*rows, (700, 0, 1, "sent", _timestamp(-1))])


_AMOUNTS = [
    Decimal(text) for text in ("10.00", "10.00", "5.00", "0", "-5.00", "99999999.99")
]
_ACCOUNTS = [
    (n, _pick(["", "same", " Pad ", 'q"\\', "a,b\r\nc", "🦊"]))
    for n in [*range(60), BIG]
]
_ORDERS = [
    (n, _pick([1, BIG, *range(5, 66)]), _pick(_AMOUNTS), _random.random() < 0.75)
    for n in [*range(1, 400), BIG]
]
_SYSTEMS = ["card", "CARD", "card ", "ALL", "", "Терминал"]
_STATUSES = ["success"] * 12 + ["SUCCESS", "Success", "failed", "PENDING"]
_PAYMENTS = [
    (n, _pick([1, _random.randrange(300), _pick([BIG, 404, *range(300)])]))
    + (_pick(_AMOUNTS), _pick(_SYSTEMS), _pick(_STATUSES))
    for n in _random.sample([*range(-20, 900), *range(BIG, BIG + 300)], 1000)
]
_RAW_AMOUNTS = [
    "1",
    "12.50",
    "007.5",
    "-5.005",
    "0.004999999999999999999999",
    "99999999.994",
] * 3
_RAW_AMOUNTS += ["99999999.995", "9" * 50]
_RAW_AMOUNTS += ["", " 1", "1\n", "1.", ".5", "+1", "1e2", "1,5", "١", None]
_RAW_FLAGS = ["0", "1"] * 6 + ["", "true", "1 ", "01", None]


def _subscriber_imports() -> list[tuple]:
    existing_rows = SUBSCRIBERS[:12]
    names = [f"name{n}" for n in range(150)] + [row[1].upper() for row in existing_rows]
    names += [
        None,
        "",
        "🦊" * 32,
        "x" * 33,
        "José",
        "José",
        "JOSE",
        "jose ",
        "shared",
    ] * 2
    emails = [f"mail{n}@x" for n in range(150)] + [
        row[6].upper() for row in existing_rows
    ]
    emails += [
        None,
        "",
        "e" * 320,
        "e" * 321,
        "É@x",
        "e@x",
        "shared",
        *["nobody@x"] * 20,
    ]
    expiries = [None, "5", "-1", "9" * 18] * 4 + [
        "9" * 19,
        "",
        " 5",
        "5\n",
        "+5",
        "5.0",
        "٥",
    ]
    return [
        (n, _pick(names), _pick(emails), _pick(expiries), _pick(_RAW_FLAGS))
        for n in _random.sample([*range(-10, 400), BIG], 260)
    ]


def _raw_id(*ranges: range) -> int | None:
    return _pick([None, *(_pick(_pick(ranges)) for _ in range(15))])


TABLES = {
    tables.SUBSCRIBERS: SUBSCRIBERS,
    tables.SUBSCRIBER_IMPORTS: _subscriber_imports(),
    tables.JOB_QUEUE: _job_queue(),
    tables.WORKER_LOGS: _worker_logs(),
    tables.EMAIL_VERDICTS: _email_verdicts(),
    tables.DELIVERY_RECEIPTS: _delivery_receipts(),
    tables.ACCOUNTS: _ACCOUNTS,
    tables.ORDERS: _ORDERS,
    tables.PAYMENTS: _PAYMENTS,
    tables.ORDER_IMPORTS: [
        (
            n,
            _raw_id(range(390, 440)),
            _raw_id(range(70)),
            _pick(_RAW_AMOUNTS),
            _pick(_RAW_FLAGS),
        )
        for n in range(200)
    ],
    tables.PAYMENT_IMPORTS: [
        (n, _raw_id(range(880, 950)), _raw_id(range(380, 450)), _pick(_RAW_AMOUNTS))
        + (
            _pick([*_SYSTEMS, "🦊" * 50, "x" * 51, None]),
            _pick([*_STATUSES, "refund", "", None]),
        )
        for n in range(300)
    ],
    tables.DELETE_REQUESTS: [
        (n, *ids)
        for n, ids in enumerate(
            [
                (7, None),
                (7, None),
                (None, 9),
                (8, 10),
                (None, None),
                (63, None),
                (None, 404),
            ]
        )
    ],
}
