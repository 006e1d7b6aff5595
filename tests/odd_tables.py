"""Small edge-case tables with nulls, duplicates, hot keys and boundary values.

All data is synthetic, including the malformed lines and corrupt files. Rows in the line and
record tables are generated in arrival order.
"""

import random

from tests import avro_files
from tests.support import at, write_rows

# 2024-12-31T00:00:00Z, so that the rows cross a calendar year boundary within one ISO week.
START_EPOCH_SECONDS = 1_735_603_200
HOUR, DAY = 3600, 86400

LINES = [
    None,
    "",
    "  ",
    "==",
    "> Zuv ki,",
    "räwu ZUV\tzuv\r",
    "zuv zuv zuv",
    "a_b 42 naïve 侂佝 🌱zuv e\u0301x",
    "Kelvin ki qon",
    "set phrase here",
    "zuv-qon, pfe. qon",
]
WORDS = [
    None,
    "",
    " zuv ",
    "Zuv",
    "ｚｕｖ",
    "Straße",
    "e\u0301",
    "é",
    "🌱",
    'a;"b"\\',
    "a\nb",
    "(a,1)",
    "qon",
    "pfe",
]
COUNTS = [None, 0, -5, 2, 2**31 - 1, 1, 1, 1]
INVALID_TIMESTAMPS = [
    None,
    "",
    "unset",
    "2024-02-30T10:53:00Z",
    "2024-12-31T24:00:00Z",
    "2024-12-31 01:06:00Z",
]
INVALID_TIMESTAMPS += [
    "2024-12-31T01:06:00",
    " 2024-12-31T01:06:00Z",
    "2024-12-31T01:06:00Z\n",
    "2024-12-31T01:06:60Z",
]


def _generate_arrival_times(rng, count, gap):
    """Yield non-decreasing times with many ties, plus gaps of exactly ``gap`` seconds and one microsecond longer."""
    micros = START_EPOCH_SECONDS * 10**6 + 22 * HOUR * 10**6
    gaps_by_index = {
        count // 6: gap * 10**6,
        count // 3: gap * 10**6,
        count // 2: gap * 10**6 + 1,
        count - 40: DAY * 10**6,
    }
    for i in range(count):
        micros += gaps_by_index.get(i, rng.choice([0, 0, 1, 400_000, 20_000_000]))
        yield divmod(micros, 10**6)


def _random_event_time(rng, now):
    midnight = now // DAY * DAY
    return rng.choice(
        [now] * 4
        + [now // 60 * 60, midnight, midnight - 1, midnight + HOUR, midnight + HOUR - 1]
    )


def _format_random_iso(rng, seconds):
    utc = at(seconds)
    return rng.choice(
        [
            f"{utc:%Y-%m-%dT%H:%M:%S}Z",
            f"{utc:%Y-%m-%d}T{utc.hour}:{utc.minute}:{utc:%S}Z",
            f"{at(seconds + 19800):%Y-%m-%dT%H:%M:%S}+05:30",
            f"{at(seconds - 28800):%Y-%m-%dT%H:%M:%S}-08:00",
        ]
    )


def feed_lines():
    rng, rows = random.Random(1), []
    for line_id, (now, micros) in enumerate(_generate_arrival_times(rng, 240, gap=300)):
        sent_at = (
            rng.choice(INVALID_TIMESTAMPS)
            if rng.random() < 0.15
            else _format_random_iso(rng, _random_event_time(rng, now))
        )
        feed_id = 1 if line_id % 40 in (0, 39) else rng.choice([1, 1, 2, 3, 99, None])
        line = rng.choice([*LINES, f"rare{line_id} zuv"])
        rows.append(
            (
                line_id,
                at(now, micros),
                feed_id,
                rng.choice([None, *range(25)]),
                sent_at,
                line,
            )
        )
    return rows


def word_events():
    rng, rows = random.Random(2), []
    for record_id, (now, micros) in enumerate(
        _generate_arrival_times(rng, 480, gap=HOUR)
    ):
        event_time = _random_event_time(rng, now)
        word = rng.choice(WORDS + ["zuv"] * 10)
        count = rng.choice(COUNTS)
        if record_id % 80 in (0, 79):
            word, count = "zuv", 1
        epoch_seconds = (
            rng.choice([None, 0, -1, event_time * 1000])
            if rng.random() < 0.1
            else event_time
        )
        timestamp = (
            rng.choice([None, at(-1, 500_000)])
            if rng.random() < 0.1
            else at(event_time, 250_000)
        )
        rows.append(
            (
                record_id,
                at(now, micros),
                rng.choice([1, 1, 2, 3, 99, None]),
                word,
                count,
                epoch_seconds,
                timestamp,
            )
        )
    return rows


def word_tallies():
    rng = random.Random(3)
    rows = [
        (seq, 1 + seq // 50, rng.choice(WORDS + ["zuv"] * 5), rng.choice(COUNTS))
        for seq in range(120)
    ]
    return rows + rows[::9] + [(-7, 1, "zuv", 2)] * 60 + [(500, 9, None, 1)]


def export_records():
    rng, rows = random.Random(4), []
    for seq in range(120):
        event_time = START_EPOCH_SECONDS + rng.choice([0, 1, HOUR - 1, HOUR, DAY])
        iso_prefix = f"{at(event_time):%Y-%m-%dT%H:%M:%S}"
        iso_time = rng.choice(
            [
                rng.choice(INVALID_TIMESTAMPS),
                _format_random_iso(rng, event_time),
                f"{iso_prefix}.25Z",
                f"{iso_prefix}.1234Z",
            ]
        )
        epoch_seconds = rng.choice(
            [None, -1, 0, 9_999_999_999, 10**10] + [event_time] * 10
        )
        rows.append(
            (seq, rng.choice(WORDS), rng.choice(COUNTS), epoch_seconds, iso_time)
        )
    return (
        rows
        + rows[::9]
        + [(500, "zuv", 1, START_EPOCH_SECONDS, "1969-12-31T23:59:59.5Z")] * 60
    )


def text_files():
    bodies = [
        None,
        "",
        "\n",
        "\r",
        "zuv",
        "zuv\r\n\r\nki\rqon\r\r\n",
        "\ufeffzuv\n\nZUV qon",
        "zuv ki\n" * 40,
        "zuv",
    ]
    bodies.append("\n".join(line or "" for line in LINES))
    return [
        (10 - 3 * i, "in box/ä.txt", at(START_EPOCH_SECONDS + 1800 * i), body)
        for i, body in enumerate(bodies)
    ]


def text_archive():
    files = {
        "main/2024/12/31/00/file-0.txt": "(zuv,1)\n(zuv,2)\nWordCount(ki,1)\n(zuv,2)\n(zuv,2)\n\n(Zuv,9)\n(zuv,3)\r\n",
        "main/2024/12/31/00/file-1.txt": "(zuv,1234567890123456789)\n(qon,007)\n (ki,5)\n(zuv,40)",
        "main/2024/12/31/00/_part-2.in-progress": "(zuv,4)\n(zuv,5",
        "main/2024/12/31/00/.file-0.txt.crc": "e49c",
        "main/2024/12/31/01/file-3.txt": None,
        "main/2024/12/31/02/file-4.txt": "",
        "main/2024/12/31/xx/file-5.txt": "(ki,3)\n",
        "mirror/2024/12/31/00/file-0.txt": "(zuv,1)\n(zuv,2)\n(pfé,1)\n",
        "mirror/2024/12/31/03/file-1.txt": "(qon,8)\n",
        "mirror/_temporary/0/file-9.txt": "(pfe,2)\n",
    }
    rows = [
        (path, 1, at(START_EPOCH_SECONDS + i), body)
        for i, (path, body) in enumerate(files.items())
    ]
    return [
        *rows,
        (
            "main/2024/12/31/00/file-6.txt",
            2,
            at(START_EPOCH_SECONDS),
            "(zuv,999999999999999999)\n",
        ),
    ]


def avro_archive():
    noon = START_EPOCH_SECONDS + 12 * HOUR
    first_block = [("zuv", 2**31 - 1, noon, "x"), ("", -3, noon + 1, "")]
    second_block = [("zuv", 5, noon - 1, "late")] * 2
    valid_avro = avro_files.build_avro_container(first_block, second_block)
    reordered_fields = {
        "dt": "string",
        "origin": "string",
        "time": "long",
        "count": "int",
        "word": "string",
    }
    text = "WordCountWithTime(zuv,2,7,é(x)\nWordCountWithTime(,1,1,)\n\n"
    text += "WordCountWithTime(a,-1,1,x)\nWordCountWithTime(a,1,1,x)"
    files = {
        "2024/12/31/11/file-before.avro": valid_avro,
        "2024/12/31/12/file-plain.avro": valid_avro,
        "2024/12/31/12/file-odd name+%41.avro": avro_files.build_avro_container(
            first_block, codec="deflate", fields=reordered_fields
        ),
        "2024/12/31/12/file-cut.avro": valid_avro[:-1],
        "2024/12/31/12/file-header.avro": valid_avro[:30],
        "2024/12/31/12/file-no-records.avro": avro_files.build_avro_container(),
        "2024/12/31/12/file-no-time.avro": avro_files.build_avro_container(
            first_block, fields={"word": "string", "count": "int"}
        ),
        "2024/12/31/12/file-empty.avro": b"",
        "2024/12/31/12/file-null.avro": None,
        "2024/12/31/12/file-text.avro": text.encode(),
        "2024/12/31/12/.file-plain.avro.crc": b"crc\0",
        "2024/12/31/12/_whole.in-progress": valid_avro,
        "2024/12/31/12/_cut.in-progress": valid_avro[:-20],
        "2024/12/31/13/_header.in-progress": valid_avro[:9],
        "2024/12/31/13/_null.in-progress": None,
        "2025/01/01/11/file-xz.avro": avro_files.build_avro_container(
            second_block, [("ms", 1, noon * 1000, "x")], codec="xz"
        ),
        "2025/01/01/12/file-after.avro": avro_files.build_avro_container(
            first_block, codec="bzip2"
        ),
    }
    return [
        (f"avro/{path}", at(START_EPOCH_SECONDS), body) for path, body in files.items()
    ]


def feeds():
    sites = [("east", 20700), (None, -28800), ("east", None), ("silent", 0)]
    return [
        (feed_id, f"feed-{feed_id}.example", 9000, *site)
        for feed_id, site in enumerate(sites, 1)
    ]


def watch_words():
    entries = [
        ("zuv", 1),
        ("zuv", 100),
        ("zuv", 100),
        ("ZUV", 1),
        ("qon", 0),
        ("ki", None),
        (None, 1),
        ("never", 1),
    ]
    return [(watch_id, *entry) for watch_id, entry in enumerate([*entries, ("pfe", 9)])]


def events():
    rng = random.Random(5)
    timestamps = [
        None,
        at(-1),
        at(START_EPOCH_SECONDS),
        at(START_EPOCH_SECONDS + HOUR, -1),
        at(START_EPOCH_SECONDS + HOUR),
    ]
    event_types = [None, "", "view", "View"]
    values = [None, float("nan"), float("inf"), -2.5, 1.0, 7.25]
    return [
        (
            i // 2,
            rng.choice(timestamps),
            1,
            rng.choice(event_types),
            rng.choice(values),
            None,
        )
        for i in range(150)
    ]


def documents():
    return [(doc_id, text, None, None, None) for doc_id, text in enumerate(LINES * 2)]


TABLE_GENERATORS = {
    "feed_lines": feed_lines,
    "word_events": word_events,
    "word_tallies": word_tallies,
    "export_records": export_records,
    "text_files": text_files,
    "text_archive": text_archive,
    "avro_archive": avro_archive,
    "feeds": feeds,
    "watch_words": watch_words,
    "events": events,
    "documents": documents,
}


def write_all_tables(data_dir, leave_out=None):
    """Write each table except ``leave_out`` as a single Parquet file with rows in random order."""
    for name, generate_rows in TABLE_GENERATORS.items():
        if name != leave_out:
            write_rows(data_dir / f"{name}.parquet", name, _shuffled(generate_rows()))


def deliver(data_dir, name, batch_index):
    """Simulate streaming input by writing one third of a table (``batch_index`` 0, 1 or 2) to its directory."""
    rows = TABLE_GENERATORS[name]()
    batch = rows[len(rows) * batch_index // 3 : len(rows) * (batch_index + 1) // 3]
    write_rows(
        data_dir / f"{name}.parquet" / f"delivery-{batch_index}.parquet",
        name,
        _shuffled(batch),
    )


def _shuffled(rows):
    return random.Random(0).sample(rows, len(rows))
