import json
from dataclasses import replace
from functools import partial
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallywick.formats import TIMED_COUNT_FORMAT, AvroFormat
from tallywick.functions.buckets import MINUTE_PATTERN
from tallywick.jobs.exports import export_avro, export_avro_by_time, write_avro
from tallywick.plans.outputs import sink_avro_block_size, sink_avro_compressed
from tallywick.sinks.delimited import DelimitedFormat
from tallywick.sinks.routing import get_quarantine_table
from tests import avro_files
from tests.support import collect_multiset, read_table_rows, list_visible_files

RECORD_SCHEMA = "word string, count int, time bigint, dt string"


def read_records_by_file(root):
    return {
        name: avro_files.read_records((root / name).read_bytes())
        for name in list_visible_files(root)
    }


def read_non_null_exports(data_dir):
    records = (
        tuple(row.values())[1:] for row in read_table_rows(data_dir, "export_records")
    )
    return [record for record in records if None not in record]


def test_export_uses_explicit_schema_and_quarantines_invalid_records(spark, tmp_path):
    valid_records = [("hello", 1, 1, "date"), ("", -1, -1, "")]
    df = spark.createDataFrame(
        [*valid_records, (None, 1, 1, None)], RECORD_SCHEMA
    ).coalesce(1)
    export_avro(df, f"{tmp_path}/out", TIMED_COUNT_FORMAT)
    ((name, records),) = read_records_by_file(tmp_path).items()
    assert records == valid_records
    assert avro_files.read_schema((tmp_path / name).read_bytes()) == json.loads(
        TIMED_COUNT_FORMAT.schema
    )
    assert get_quarantine_table(spark, f"{tmp_path}/out").read().collect() == [
        (None, 1, 1, None, "null in word, dt")
    ]


def test_inferred_schema_allows_nulls(spark, tmp_path):
    df = spark.createDataFrame([("a", None, 1, None)], RECORD_SCHEMA)
    export_avro(df, f"{tmp_path}/out")
    assert collect_multiset(
        AvroFormat().load(spark, f"{tmp_path}/out")
    ) == collect_multiset(df)


@pytest.mark.parametrize(
    "export", [export_avro, partial(export_avro_by_time, order=["word"])]
)
@pytest.mark.parametrize(
    "schema",
    [
        "word string, count int, time bigint",
        RECORD_SCHEMA.replace("count int", "count bigint"),
    ],
)
def test_rejects_incompatible_schema_before_writing(spark, tmp_path, export, schema):
    with pytest.raises(ValueError, match="Avro field"):
        export(
            spark.createDataFrame([], schema),
            f"{tmp_path}/out",
            avro=TIMED_COUNT_FORMAT,
        )
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    "options",
    [
        {"codec": "rar"},
        {"codec": "deflate", "level": 10},
        {"codec": "snappy", "level": 1},
        {"block_bytes": 31},
    ],
)
def test_rejects_invalid_avro_options(options):
    with pytest.raises(ValueError):
        AvroFormat(**options)


def test_export_partitions_by_event_hour_and_preserves_arrival_order(spark, tmp_path):
    d1, a1, c2, b2 = records = [
        ("question", 1, 1493261945, "2017-04-27T02:59:05.000Z"),
        ("question", 1, 1493258345, "2017-04-27T01:59:05.000Z"),
        ("question", 2, 1493258465, "2017-04-27T02:01:05.000Z"),
        ("question", 2, 1493254865, "2017-04-27T01:01:05.000Z"),
    ]
    numbered = [
        (*record, seq)
        for seq, record in enumerate([*records, ("in ms", 1, 1493254865000, "")])
    ]
    export_avro_by_time(
        spark.createDataFrame(numbered, f"{RECORD_SCHEMA}, seq int"),
        str(tmp_path),
        ["seq"],
        TIMED_COUNT_FORMAT,
    )
    assert read_records_by_file(tmp_path) == {
        "2017/04/27/01/file-part-0000000000-0000000.avro": [a1, b2],
        "2017/04/27/02/file-part-0000000000-0000000.avro": [d1, c2],
    }
    rejected_df = get_quarantine_table(spark, str(tmp_path)).read()
    assert rejected_df.select("word", "reason").collect() == [
        ("in ms", "time out of range")
    ]


def test_prefix_suffix_and_pattern_are_configurable(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, 61, "")], RECORD_SCHEMA)
    export_avro_by_time(
        df,
        str(tmp_path),
        ["word"],
        pattern=MINUTE_PATTERN,
        prefix="counts-",
        suffix=".bin",
    )
    assert list_visible_files(tmp_path) == [
        "1970/01/01/00/01/counts-part-0000000000-0000000.bin"
    ]


@pytest.mark.parametrize("codec", ["deflate", "xz"])
def test_compression_level_affects_file_size(spark, tmp_path, codec):
    df = spark.range(0, 20_000, 1, 1).select(
        F.concat(F.lit("word"), F.col("id") * F.col("id") % 997).alias("word")
    )
    sizes = []
    for level in (1, 6):
        write_avro(df, f"{tmp_path}/{level}", AvroFormat(codec=codec, level=level))
        sizes.append(
            sum(path.stat().st_size for path in tmp_path.glob(f"{level}/*.avro"))
        )
    assert sizes[0] != sizes[1]
    assert spark.conf.get(f"spark.sql.avro.{codec}.level", None) is None


def test_zstandard_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, 2, "x")], RECORD_SCHEMA)
    write_avro(
        df, f"{tmp_path}/out", replace(TIMED_COUNT_FORMAT, codec="zstandard", level=3)
    )
    assert collect_multiset(
        TIMED_COUNT_FORMAT.load(spark, f"{tmp_path}/out")
    ) == collect_multiset(df)


def test_all_codecs_preserve_records(spark, data_dir):
    records = read_non_null_exports(data_dir)
    expected_stats = (
        len(records),
        len({record[0] for record in records}),
        sum(record[1] for record in records),
    )
    exports = {
        row.codec: row for row in sink_avro_compressed(spark, data_dir).collect()
    }
    codecs = ["uncompressed", "deflate", "snappy", "bzip2", "xz"]
    assert {codec: row[1:4] for codec, row in exports.items()} == dict.fromkeys(
        codecs, expected_stats
    )
    assert all(
        0 < exports[codec].stored_bytes < exports["uncompressed"].stored_bytes
        for codec in codecs[1:]
    )


def test_blocks_flush_at_configured_size(spark, data_dir):
    sizes = [
        len(b"".join(map(avro_files.encode, record)))
        for record in read_non_null_exports(data_dir)
    ]
    exports = sink_avro_block_size(spark, data_dir).collect()
    assert sorted(row[:3] for row in exports) == [
        (4096, len(sizes), sum(sizes)),
        (64000, len(sizes), sum(sizes)),
    ]
    for row in exports:
        assert (
            (row.blocks - row.files) * row.block_bytes
            <= sum(sizes)
            <= row.blocks * (row.block_bytes + max(sizes))
        )


@pytest.mark.parametrize(
    "separators", [(";", "\n"), (";", "\r\n"), ("\t", "|"), ("::", "\r"), (",", "\x1e")]
)
def test_delimited_text_round_trips_special_characters(spark, tmp_path, separators):
    chars = [
        "",
        "a",
        " ",
        '"',
        "\\",
        ";",
        ":",
        "|",
        "\t",
        "\n",
        "\r",
        "#",
        "é",
        "\0",
        "\ufeff",
    ]
    words = [None, *{"".join(combination) for combination in product(chars, repeat=3)}]
    df = spark.createDataFrame(
        [(1, word, None) for word in words], "seq int, word string, cnt int"
    )
    delimited = DelimitedFormat(*separators, max_rows_per_file=200)
    delimited.write(df, f"{tmp_path}/out")
    assert collect_multiset(
        delimited.read(spark, f"{tmp_path}/out", df.schema)
    ) == collect_multiset(df)


@pytest.mark.parametrize(
    "separators", [(";", "END"), ("", "\n"), ("|", "|"), ('"', "\n")]
)
def test_rejects_separators_that_cause_data_loss(separators):
    with pytest.raises(ValueError):
        DelimitedFormat(*separators)
