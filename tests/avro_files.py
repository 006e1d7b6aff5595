"""Minimal Avro container reader and writer for building and verifying test files without Spark."""

import bz2
import io
import json
import lzma
import zlib

FIELDS = {"word": "string", "count": "int", "time": "long", "dt": "string"}
SYNC_MARKER = bytes(range(100, 116))

_CODECS = {
    "null": (bytes, bytes),
    "deflate": (
        lambda data: zlib.compress(data)[2:-4],
        lambda data: zlib.decompress(data, -15),
    ),
    "bzip2": (bz2.compress, bz2.decompress),
    "xz": (lzma.compress, lzma.decompress),
}


def encode(value):
    if isinstance(value, str):
        return encode(len(value.encode())) + value.encode()
    zigzag = (value << 1) ^ (value >> 63)
    encoded = b""
    while zigzag > 127:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded += bytes([low_bits + 128])
    return encoded + bytes([zigzag])


def build_avro_container(*blocks, codec="null", fields=None):
    """Build Avro file bytes from blocks of (word, count, time, dt) records. Any other field is set to 'extra'."""
    fields = fields or FIELDS
    schema = {
        "type": "record",
        "name": "Other",
        "fields": [
            {"name": name, "type": avro_type} for name, avro_type in fields.items()
        ],
    }
    header = [2, "avro.schema", json.dumps(schema), "avro.codec", codec, 0]
    content = b"Obj\x01" + b"".join(map(encode, header)) + SYNC_MARKER
    for block in blocks:
        values = (
            dict(zip(FIELDS, record)).get(name, "extra")
            for record in block
            for name in fields
        )
        payload = _CODECS[codec][0](b"".join(map(encode, values)))
        content += encode(len(block)) + encode(len(payload)) + payload + SYNC_MARKER
    return content


def read_schema(content):
    return json.loads(_read_header(io.BytesIO(content[4:]))["avro.schema"])


def read_records(content):
    """Return the (word, count, time, dt) records in a file's complete blocks, or an empty list if it is not Avro."""
    if not content or not content.startswith(b"Obj\x01"):
        return []
    file, records = io.BytesIO(content[4:]), []
    try:
        header = _read_header(file)
        sync_marker = _read_exact(file, 16)
        fields = json.loads(header["avro.schema"])["fields"]
        while True:
            record_count, payload = _read_long(file), _read_exact(
                file, _read_long(file)
            )
            if _read_exact(file, 16) != sync_marker:
                return records
            block = io.BytesIO(_CODECS[header.get("avro.codec", "null")][1](payload))
            for _ in range(record_count):
                values = {
                    f["name"]: (
                        _read_string(block)
                        if f["type"] == "string"
                        else _read_long(block)
                    )
                    for f in fields
                }
                records.append(tuple(values[name] for name in FIELDS))
    except (EOFError, KeyError):
        return records


def _read_header(file):
    header = {}
    while entry_count := _read_long(file):
        header.update(
            (_read_string(file), _read_string(file)) for _ in range(entry_count)
        )
    return header


def _read_exact(file, size):
    data = file.read(size)
    if len(data) < size:
        raise EOFError
    return data


def _read_string(file):
    return _read_exact(file, _read_long(file)).decode()


def _read_long(file):
    varint_bytes = [_read_exact(file, 1)[0]]
    while varint_bytes[-1] > 127:
        varint_bytes.append(_read_exact(file, 1)[0])
    value, sign_bit = divmod(
        sum(byte % 128 * 128**i for i, byte in enumerate(varint_bytes)), 2
    )
    return -value - 1 if sign_bit else value
