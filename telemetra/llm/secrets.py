"""Finding credentials in texts.

Patterns find assignments of passwords and tokens, cloud access keys and long hex
strings. Long base64 or hex runs are also decoded, and reported only when what is
inside has the structure of a secret: a private key whose nested lengths add up,
or a signed token whose header names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.batches import add_columns
from telemetra.sources.files import table_path

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")
SECRETS = "array<struct<kind:string,start:int,end:int>>"

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGNED_LENGTH = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: A line's end, also as it is written inside strings.
LINE_END = r"(?:\r?\n|(?:\\+r)?\\+n)"
#: Base64 over one or more lines, in either alphabet; a shorter line after full ones may be its last.
ENCODED = re.compile(rf"(?:(?<![A-Za-z0-9+/_-])(?!(?<=\\)n)|(?<=\\n))[A-Za-z0-9+/_-]{{32,}}"
                     rf"(?:{LINE_END}[A-Za-z0-9+/_-]{{32,}})*(?:={{1,2}}|(?P<last>{LINE_END}[A-Za-z0-9+/_-]{{1,31}}={{0,2}}))?")
HEX_ENCODED = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_.-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30


def decoded(text: str) -> bytes:
    """Bytes of base64 in either alphabet, with or without padding; empty when it isn't valid."""
    text = re.sub(r"\\+[rn]|[\r\n=]", "", text).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER elements that fill ``data`` exactly, else None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            wide = size & 0x7F
            size, at = int.from_bytes(data[at : at + wide], "big"), at + wide
            if not 1 <= wide <= 4:
                return None
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key: RSA, elliptic-curve or wrapped (DER), or OpenSSH."""
    magic = b"openssh-key-v1\0"
    if data.startswith(magic):
        at = len(magic)
        for _ in range(3):  # cipher, key derivation and its options, each with its length before it
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 < len(data) and 0 < int.from_bytes(data[at : at + 4], "big") < 100
    outer = elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    inner = elements(outer[0][1]) or []
    tags = [tag for tag, _ in inner]
    if tags[:1] == [INTEGER] and tags[1:3] == [SEQUENCE, OCTETS] or tags == [SEQUENCE, OCTETS]:
        algorithm = elements(inner[tags.index(SEQUENCE)][1]) or []
        return algorithm[:1] != [] and algorithm[0][0] == OBJECT_ID
    return tags[:9] == [INTEGER] * 9 or tags[:2] == [INTEGER, OCTETS] and inner[0][1] == b"\x01"


def private_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every private key in base64; a short line after one may belong to it or not."""
    for match in ENCODED.finditer(text):
        for end in (match.end(), match.start("last")):
            if end > 0 and is_private_key(decoded(text[match.start() : end])):
                yield match.start(), end
                break


def is_signed_token(text: str) -> bool:
    """Whether the first part decodes to a header that names an algorithm and the second to an object.

    Objects nested more deeply than Python reads are not taken for a token's.
    """
    try:
        header, claims = (json.loads(decoded(part)) for part in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters, end exclusive) of every secret, by start."""
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("private_key", *span) for span in private_keys(text)]
    found += [("private_key", *m.span()) for m in HEX_ENCODED.finditer(text)
              if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0]))]
    found += [("signed_token", *m.span()) for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[0])]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def scan_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``secrets``, the spans found in each whole text; none for a null or empty one.

    An input column named ``secrets`` is replaced.
    """
    fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([find_secrets(value.as_py()) for value in batch.column(text)], pa.list_(pa.struct(fields)))]

    return add_columns(documents, f"secrets {SECRETS}", compute)


def documents_with_secrets(spark, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each base kind it holds, and where all of them stand."""
    found = scan_secrets(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = "filter(secrets, s -> s.kind in ('assign', 'access', 'hex'))"
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long) as n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(F.expr(listed.format(base)), 256).alias("base_sha256"),
                        F.expr(listed.format("secrets")).alias("spans"))
