"""Finding credentials in texts: known forms, and random strings by how badly they tokenize.

A vocabulary of byte pairs learned from prose and code covers ordinary words,
names and numbers with long tokens. A random string falls apart into tokens of
one or two characters, so few characters a token give it away, also amid the
words of a path or a longer name.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "random"]
ASSIGN = re.compile(r"""(?P<name>(?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Strings that may be random: long enough to tell, with digits and letters.
SHORTEST = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
#: Parts of a path or query that are long enough to be a candidate.
PART = re.compile(rf"[^/=]{{{SHORTEST},}}")
#: Random strings that are no secrets: digests of common lengths, UUIDs and ids of letters followed by a plain number.
KNOWN = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[A-Za-z_-]*[0-9]+",
    re.IGNORECASE,
)
#: Digests in base64 say what they are: ``sha256-`` in pages and lock files, ``SHA256:`` for keys.
LABELLED = re.compile(r"\b(?ai:sha(?:256[-:][A-Za-z0-9+/]{43}|384[-:][A-Za-z0-9+/]{64}|512[-:][A-Za-z0-9+/]{86}))(?![A-Za-z0-9+/])=*")
#: Characters a token below which a candidate counts as random.
EFFICIENCY = 2.2
#: Characters above EFFICIENCY that end a random stretch: a word or two, far more than chance puts into a random string.
WORDS = 10

#: How the vocabulary splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(ranks: bytes) -> Callable[[str], list[bytes]]:
    """Splits a text into tokens by a tiktoken rank file's content."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("secrets", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
    return lambda text: encoding.decode_tokens_bytes(encoding.encode_ordinary(text))


def _may_be_random(s: str) -> bool:
    return len(s) >= SHORTEST and bool(re.search("[0-9]", s) and re.search("[A-Za-z]", s)) and not KNOWN.fullmatch(s)


def _stretches(s: str, tokens: list[bytes]) -> Iterator[tuple[int, int]]:
    """Stretches of ASCII text with fewer characters a token than EFFICIENCY, each where it falls short by most."""
    ends = [0, *accumulate(map(len, tokens))]
    first = 0
    while first < len(tokens):
        short, most, last = 0.0, 0.0, first
        for i in range(first, len(tokens)):
            short += EFFICIENCY - len(tokens[i])
            if short <= max(0.0, most - WORDS):
                break
            if short > most:
                most, last = short, i + 1
        if last == first:
            first += 1
            continue
        begin, end = ends[first], ends[last]
        # Letters and digits that a longer token took from either end belong to the string.
        while begin and s[begin - 1 : begin + 1].isalnum():
            begin -= 1
        while end < len(s) and s[end - 1 : end + 1].isalnum():
            end += 1
        after = bisect_left(ends, end)
        if ends[last] - ends[first] >= SHORTEST or end - begin < EFFICIENCY * (after - bisect_left(ends, begin)):
            found = s[begin:end]
            yield end - len(found.lstrip("/=")), begin + len(found.rstrip("/"))
        first = after


def find_random(s: str, encode: Callable[[str], list[bytes]]) -> Iterator[tuple[int, int]]:
    """Start and end of what looks random in a candidate: all of it, or else stretches between its words."""
    if not _may_be_random(s):
        return
    if len(s) < EFFICIENCY * len(encode(s)):
        yield 0, len(s)
        return
    begin = 0
    for known, after in [*(m.span() for m in PART.finditer(s) if KNOWN.fullmatch(m[0])), (len(s), len(s))]:
        part = s[begin:known]
        if _may_be_random(part):
            yield from ((begin + a, begin + b) for a, b in _stretches(part, encode(part)) if _may_be_random(part[a:b]))
        begin = after


def find_spans(text: str, encode: Callable[[str], list[bytes]]) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each find in code points, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m["value"]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for m in CANDIDATE.finditer(LABELLED.sub(lambda d: " " * len(d[0]), text)):
        found += [(m.start() + a, 3, m.start() + b) for a, b in find_random(m[0], encode)]
    return sorted(found)


def scan_secrets(docs: DataFrame, vocabulary: str | None = None, carry: list[str] | None = None) -> DataFrame:
    """List the spans of each text that look like credentials.

    Takes ``text`` and any other columns. ``vocabulary`` is the path of a
    tiktoken rank file that the driver can read, by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names. Known
    forms are assignments to names like ``password``, access keys and long
    hexadecimal strings; the token test adds ``random`` spans, which may cover
    the others. In a path or name that passes as a whole, only the stretches
    that fail are listed. Whole texts are read; a null text has no spans, repeated rows
    have equal ones, and an empty table gives an empty result.

    Returns for each input row: ``document`` (the columns in ``carry``, all by
    default) and ``spans``, an array of ``kind``, ``start`` and ``end`` in code
    points, the end exclusive, ordered by start and then as in ``KINDS``.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.struct(*(carry or ["*"])).alias("document"), F.col("text").cast("string").alias("text"))
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoding(ranks.value)
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(t or "", encode)] for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["document"], pa.array(spans, kind)], names=["document", "spans"])

    return rows.mapInArrow(run, T.StructType([rows.schema["document"], T.StructField("spans", T.ArrayType(span))]))
