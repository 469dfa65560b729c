"""Token alignment against plain loops over tokens encoded by the tokenizers' own libraries."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer, decoders

from devpulse.llm import token_alignment
from devpulse.llm.token_alignment import align_tokens, linked_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")


def made_up_texts() -> list[str | None]:
    """Invented texts with scripts, symbols and control strings that the tokenizers split differently."""
    odd = [None, "", " ", "  two  spaces ", "\n\n\tline\r\n", "▁", "a▁b", "<unk> <s> </s> <|endoftext|>", "<0x41>", "\x00nul", "é é ﬁ Ⅷ", "​﻿\xa0"]
    words = ["internationalisation of the tokenizers", "das Übermaß der Straßenbahn", "数据处理 と 日本語", "👩‍👩‍👧 🇫🇷", "x" * 300, "aB3" * 100, "def f(x):\n    return x ** 2  # square"]
    return [*odd, *words, *(" ".join(words[i:]) for i in range(7)), words[0], words[0]]


def expected(texts: list[str | None]) -> tuple[list[tuple], Counter]:
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    alphabet = {}
    for byte in range(256):  # the byte-level form writes visible characters for bytes
        shown = byte if 33 <= byte <= 126 or 161 <= byte <= 172 or 174 <= byte else 256 + sum(not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b) for b in range(byte))
        alphabet[chr(shown)] = byte
    aligned = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces, strict=True)]
        whole = b" " + (text or "").encode()
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            aligned.append([])
            continue
        groups, at_a, at_b, i, j = [([], [])], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at_a <= at_b and i < len(a):
                at_a, i = at_a + len(bytes_a[i]), i + 1
                groups[-1][0].append(a[i - 1])
            else:
                at_b, j = at_b + len(bytes_b[j]), j + 1
                groups[-1][1].append(b[j - 1])
            if at_a == at_b:
                groups.append(([], []))
        aligned.append(groups[:-1])
    links = [[(x, y) for xs, ys in groups for x in xs for y in ys] for groups in aligned]
    count = Counter(pair for found in links for pair in set(found))
    highest = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    rows = []
    for groups, found in zip(aligned, links, strict=True):
        written = ";".join(f"{','.join(map(str, xs))}|{','.join(map(str, ys))}" for xs, ys in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        sizes = sum(len(xs) for xs, _ in groups), sum(len(ys) for _, ys in groups), len(groups), len(found)
        rows.append((*sizes, sum(count[p] == highest[p[0]] for p in found), sum(count[p] for p in found), digest))
    return rows, count


@pytest.mark.parametrize("limit", [8 << 20, 500])
def test_alignment_matches_plain_loops(spark, monkeypatch, limit):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", limit)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, block long, pairs string").repartition(3)
    got = sorted(align_tokens(docs, *FILES).collect(), key=lambda r: r.document.doc_id)
    rows, count = expected(texts)
    assert [tuple(r)[1:] for r in got] == rows and [r.document.text for r in got] == texts
    assert {(r.a, r.b): r.documents for r in linked_tokens(docs, *FILES).collect()} == count


def test_empty_table_and_texts_without_tokens(spark):
    docs = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert [tuple(r)[1:] for r in align_tokens(docs, *FILES).collect()] == [(0, 0, 0, 0, 0, 0, "")] * 2
    assert align_tokens(docs.limit(0), *FILES).count() == 0
