"""How the tokens of two tokenizers line up over a corpus.

1. Each task encodes its texts with both tokenizers, and places every token by
   segmented running sums of token widths. An Arrow join on document and end
   finds the offsets where tokens of both end; these cut a text into groups.
2. Tokens of one group are linked. Each block of documents counts its pairs of
   token ids, and Spark adds the counts of all blocks up.
3. A block gets back one count for each pair it holds, so a pair that every
   text has costs one row for a block, and its documents sum up their links.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse.session import stored

#: Characters of text that a block holds; a longer text has its own.
BLOCK_CHARS = 4 << 20
#: How the byte-level vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Tokenizers:
    """A tiktoken rank file and a sentencepiece model, given by their content, with the bytes of each of their tokens."""

    def __init__(self, ranks_file: bytes, pieces_file: bytes) -> None:
        import sentencepiece
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self.by_bytes = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.by_pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces_file)
        names = {rank: token for token, rank in ranks.items()}
        pieces = [self.by_pieces.id_to_piece(i) for i in range(self.by_pieces.vocab_size())]
        decoded = [bytes([int(p[1:-1], 16)]) if self.by_pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.bytes_a = pa.array([names.get(i, b"") for i in range(max(names) + 1)], pa.binary())
        self.bytes_b = pa.array(decoded, pa.binary())

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Token ids of each text after a space, which the second tokenizer adds itself."""
        a = [self.by_bytes.encode_to_numpy(" " + t, disallowed_special=()) if t else () for t in texts]
        b = [np.array(ids, np.int32) for ids in self.by_pieces.encode(texts, num_threads=1)]
        return _lists(a), _lists(b)


def _lists(ids: Sequence[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *ids]).astype(np.int32)))


def _joined(lists: pa.ListArray, names: pa.Array) -> pa.Array:
    """The bytes of each list's tokens in a row."""
    taken = names.take(lists.flatten())
    if not len(taken):
        return pa.array([b""] * len(lists), pa.binary())
    starts = np.frombuffer(taken.buffers()[1], np.int32)[lists.offsets.to_numpy()]
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(starts.copy()), taken.buffers()[2]])


def _placed(lists: pa.ListArray, widths: pa.Array) -> pa.Table:
    """``document``, the byte offset ``end`` in it and the place ``at`` of each token."""
    document = pc.list_parent_indices(lists)
    ends = pc.cumulative_sum(widths.take(lists.flatten())).to_numpy()
    before = np.concatenate(([0], ends))[lists.offsets.to_numpy()[:-1]]
    return pa.table({"document": document, "end": ends - before[document.to_numpy()], "at": np.arange(len(ends))})


class Alignment:
    """The groups of tokens that cover the same bytes, over several documents.

    Documents that either tokenizer does not give back byte by byte have no tokens.
    """

    def __init__(self, texts: list[str | None], tokenizers: Tokenizers) -> None:
        texts = [t or "" for t in texts]
        a, b = tokenizers.encode(texts)
        whole = pa.array([b" " + t.encode() if t else None for t in texts], pa.binary())
        same = pc.and_(pc.equal(_joined(a, tokenizers.bytes_a), whole), pc.equal(_joined(b, tokenizers.bytes_b), whole))
        self.rows = np.flatnonzero(pc.fill_null(same, False).to_numpy(zero_copy_only=False))
        self.n = len(texts)
        self.a, self.b = a.take(pa.array(self.rows)), b.take(pa.array(self.rows))
        placed_a = _placed(self.a, pc.binary_length(tokenizers.bytes_a).cast(pa.int64()))
        placed_b = _placed(self.b, pc.binary_length(tokenizers.bytes_b).cast(pa.int64()))
        common = placed_a.join(placed_b, ["document", "end"], join_type="inner", right_suffix="_b", use_threads=False)
        #: Where the tokens of each group begin, and the groups of each document.
        self.ends_a = np.concatenate(([0], np.sort(common["at"].to_numpy()) + 1))
        self.ends_b = np.concatenate(([0], np.sort(common["at_b"].to_numpy()) + 1))
        self.ends = np.searchsorted(self.ends_a, self.a.offsets.to_numpy())

    def counts(self) -> dict[str, np.ndarray]:
        """For each document its tokens, groups and links."""
        links = np.concatenate(([0], np.cumsum(np.diff(self.ends_a) * np.diff(self.ends_b))))
        found = (np.diff(self.a.offsets), np.diff(self.b.offsets), np.diff(self.ends), np.diff(links[self.ends]))
        out = {name: np.zeros(self.n, np.int64) for name in COUNTS}
        for name, values in zip(COUNTS, found, strict=True):
            out[name][self.rows] = values
        return out

    def written(self) -> list[str]:
        """The groups of each document as text: ids of both sides split by ``|``, groups by ``;``."""

        def side(ids: pa.Array, ends: np.ndarray) -> pa.Array:
            return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.cast(pa.string())), ",")

        groups = pc.binary_join_element_wise(side(self.a.flatten(), self.ends_a), side(self.b.flatten(), self.ends_b), "|")
        out = [""] * self.n
        for row, text in zip(self.rows, pc.binary_join(pa.ListArray.from_arrays(pa.array(self.ends, pa.int32()), groups), ";").to_pylist(), strict=True):
            out[row] = text
        return out

    def links(self) -> pa.Table:
        """``document``, token ids ``a`` and ``b``, and how often the document links them (``n``)."""
        size_a, size_b = np.diff(self.ends_a), np.diff(self.ends_b)
        document = np.repeat(self.rows, np.diff(self.ends))
        a, b = self.a.flatten(), self.b.flatten()
        single = (size_a == 1) & (size_b == 1)
        found = [
            pa.table({"document": document[single], "a": a.take(pa.array(self.ends_a[:-1][single])), "b": b.take(pa.array(self.ends_b[:-1][single])), "n": np.ones(single.sum(), np.int64)})
        ]
        # Repeated ids of a group are counted before they meet those of the other side.
        sides = []
        for name, ids, sizes in (("a", a, size_a), ("b", b, size_b)):
            group = np.repeat(np.arange(len(sizes)), sizes)
            several = ~single[group]
            side = pa.table({"group": group[several], name: ids.filter(pa.array(several))})
            sides.append(side.group_by(["group", name], use_threads=False).aggregate([([], "count_all")]).rename_columns(["group", name, f"n_{name}"]))
        met = sides[0].join(sides[1], "group", join_type="inner", use_threads=False)
        found.append(pa.table({"document": document[met["group"].to_numpy()], "a": met["a"], "b": met["b"], "n": pc.multiply(met["n_a"], met["n_b"])}))
        table = pa.concat_tables(found).group_by(["document", "a", "b"], use_threads=False).aggregate([("n", "sum")])
        return table.rename_columns(["document", "a", "b", "n"])


def _aligned_block(documents: pa.Array, texts: list[str | None], tokenizers: Tokenizers) -> pa.RecordBatch:
    """One row with a block's documents, packed, and the documents that hold each linked pair of ids."""
    alignment = Alignment(texts, tokenizers)
    links = alignment.links().sort_by("document")
    pairs = links.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])

    def code(table: pa.Table) -> pa.ChunkedArray:
        return pc.add(pc.multiply(table["a"].cast(pa.int64()), 1 << 32), table["b"].cast(pa.int64()))

    ends = pa.array(np.searchsorted(links["document"].to_numpy(), np.arange(alignment.n + 1)), pa.int32())
    columns = {"document": documents} | {name: pa.array(values) for name, values in alignment.counts().items()}
    columns["groups_sha256"] = pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in alignment.written()])
    columns["pairs"] = pa.ListArray.from_arrays(ends, pc.index_in(code(links), code(pairs)).combine_chunks())
    columns["times"] = pa.ListArray.from_arrays(ends, links["n"].combine_chunks())
    table, sink = pa.table(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    counted = pa.StructArray.from_arrays([pairs[c].combine_chunks().cast(pa.int32()) for c in ("a", "b", "count_all")], ["a", "b", "n"])
    return pa.record_batch(
        [pa.array([uuid4().int >> 65]), pa.array([sink.getvalue().to_pybytes()]), pa.ListArray.from_arrays(pa.array([0, len(counted)], pa.int32()), counted)],
        names=["block", "documents", "pairs"],
    )


def _aligned(docs: DataFrame, ranks_file: str, pieces_file: str, carry: list[str]) -> DataFrame:
    with open(ranks_file, "rb") as ranks, open(pieces_file, "rb") as pieces:
        files = ranks.read(), pieces.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = None
        for batch in batches:
            tokenizers = tokenizers or Tokenizers(*files)
            blocks = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False)) // BLOCK_CHARS
            begins = [*np.flatnonzero(np.diff(blocks, prepend=-1)), batch.num_rows]
            for begin, end in zip(begins, begins[1:], strict=False):
                part = batch.slice(begin, end - begin)
                yield _aligned_block(part["document"], part["text"].to_pylist(), tokenizers)

    rows = docs.select(F.struct(*carry).alias("document"), F.col("text").cast("string").alias("text"))
    return stored(rows.mapInArrow(run, "block long, documents binary, pairs array<struct<a:int,b:int,n:int>>"), "aligned-blocks")


def _totals(blocks: DataFrame) -> DataFrame:
    pairs = blocks.select(F.explode("pairs").alias("pair")).groupBy("pair.a", "pair.b").agg(F.sum("pair.n").alias("documents"))
    # One token of the first vocabulary meets no more partners than the second has tokens.
    return pairs.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def linked_tokens(docs: DataFrame, ranks_file: str, pieces_file: str) -> DataFrame:
    """How many documents link each pair of token ids ``a`` and ``b``, and whether no other ``b`` is linked with ``a`` in more.

    Rows and texts are treated as in ``align_tokens``.
    """
    return _totals(_aligned(docs.select("text", F.lit(0).alias("row")), ranks_file, pieces_file, ["row"]))


def align_tokens(docs: DataFrame, ranks_file: str, pieces_file: str, carry: list[str] | None = None) -> DataFrame:
    """Align the tokens of a tiktoken rank file (a) with those of a sentencepiece model (b).

    Each text is encoded after a space. Offsets where tokens of both end cut it
    into groups, and all tokens of a group are linked across. A null or empty
    text, and one that either tokenizer does not give back byte by byte, has no
    tokens.

    Takes ``text`` and any other columns, whatever their names; ``carry`` names
    those to return, all by default. Returns for each input row: ``document``
    (its columns), the numbers of tokens ``n_a`` and ``n_b``, ``n_groups`` and
    ``n_links``, ``n_best`` (links to the ``b`` that most documents of the corpus
    link with their ``a``, ties included), ``count_sum`` (over the links, the
    documents that have such a link) and ``groups_sha256`` (digest of the ids,
    group by group, empty without tokens). A repeated row counts as a document
    of its own. An empty table gives an empty result.
    """
    blocks = _aligned(docs, ranks_file, pieces_file, carry or ["*"])
    pairs = blocks.select("block", F.posexplode("pairs").alias("at", "pair")).select("block", "at", "pair.a", "pair.b")
    told = pairs.join(_totals(blocks), ["a", "b"]).select(F.col("block").alias("asker"), "at", "documents", "best")

    def run(block: pa.Table, told: pa.Table) -> pa.Table:
        table = pa.ipc.open_stream(block["documents"][0].as_buffer()).read_all()
        documents, best = np.zeros(len(told), np.int64), np.zeros(len(told), np.int64)
        documents[told["at"].to_numpy()] = told["documents"].to_numpy()
        best[told["at"].to_numpy()] = told["best"].to_numpy(zero_copy_only=False)
        lists, times = table["pairs"].combine_chunks(), table["times"].combine_chunks().flatten().to_numpy()
        pair, ends = lists.flatten().to_numpy(), lists.offsets.to_numpy()
        sums = [np.diff(np.concatenate(([0], np.cumsum(values[pair] * times)))[ends]) for values in (best, documents)]
        return pa.table([table["document"], *(table[c] for c in COUNTS), *map(pa.array, sums), table["groups_sha256"]], names=schema.names)

    kinds = [(name, T.LongType()) for name in (*COUNTS, "n_best", "count_sum")]
    document = T.StructType([docs.schema[c] for c in carry or docs.columns])
    schema = T.StructType([T.StructField(name, kind) for name, kind in [("document", document), *kinds, ("groups_sha256", T.StringType())]])
    return blocks.select("block", "documents").groupBy("block").cogroup(told.groupBy("asker")).applyInArrow(run, schema)
