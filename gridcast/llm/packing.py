"""Pack tokenized documents into full sequences whose sources keep target proportions.

The documents of every source form a queue. Window after window, each source earns credit for its share of
the window and is served whole documents (long ones a sequence at a time) while it has credit; what it was
served too much or too little carries over to the next window, and from one partition to the next.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.storage import stored
from gridcast.llm.words import BLOCK_BYTES, blocks, span_hashes, text_bytes

#: Sequences in a window, over which the proportions hold.
WINDOW_SEQUENCES = 32
#: Tokens that one task packs, about.
GROUP_TOKENS = 4_000_000
#: Splits text as the byte-level vocabulary expects.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_REMEMBERED = 1_000_000
_REMEMBERED_BYTES = 40


class _Encoder:
    """Ids of texts, remembering those of the words met so far."""

    def __init__(self, ranks_path: str, end_of_text: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={end_of_text: len(ranks)})
        self._special, self._known = end_of_text.encode(), {}
        self.id_type = np.uint16 if len(ranks) < 1 << 16 else np.uint32

    def _ids(self, piece: bytes) -> bytes:
        text = piece.decode("utf-8", "replace")
        ids = self._encoding.encode(text, allowed_special="all") if self._special in piece else self._encoding.encode_ordinary(text)
        return np.array(ids, self.id_type).tobytes()

    def texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where those of each text begin. Texts are cut before single spaces, where no token crosses."""
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        cut[1:-1] |= (data[1:] == 32) & (data[:-1] != 32) & ((data[:-1] < 9) | (data[:-1] > 13))
        starts = np.flatnonzero(cut[:-1])
        ends = np.append(starts[1:], len(data))
        if not len(starts):
            return np.zeros(0, self.id_type), np.zeros(len(offsets), np.int64)
        words, at, place = np.unique(span_hashes(data, starts, ends, False), return_index=True, return_inverse=True)
        raw, found = data.tobytes(), []
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        for word, i in zip(words.tolist(), at.tolist(), strict=True):
            ids = self._known.get(word)
            if ids is None:
                a, b = starts[i], ends[i]
                ids = self._ids(raw[a:b])
                if b - a <= _REMEMBERED_BYTES:
                    self._known[word] = ids
            found.append(ids)
        flat = np.frombuffer(b"".join(found), self.id_type)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // flat.itemsize
        own, begin = sizes[place], (np.cumsum(sizes) - sizes)[place]
        before = np.concatenate(([0], np.cumsum(own)))
        ids = flat[np.arange(before[-1]) + np.repeat(begin - before[:-1], own)]
        return ids, before[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def _encoder(ranks_path: str, end_of_text: str) -> _Encoder:
    return _Encoder(ranks_path, end_of_text)


def _tokenized(ranks_path: str, end_of_text: str, last_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks_path, end_of_text)
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for a, b in blocks(offsets, BLOCK_BYTES):
                ids, first = encoder.texts(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                ids = np.insert(ids, first[1:], last_id)
                first = first + np.arange(b - a + 1)
                places = pa.py_buffer((first * ids.itemsize).astype(np.int32).tobytes())
                kept = pa.Array.from_buffers(pa.binary(), b - a, [None, places, pa.py_buffer(ids.tobytes())])
                yield pa.record_batch([*(batch[n][a:b] for n in ("row", "doc_id", "source")), pa.array(np.diff(first)), kept], names=["row", "doc_id", "source", "n_tokens", "ids"])

    return run


def schedule(sizes: np.ndarray, queue: np.ndarray, shares: np.ndarray, credit: np.ndarray, window: int, slice_: int) -> list[tuple[int, int, int]]:
    """Deficit round-robin: (document, first token, tokens) in serving order.

    ``queue`` is each document's source, ``shares`` the target share of every source and ``credit`` what it
    starts with. A source without documents left gives its share to the others.
    """
    order = [np.flatnonzero(queue == s).tolist()[::-1] for s in range(len(shares))]
    credit, done, out = credit.astype(float).copy(), np.zeros(len(sizes), np.int64), []
    waiting = [s for s in range(len(shares)) if order[s]]
    while waiting:
        whole = sum(shares[s] for s in waiting)
        gain = {s: window * (shares[s] / whole if whole > 0 else 1 / len(waiting)) for s in waiting}
        idle = min((-credit[s] / gain[s] if gain[s] else np.inf) for s in waiting)
        rounds = 1 + max(0, int(idle)) if np.isfinite(idle) else 1  # skip windows in which no source would be served
        for s in waiting:
            credit[s] += gain[s] * rounds
            while credit[s] > 0 and order[s]:
                doc = order[s][-1]
                n = min(slice_, int(sizes[doc] - done[doc]))
                out.append((doc, int(done[doc]), n))
                done[doc] += n
                credit[s] -= n
                if done[doc] == sizes[doc]:
                    order[s].pop()
        waiting = [s for s in waiting if order[s]]
    return out


def _packer(length: int, id_type: str) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(docs: pa.Table, sources: pa.Table) -> pa.Table:
        docs = docs.sort_by("row")
        names = {s: k for k, s in enumerate(sources["source"].to_pylist())}
        queue = np.array([names[s] for s in docs["source"].to_pylist()], int)
        sizes, ids = docs["n_tokens"].to_numpy(), docs["ids"].to_pylist()
        pieces = schedule(sizes, queue, sources["share"].to_numpy(), sources["credit"].to_numpy(), length * WINDOW_SEQUENCES, length)
        at, out = int(sources["begin"][0].as_py()) if len(sources) else 0, []
        for doc, start, n in pieces:
            while n:
                take = min(n, length - at % length)
                if out and out[-1][0] == doc and out[-1][3] == at // length and out[-1][1] + out[-1][2] == start:
                    out[-1][2] += take
                else:
                    out.append([doc, start, take, at // length, at % length])
                start, n, at = start + take, n - take, at + take
        doc, start, n, sequence, offset = np.array(out, np.int64).reshape(-1, 5).T
        values = [np.frombuffer(ids[d], id_type)[s : s + k].astype("<u4").tobytes() for d, s, k in zip(doc, start, n, strict=True)]
        rows = docs.select(["doc_id", "source", "n_tokens"]).take(pa.array(doc))
        more = {"start": start, "length": n, "sequence_id": sequence, "offset": offset, "ids": pa.array(values, pa.binary())}
        return pa.table({"doc_id": rows["doc_id"], "source": rows["source"], "doc_tokens": rows["n_tokens"], **more})

    return run


def pack_documents(docs: DataFrame, ranks_path: str, length: int = 2048, last_id: int = 1, shares: dict[str, float] | None = None, end_of_text: str = "<|endoftext|>") -> DataFrame:
    """Pack all of ``docs`` (doc_id, text, source) into sequences of ``length`` tokens.

    ``ranks_path`` names a byte-level vocabulary as a rank file, present on all nodes; every document gets
    ``last_id`` at its end, so a null or empty text has one token. ``shares`` gives the target proportion of
    sources in tokens; by default they are those of the corpus. A source that is missing there gets nothing
    while others last, and null is a source of its own. All tokens are packed once, and only the very last
    sequence can be short.

    Returns a row for each piece of a document: ``doc_id``, ``source``, ``doc_tokens``, ``start`` (tokens of the
    document before it), ``length``, ``sequence_id``, ``offset`` in that sequence, and ``ids`` (little-endian
    unsigned 32-bit numbers). Documents are dealt over tasks of about four million tokens by a hash, so a large
    source is spread like the others.
    """
    source = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source") if "source" in docs.columns else F.lit("").alias("source")
    texts = docs.select("doc_id", "text", source, F.monotonically_increasing_id().alias("row"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    tokens = stored(texts.mapInArrow(_tokenized(ranks_path, end_of_text, last_id), f"row long, doc_id {id_type}, source string, n_tokens long, ids binary"), "tokens")
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    group = F.pmod(F.xxhash64("row"), F.lit(max(1, round(total / GROUP_TOKENS)))).alias("group")

    sizes = tokens.groupBy(group, "source").agg(F.sum("n_tokens").alias("own"))
    per_source = tokens.groupBy("source").agg(F.sum("n_tokens").alias("all"))
    if shares is None:
        targets = per_source.select("source", (F.col("all") / F.lit(float(max(total, 1)))).alias("share"))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in shares.items()], "source string, share double")
        targets = per_source.join(given, "source", "left").select("source", F.coalesce("share", F.lit(0.0)).alias("share"))
    earlier = lambda *by: (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.groupBy("group").agg(F.sum("own").alias("size")).withColumn("begin", F.coalesce(F.sum("size").over(earlier()), F.lit(0)))
    served = sizes.withColumn("served", F.coalesce(F.sum("own").over(earlier("source")), F.lit(0)))
    carried = served.join(begins, "group").join(targets, "source")
    owed = F.col("share") * F.col("begin") - F.col("served")
    if shares is not None:  # what a source could never have delivered isn't owed for ever
        owed = F.greatest(F.least(owed, F.lit(length * WINDOW_SEQUENCES)), F.lit(-length * WINDOW_SEQUENCES))
    carried = stored(carried.select("group", "source", "share", "begin", owed.cast("double").alias("credit")), "credits")

    width = np.dtype(_encoder(ranks_path, end_of_text).id_type).str
    fields = f"doc_id {id_type}, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"
    return tokens.select("*", group).groupBy("group").cogroup(carried.groupBy("group")).applyInArrow(_packer(length, width), fields)
