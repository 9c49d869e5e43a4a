"""Token counts of whole texts from the pieces of each distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import stored
from gridcast.llm.vocabulary import find, frequent, rare_lists, word_uses
from gridcast.llm.words import hashed_words, text_bytes


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _pieces(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        for batch in batches:
            for at in range(0, len(batch), 20_000):
                part = batch.slice(at, 20_000)
                found = tokenizer.encode_batch_fast(part["spelling"].to_pylist(), add_special_tokens=False)
                yield pa.record_batch([part["word"], part["uses"], pa.array([len(x.ids) for x in found], pa.int64())], names=["word", "uses", "pieces"])

    return run


def _summer(known: np.ndarray, pieces: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_bytes = np.diff(text_bytes(batch["text"])[1])
            for a, b, words, first in hashed_words(batch["text"], fold=False):
                text, at = np.repeat(np.arange(b - a), np.diff(first)), find(known, words)
                common = np.bincount(text[at >= 0], pieces[at[at >= 0]], b - a).astype(np.int64)
                rare = rare_lists(words[at < 0], text[at < 0], b - a)
                yield pa.record_batch([batch["row"][a:b], batch["doc_id"][a:b], pa.array(n_bytes[a:b]), pa.array(common), rare], names=["row", "doc_id", "n_bytes", "n", "rare"])

    return run


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row of ``docs`` (doc_id, text).

    ``tokenizer_path`` names a ``tokenizers`` file, present on all nodes, whose pre-tokenizer drops white
    space; then no piece crosses a space, and a text's count is the sum over its words. Each distinct word of
    the corpus is tokenized once. Special strings inside texts count as the library's default has them, and
    none are added. A null text counts as an empty one, which has no tokens; a null id stays null.
    """
    texts = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    table = word_uses(texts, fold=False, spell=True).mapInArrow(_pieces(tokenizer_path), "word long, uses long, pieces long")
    table = stored(table, "pieces")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = f"row long, doc_id {id_type}, n_bytes long, n long, rare array<struct<word: long, uses: long>>"
    partial = stored(texts.mapInArrow(_summer(*frequent(table, "pieces")), fields), "token-sums")
    rare = partial.select("row", F.inline("rare")).join(table.select("word", "pieces"), "word")
    rare = rare.groupBy("row").agg(F.sum(F.col("uses") * F.col("pieces")).alias("more"))
    return partial.join(rare, "row", "left").select("doc_id", "n_bytes", (F.col("n") + F.coalesce("more", F.lit(0))).alias("n_tokens"))
