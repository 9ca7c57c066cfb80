"""Encoding texts to byte-pair tokens and decoding them again.

The most frequent words of the collection are compiled, with their tokens, into
a minimal acyclic automaton that workers map into memory; all other words are
merged pair by pair. Either way gives the same tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.llm.tokens import Encoder, Lexicon, tokenizer_path
from epiwatch.llm.words import blocks, most_frequent, text_bytes
from epiwatch.session import ensure_checkpoint_dir

LONGEST = 64  # bytes of a word in the lexicon


def frequent_words(docs: DataFrame, encoder: Encoder, size: int) -> list[bytes]:
    """About the ``size`` most frequent words of all texts, in byte order.

    A word that never occurs twice within one block of text is not counted.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e = shared.value
        for block in blocks(batches):
            data, bounds = text_bytes(block["text"])
            starts, ends = e.split(data, bounds)
            _, place, n = np.unique(e.reader.spans(e.reader.sums(data), starts, ends), return_index=True, return_counts=True)
            keep = (n > 1) & (ends[place] - starts[place] <= LONGEST)
            whole = data.tobytes()
            words = [whole[a:b] for a, b in zip(starts[place[keep]].tolist(), ends[place[keep]].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(n[keep])], ["word", "n"])

    counts = docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return sorted(bytes(r.word) for r in most_frequent(counts.checkpoint(), "n", size).collect())


def compile_lexicon(words: list[bytes], encoder: Encoder) -> Lexicon:
    """The automaton of sorted distinct words with their tokens."""
    ends = np.cumsum([len(w) for w in words], dtype=np.int64) if words else np.empty(0, np.int64)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(words)]
    return Lexicon.build(words, *encoder.merge(np.frombuffer(b"".join(words), np.uint8), starts, ends))


def encode_texts(docs: DataFrame, tokenizer: str, lexicon_size: int = 1 << 16) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit numbers) of every whole text.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file. NULL is an
    empty text, without tokens; repeated rows are kept.
    """
    encoder = Encoder.load(tokenizer)
    lexicon = compile_lexicon(frequent_words(docs, encoder, lexicon_size), encoder).packed()
    context = docs.sparkSession.sparkContext
    shared, packed = context.broadcast(encoder), context.broadcast(lexicon)  # bounded by the vocabulary and lexicon_size

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e = shared.value
        if e.lexicon is None:
            e.lexicon = Lexicon.mapped(packed.value)
        for block in blocks(batches):
            ids, bounds = e.encode(block["text"])
            whole, cuts = ids.astype("<u4").tobytes(), (4 * bounds).tolist()
            column = pa.array([whole[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(np.diff(bounds)), column], ["doc_id", "n_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary")


def decode_tokens(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """Add to the rows of ``encode_texts`` the ``text`` that their ids stand for.

    Bytes that form no character become the replacement character; NULL ids
    give an empty text.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(Encoder.load(tokenizer))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 1000):
                part = batch.slice(row, 1000)
                rows = [x or b"" for x in part["ids"].to_pylist()]
                bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in rows])])
                data, cuts = shared.value.decode(np.frombuffer(b"".join(rows), "<u4"), bounds)
                whole, cuts = data.tobytes(), cuts.tolist()
                texts = [whole[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["n_tokens"], part["ids"], pa.array(texts, pa.string())], ["doc_id", "n_tokens", "ids", "text"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "n_tokens", "ids").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary, text string")


def token_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Checksums of every document's tokens and of the text decoded from them."""
    path = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return decode_tokens(encode_texts(docs, path), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256")
    )
