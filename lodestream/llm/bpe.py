"""Byte-level BPE encoding and decoding of whole texts.

Long texts are cut into overlapping chunks that are pre-tokenised in parallel.
A chunk starts at an arbitrary character, so its first pre-tokens may be wrong,
but the split pattern looks only forwards: once a chunk and its predecessor
share a boundary, they agree from there on. The chunks are stitched at the
first shared boundary in each overlap that does not follow white space (how a
run of white space splits depends on what comes after it). This cuts the text
into pieces that can be encoded one by one with the same result as the whole
text. Texts that fit into one chunk are encoded where they stand, without a
shuffle.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The longest look-ahead of the split pattern: the contractions 're, 've, 'll.
_LOOK_AHEAD = 3

ENCODED = "doc_id long, n_tokens long, ids binary"


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=_vocabulary(ranks), special_tokens={})


@lru_cache(maxsize=1)
def _splitter():
    import regex

    return regex.compile(SPLIT_PATTERN)


def read_ranks(path: str) -> bytes:
    """The bytes of a rank file (base64 token and rank per line), about a megabyte."""
    with open(path, "rb") as file:
        return file.read()


def boundaries(text: str) -> np.ndarray:
    """Where pre-tokens start or end in ``text``, both ends of the text included."""
    return np.fromiter((0, *(m.end() for m in _splitter().finditer(text))), np.int64)


def safe_cuts(text: str) -> np.ndarray:
    """The start of ``text`` and all boundaries at which both sides split as they do in the whole text."""
    ends = (m.end() for m in _splitter().finditer(text))
    return np.fromiter((0, *(end for end in ends if not text[end - 1].isspace())), np.int64)


def stitch(chunks: list[str], breaks: list[np.ndarray], size: int) -> list[str]:
    """Cut overlapping chunks into pieces that join to the text at true pre-token boundaries.

    Chunk ``i`` starts at character ``i * size``; ``breaks`` are its safe cuts. Where two chunks share no
    boundary in their overlap (one pre-token fills it, for example), the part
    from the last sure boundary is split anew together with the next chunk.
    """
    pieces, text, cuts, base = [], chunks[0], breaks[0], 0
    for i in range(1, len(chunks)):
        at = i * size
        known = cuts[(cuts <= len(text) - _LOOK_AHEAD) & (cuts >= at - base)] + base
        shared = np.intersect1d(known, breaks[i] + at, assume_unique=True)
        if len(shared):
            cut = int(shared[0])
            pieces.append(text[: cut - base])
            text, cuts = chunks[i][cut - at :], breaks[i][breaks[i] >= cut - at] - (cut - at)
            base = cut
        else:
            safe = cuts[cuts <= len(text) - _LOOK_AHEAD]
            cut = int(safe[-1]) if len(safe) else 0
            pieces.append(text[:cut])
            text = text[cut : at - base] + chunks[i] if cut < at - base else chunks[i][cut + base - at :]
            base += cut
            cuts = safe_cuts(text)
    return [*pieces, text]


def _encode_pieces(pieces: list[str], ranks: bytes) -> np.ndarray:
    encode = _encoding(ranks).encode_to_numpy
    parts = [encode(p, disallowed_special=()) for p in pieces if p]
    return np.concatenate(parts).astype("<u4") if parts else np.zeros(0, "<u4")


def _encoded(doc_ids: list, ids: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        [
            pa.array(doc_ids, pa.int64()),
            pa.array([len(x) for x in ids], pa.int64()),
            pa.array([x.tobytes() for x in ids], pa.binary()),
        ],
        names=["doc_id", "n_tokens", "ids"],
    )


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _encode_short(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        yield _encoded(batch["doc_id"].to_pylist(), [_encode_pieces([t], ranks) for t in batch["text"].to_pylist()])


def _cut(batches: Iterator[pa.RecordBatch], size: int, overlap: int) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches, 16):
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            digest = hashlib.blake2b(text.encode(), digest_size=16).digest()
            for chunk, at in enumerate(range(0, max(len(text) - overlap, 1), size)):
                rows.append({"doc_id": doc_id, "digest": digest, "chunk": chunk, "text": text[at : at + size + overlap]})
        yield pa.RecordBatch.from_pylist(rows, _CHUNK)


_CHUNK = pa.schema([("doc_id", pa.int64()), ("digest", pa.binary()), ("chunk", pa.int32()), ("text", pa.string())])


def edge_boundaries(text: str, size: int, overlap: int) -> np.ndarray:
    """The safe cuts that stitching needs: those in both overlaps, and the last one between them."""
    breaks = safe_cuts(text)
    last = np.searchsorted(breaks, size) - 1
    return np.concatenate([breaks[breaks <= overlap], breaks[max(last, np.searchsorted(breaks, overlap, "right")) :]])


def _pretokenise(batches: Iterator[pa.RecordBatch], size: int, overlap: int) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        breaks = [edge_boundaries(t, size, overlap).astype("<i4").tobytes() for t in batch["text"].to_pylist()]
        yield pa.record_batch([*batch.columns, pa.array(breaks, pa.binary())], names=[*_CHUNK.names, "breaks"])


def _encode_long(group: pa.Table, ranks: bytes, size: int) -> pa.Table:
    """All chunks of one text; a row that stands in the input twice brings each chunk twice."""
    rows = {r["chunk"]: r for r in group.to_pylist()}
    copies = group["chunk"].to_pylist().count(0)
    ordered = [rows[i] for i in sorted(rows)]
    breaks = [np.frombuffer(r["breaks"], "<i4").astype(np.int64) for r in ordered]
    ids = _encode_pieces(stitch([r["text"] for r in ordered], breaks, size), ranks)
    return pa.Table.from_batches([_encoded([ordered[0]["doc_id"]] * copies, [ids] * copies)])


def encode(docs: DataFrame, ranks: bytes, chunk_chars: int = 16384, overlap: int = 256) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``n_tokens`` and ``ids``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    ``ids`` holds the ids as little-endian unsigned 32-bit integers
    (``numpy.frombuffer(ids, "<u4")``). Null and empty texts have no ids;
    repeated rows give repeated results; an empty table gives an empty one.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > chunk_chars + overlap
    short = texts.where(~is_long).mapInArrow(partial(_encode_short, ranks=ranks), ENCODED)
    chunks = texts.where(is_long).mapInArrow(
        partial(_cut, size=chunk_chars, overlap=overlap), "doc_id long, digest binary, chunk int, text string"
    )

    def encode_group(chunks_of_text: pa.Table) -> pa.Table:
        return _encode_long(chunks_of_text, ranks, chunk_chars)

    long = (
        chunks.repartition("digest", "chunk")
        .mapInArrow(partial(_pretokenise, size=chunk_chars, overlap=overlap), "doc_id long, digest binary, chunk int, text string, breaks binary")
        .groupBy("doc_id", "digest")
        .applyInArrow(encode_group, ENCODED)
    )
    return short.unionByName(long)


def _decode(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    vocabulary = _vocabulary(ranks)
    table = dict(zip(vocabulary.values(), vocabulary))
    for batch in _slices(batches):
        texts = [b"".join(map(table.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in batch["ids"].to_pylist()]
        yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``: the bytes of each row's tokens, joined (UTF-8 for whole texts)."""
    schema = StructType([*encoded.schema, StructField("decoded", BinaryType())])
    return encoded.mapInArrow(partial(_decode, ranks=ranks), schema)
