"""Byte-level BPE encoding and decoding of whole texts with the tokenizers library.

The vocabulary is a file of ranks: one base64 token and its rank per line. Byte
BPE spells every byte as a printable character, so the ranks become a vocabulary
over those characters, and every way to build a token from two others becomes a
merge, in rank order. Decoding maps ids back to bytes and joins them before any
UTF-8 decoding, so characters that were split over several tokens come out whole.

Most words repeat, so a task encodes each distinct word once. Texts are cut at
single spaces between two words: no token of the split pattern reaches across
the end of a word, and the space belongs to the word after it.

Defined results: null and empty texts have no tokens and decode to no bytes.
Special tokens don't exist here; their spellings are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BATCH_BYTES = 1 << 20
_KNOWN_WORDS = 600_000
_WIDE = re.compile(r"^ | $|\s | \s")
_CUT = re.compile(r"(?<=\S) (?=\S)")
_loaded: dict[str, tuple] = {}


def byte_characters() -> list[str]:
    """The printable character that spells each byte: itself where it is printable, else the next free one from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


def build_tokenizer(ranks: dict[bytes, int]):
    """A byte-level BPE tokenizer that merges by these ranks."""
    from tokenizers import Tokenizer, decoders, models, pre_tokenizers

    spell = byte_characters()
    spelled = {token: "".join(spell[b] for b in token) for token in ranks}
    merges = []
    for token, _ in sorted(ranks.items(), key=lambda x: x[1]):
        cuts = ((token[:i], token[i:]) for i in range(1, len(token)))
        merges += [(spelled[a], spelled[b]) for a, b in sorted((c for c in cuts if c[0] in ranks and c[1] in ranks), key=lambda c: (ranks[c[0]], ranks[c[1]]))]
    tokenizer = Tokenizer(models.BPE({spelled[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


def _load(data: bytes, key: str) -> tuple:
    """The tokenizer and the id-to-bytes tables, made once per Python process."""
    if key not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        ranks = read_ranks(data)
        table = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        _loaded[key] = WordCache(build_tokenizer(ranks)), np.array(table, object)
    return _loaded[key]


class WordCache:
    """Ids of the words met so far, as bytes of 32-bit integers; forgotten when there are too many."""

    def __init__(self, tokenizer):
        self.tokenizer, self.known = tokenizer, {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        cut = [_words(text) for text in texts]
        if len(self.known) > _KNOWN_WORDS:
            self.known = {}
        new = list(set(chain.from_iterable(c[1:] for c in cut)) - self.known.keys())
        coded = self.tokenizer.encode_batch_fast([c[0] for c in cut] + [" " + w for w in new], add_special_tokens=False)
        self.known.update((word, array("I", c.ids).tobytes()) for word, c in zip(new, coded[len(cut) :]))
        ids = self.known.__getitem__
        return [
            np.frombuffer(array("I", first.ids).tobytes() + b"".join(map(ids, words[1:])), np.uint32).astype("<u4", copy=False)
            for first, words in zip(coded, cut)
        ]


def _words(text: str) -> list[str]:
    """Cut a text at its single spaces between two words; the spaces go."""
    return _CUT.split(text) if _WIDE.search(text) else text.split(" ")


def decode(ids: np.ndarray, table: np.ndarray) -> bytes:
    """The bytes that the ids stand for."""
    return b"".join(table[ids].tolist())


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", offsets: bool = False) -> DataFrame:
    """doc_id, ids and decoded (the bytes that the ids decode to) for every row of docs.

    With offsets, also starts and ends: the range of characters each token covers.
    rank_file is read by the session's driver and sent to the executors once.
    """
    return _encoded(docs, rank_file, id_col, text_col, "offsets" if offsets else "ids")


def token_digests(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (ids as little-endian 32-bit integers), decoded_sha256 for every row of docs."""
    return _encoded(docs, rank_file, id_col, text_col, "digests")


_OUTPUT = {
    "ids": "doc_id long, ids array<int>, decoded binary",
    "offsets": "doc_id long, ids array<int>, decoded binary, starts array<int>, ends array<int>",
    "digests": "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
}


def _encoded(docs: DataFrame, rank_file: str, id_col: str, text_col: str, kind: str) -> DataFrame:
    with open(rank_file, "rb") as f:
        data = f.read()
    key = hashlib.sha256(data).hexdigest()
    sent = docs.sparkSession.sparkContext.broadcast(data)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, table = _load(sent.value, key)
        for batch in batches:
            for part in _parts(batch):
                whole = [t or "" for t in part.column(1).to_pylist()]
                if kind == "offsets":  # positions count from the start of the whole text
                    coded = words.tokenizer.encode_batch(whole, add_special_tokens=False)
                    ids = [np.array(e.ids, "<u4") for e in coded]
                else:
                    ids = words.encode(whole)
                texts = [decode(x, table) for x in ids]
                if kind == "digests":
                    columns = [
                        pa.array([len(x) for x in ids], pa.int64()),
                        pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids]),
                        pa.array([hashlib.sha256(x).hexdigest() for x in texts]),
                    ]
                else:
                    columns = [pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())), pa.array(texts, pa.binary())]
                    if kind == "offsets":
                        columns += [pa.array([[o[i] for o in e.offsets] for e in coded], pa.list_(pa.int32())) for i in (0, 1)]
                names = [c.split()[0] for c in _OUTPUT[kind].split(", ")]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, _OUTPUT[kind])


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of about a megabyte of text, or one longer document."""
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, n in enumerate(sizes):
        if held and held + n > _BATCH_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(n)
    if start < batch.num_rows:
        yield batch.slice(start)
