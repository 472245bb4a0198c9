"""Byte-pair encoding and decoding of whole documents.

Ids equal those of the tokenizers library for the same vocabulary file, but
are found with much less work. The vocabularies served here drop white space
before merging, so every stretch between white space encodes on its own:
each worker encodes a stretch once and looks repeats up.

A stretch without any white space can be as long as the document (scripts
without spaces, encoded data). It is encoded as a tree: halves are cut down
to short leaves, the library encodes all leaves in one parallel call, and
neighbours are then joined. At a join the ids on both sides may be wrong, as
merges were cut off there. A window around the join is encoded again and
grows until it agrees with both sides on tokens and their places; from there
outwards the sides are right, since a token sequence is the encoding of its
text as soon as all neighbouring tokens are.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType
from tokenizers import Tokenizer

from downfield.llm.codes import groups
from downfield.sources.tables import read_table

# Stretches longer than this are encoded as a tree of leaves of at most this many characters.
LEAF_CHARS = 2048
# A worker forgets its looked-up stretches beyond this number, which bounds its memory.
REMEMBERED = 1_000_000
# Texts are looked up in groups of about this many characters.
GROUP_CHARS = 1_000_000
# New stretches are normalised and split together, so many at a time.
TOGETHER = 500
# Control characters that Python splits at, but that are not white space in Unicode.
NOT_SPACE = "\x1c\x1d\x1e\x1f"
SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")

ENCODED = "struct<ids: binary, n_tokens: bigint>"


class Codec:
    """Encodes and decodes texts with one vocabulary; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: str, leaf_chars: int = LEAF_CHARS):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.leaf_chars = leaf_chars
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        if self._ids(["ab cd  .e"])[0] != b"".join(self._ids(["ab", "cd", ".e"])):
            raise ValueError("this vocabulary keeps white space; only those that drop it are served")
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)]

    def _ids(self, stretches: list[str]) -> list[bytes]:
        """Encode one by one, by the library's whole chain."""
        found = self.tokenizer.encode_batch_fast(stretches, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _ids_together(self, stretches: list[str]) -> list[bytes]:
        """As _ids, but normalised and split as one text, which takes the library much less time."""
        text = self.tokenizer.normalizer.normalize_str(" ".join(stretches))
        if text.count(" ") != len(stretches) - 1:
            return self._ids(stretches)
        pieces, merge, found, current = self.pieces, self.tokenizer.model.tokenize, [], []
        end = text.find(" ")
        for piece, (start, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            while 0 <= end < start:
                found.append(b"".join(current))
                current = []
                end = text.find(" ", end + 1)
            ids = pieces.get(piece)
            if ids is None:
                ids = pieces[piece] = array("I", [x.id for x in merge(piece)]).tobytes()
            current.append(ids)
        found.append(b"".join(current))
        if len(pieces) > REMEMBERED // 8:
            pieces.clear()
        return found + [b""] * (len(stretches) - len(found))

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for null."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        group, chars = [], 0
        for text in texts:
            text = text or ""
            group.append(SPACE.split(text) if any(c in text for c in NOT_SPACE) else text.split())
            chars += len(text)
            if chars >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, chars = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> Iterator[bytes]:
        looked_up = [list(map(self.known.get, parts)) for parts in group]
        new = {x for parts, ids in zip(group, looked_up, strict=True) if None in ids for x, found in zip(parts, ids, strict=True) if found is None}
        long = {x for x in new if len(x) > self.leaf_chars}
        special = [x for x in new - long if any(s in x for s in self.special)]
        plain = list(new.difference(long, special))
        fresh = dict(zip(special, self._ids(special), strict=True))
        for i in range(0, len(plain), TOGETHER):
            some = plain[i : i + TOGETHER]
            fresh.update(zip(some, self._ids_together(some), strict=True))
        if len(self.known) + len(fresh) > REMEMBERED:
            self.known.clear()
        self.known.update(fresh)
        fresh.update({x: _tree_encode(self.tokenizer, x, self.leaf_chars) for x in long})
        for parts, ids in zip(group, looked_up, strict=True):
            yield b"".join([fresh[x] if found is None else found for x, found in zip(parts, ids, strict=True)] if None in ids else ids)

    def forget(self) -> None:
        """Give back the memory of all stretches met so far."""
        self.known.clear()
        self.pieces.clear()
        pa.default_memory_pool().release_unused()

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(numbers, skip_special_tokens=False)
        tokens = self.tokens
        return " ".join([tokens[i] for i in numbers])


class _Part:
    """Tokens of text[start:end], with the place of each in the text."""

    def __init__(self, encoding, start: int, end: int):
        self.start, self.end = start, end
        self.ids = np.array(encoding.ids, "<u4")
        self.places = np.array(encoding.offsets, np.int64).reshape(-1, 2) + start

    def boundary(self, places: np.ndarray, ids: np.ndarray, low: int, high: int, first: bool) -> tuple[int, int] | None:
        """Where another encoding has the same two tokens around a boundary between low and high.

        Returns the indexes of the token after the boundary, here and there.
        A boundary inside a character's bytes does not count.
        """
        here = {(*self.places[i - 1], *self.places[i], self.ids[i - 1], self.ids[i]): i for i in self._clean(self.places, low, high)}
        shared = [(here[k], j) for j in self._clean(places, low, high) if (k := (*places[j - 1], *places[j], ids[j - 1], ids[j])) in here]
        return (shared[0] if first else shared[-1]) if shared else None

    @staticmethod
    def _clean(places: np.ndarray, low: int, high: int) -> range | np.ndarray:
        a, b = np.searchsorted(places[:, 0], [low, high], side="left")
        at = np.arange(max(a, 1), b)
        return at[places[at - 1, 1] <= places[at, 0]]


def _tree_encode(tokenizer: Tokenizer, text: str, leaf_chars: int) -> bytes:
    """Encode a long stretch without white space by halves."""
    cuts = [0, len(text)]
    while max(np.diff(cuts)) > leaf_chars:
        cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:], strict=False))})
    spans = list(zip(cuts, cuts[1:], strict=False))
    leaves = tokenizer.encode_batch([text[a:b] for a, b in spans], add_special_tokens=False)
    parts = [_Part(x, a, b) for x, (a, b) in zip(leaves, spans, strict=True)]
    while len(parts) > 1:
        joined = [_join(tokenizer, text, a, b) for a, b in zip(parts[::2], parts[1::2], strict=False)]
        parts = joined + parts[len(joined) * 2 :]
    return parts[0].ids.tobytes()


def _join(tokenizer: Tokenizer, text: str, left: _Part, right: _Part) -> _Part:
    """Join neighbours by encoding a growing window around their seam until it agrees with both."""
    seam, reach = left.end, 32
    while True:
        low, high = max(left.start, seam - reach), min(right.end, seam + reach)
        window = _Part(tokenizer.encode(text[low:high], add_special_tokens=False), low, high)
        before = (0, 0) if low == left.start else left.boundary(window.places, window.ids, low, seam, first=True)
        after = (len(right.ids), len(window.ids)) if high == right.end else right.boundary(window.places, window.ids, seam, high, first=False)
        if before and after:
            window.ids = np.concatenate([left.ids[: before[0]], window.ids[before[1] : after[1]], right.ids[after[0] :]])
            window.places = np.concatenate([left.places[: before[0]], window.places[before[1] : after[1]], right.places[after[0] :]])
            window.start, window.end = left.start, right.end
            return window
        reach *= 2


_CODECS: dict[int, Codec] = {}


def worker_codec(vocabulary: Broadcast) -> Codec:
    """This worker's codec for a broadcast vocabulary, made once."""
    key = hash(vocabulary.value)
    if key not in _CODECS:
        _CODECS[key] = Codec(vocabulary.value)
    return _CODECS[key]


def read_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file (a few MB); by default word_bpe_49k.json in the folder TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, vocabulary: Broadcast, text: str = "text", into: str = "encoding", back: bool = False) -> DataFrame:
    """Add the ids of each row's whole text as a struct of ids (binary) and n_tokens.

    With `back` the struct also has `decoded`, the text that the ids stand
    for, made by the same worker. A null or empty text has no ids. Rows are
    independent: repeated rows and null keys stay as they are. A column
    already named `into` is replaced.
    """

    docs = docs.drop(into)
    column = docs.columns.index(text)
    kind = ENCODED[:-1] + ", decoded: string>" if back else ENCODED

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(vocabulary)
        for batch in batches:
            # Results leave the worker in small batches, however large the texts.
            for first, texts in groups(batch.column(column)):
                ids = pa.array(list(codec.encode_all(texts)), pa.binary())
                fields = {"ids": ids, "n_tokens": pa.array([len(x.as_py()) // 4 for x in ids], pa.int64())}
                if back:
                    fields["decoded"] = pa.array([codec.decode(x.as_py()) for x in ids], pa.string())
                found = pa.StructArray.from_arrays(list(fields.values()), list(fields))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, len(texts)).columns, found], [*batch.schema.names, into])
                # Whole rows pass through here, which leaves less room for memories.
                if len(codec.known) > REMEMBERED // 8:
                    codec.forget()
        # The worker lives on and goes to other work.
        codec.forget()

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(into, DataType.fromDDL(kind))]))


def decode(tokens: DataFrame, vocabulary: Broadcast, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that each row's ids stand for; no ids give an empty text."""

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = worker_codec(vocabulary)
        for batch in batches:
            yield pa.array([codec.decode(x.as_py() or b"") for x in batch], pa.string())

    return tokens.withColumn(into, run(F.col(ids)))


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again and return both as digests, with the number of tokens."""
    vocabulary = read_vocabulary(spark)

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = worker_codec(vocabulary)
        for batch in batches:
            rows = []
            for ids in codec.encode_all(x.as_py() for x in batch):
                rows.append(
                    {
                        "n_tokens": len(ids) // 4,
                        "ids_sha256": hashlib.sha256(ids).hexdigest(),
                        "decoded_sha256": hashlib.sha256(codec.decode(ids).encode()).hexdigest(),
                    }
                )
            yield pa.array(rows, pa.struct({"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}))

    docs = read_table(spark, data_dir, "documents").select("doc_id", digests("text").alias("d"))
    return docs.select("doc_id", "d.*")
