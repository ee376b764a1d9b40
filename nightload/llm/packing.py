"""Best-fit packing of tokenized documents into sequences of a fixed length."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Memory that the ids of known words may take in a worker, and what an entry takes beside word and ids.
CACHE_BYTES, ENTRY_BYTES = 200_000_000, 190
#: White space to str.split() that the tokenizer takes for characters.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: The rules that bring a text into parts for the vocabulary; words of PLAIN are cut into PARTS in the same way.
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PRE_TOKENIZERS = [{"type": "Split", "pattern": {"Regex": SPLIT}, "behavior": "Removed", "invert": True},
                  {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]
#: Lower-case Latin and Cyrillic letters that NFC keeps, and common punctuation.
LETTERS, MARKS = "a-zß-öø-ʯа-џ", r"!-/:-@\[-`{-~¡¿«»‘’“”–—…"
PLAIN = re.compile(f"[{LETTERS}0-9{MARKS}]+")
PARTS = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{LETTERS}]+|[0-9]|[{MARKS}]+")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Codes(dict):
    """Finds the value of a missing key with ``find`` and keeps it."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.find(key)
        return value


class WordIds:
    """Token ids (little-endian, 32 bits each) of the words met so far.

    The vocabulary never joins characters across white space, so a text's ids are those of its
    words in a row, and a frequent word needs to be encoded only once by a worker. The cache
    starts anew when it has taken ``limit`` bytes.

    Encoding a word takes most of its time for the tokenizer's general rules of normalising and
    splitting. So plain words are split here, and the vocabulary gets their parts. Other words, and
    all words if the tokenizer has other rules, are encoded by the tokenizer as a whole.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int):
        self.tokenizer, self.model, self.limit = tokenizer, tokenizer.model, limit
        self.ids, self.bytes = Codes(self._word), 0
        rules = json.loads(tokenizer.to_str())
        self.specials = [t["content"] for t in rules["added_tokens"]]
        self.splits = (rules["normalizer"] == {"type": "Sequence", "normalizers": NORMALIZERS}
                       and rules["pre_tokenizer"] == {"type": "Sequence", "pretokenizers": PRE_TOKENIZERS}
                       and not any(t["normalized"] for t in rules["added_tokens"]))
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_chars = {c: as_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0x21, 0x2030)) if PLAIN.match(c)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, in bytes."""
        known, odd = self.ids.__getitem__, (*SEPARATORS, *self.specials)
        if self.bytes > self.limit:
            self.clear()
        return [self._encoded(t) if any(s in t for s in odd) else b"".join(map(known, t.split())) for t in texts]

    def clear(self) -> None:
        """Forgets all words."""
        self.ids.clear()
        self.bytes = 0

    def _word(self, word: str) -> bytes:
        lower = word.lower()
        if self.splits and PLAIN.fullmatch(lower):
            parts = [p if p.isascii() else "".join(map(self.byte_chars.__getitem__, p)) for p in PARTS.findall(lower)]
            code = _packed([token.id for p in parts for token in self.model.tokenize(p)])
        else:
            code = self._encoded(word)
        self.bytes += len(word) + len(code) + ENTRY_BYTES
        return code

    def _encoded(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)


@cache
def _word_ids(path: str, cache_bytes: int) -> WordIds:
    """One cache for all tasks of a worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(Tokenizer.from_file(path), cache_bytes)


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 max_tokens: int = 4096, end_id: int = 1, cache_bytes: int = CACHE_BYTES,
                 keep_cache: bool = True) -> DataFrame:
    """Tokenizes whole texts and cuts those of over ``max_tokens`` ids, the closing ``end_id`` included.

    Columns: the id, piece (from 0), start (ids of the document before it), length, and ids
    (binary, little-endian unsigned 32-bit). A null text counts as empty and is one piece that
    holds ``end_id`` alone. ``tokenizer_file`` must be readable under that path by every worker.
    A worker keeps up to ``cache_bytes`` of words and their ids; fewer cost time. ``keep_cache`` keeps
    them for its next task too; turn it off where other work follows in the same workers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, step = _word_ids(tokenizer_file, cache_bytes), struct.pack("<I", end_id), 4 * max_tokens
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                coded = [x + end for x in words.encode([t or "" for t in some.column(1).to_pylist()])]
                cuts = [(row, start) for row, ids in enumerate(coded) for start in range(0, len(ids), step)]
                ids = [coded[row][start:start + step] for row, start in cuts]
                yield pa.RecordBatch.from_arrays([
                    some.column(0).take(pa.array([row for row, _ in cuts], pa.int64())),
                    pa.array([start // step for _, start in cuts], pa.int32()),
                    pa.array([start // 4 for _, start in cuts], pa.int64()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary())], names=["id", "piece", "start", "length", "ids"])
        if not keep_cache:
            words.clear()

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary")
            .withColumnRenamed("id", id_col))


class OpenBins:
    """A fixed number of sequences that still take pieces, found by their free space.

    Bit f of ``free`` is set while some open sequence has room for exactly f tokens, so the
    best fit for a piece is the lowest set bit from its length on.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free, self.open, self.bins, self.made = 0, 0, [[] for _ in range(capacity + 1)], 0

    def _take(self, room: int) -> int:
        number = self.bins[room].pop()
        if not self.bins[room]:
            self.free ^= 1 << room
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece; opens a sequence if none has room.

        Beyond the limit the fullest open sequence is closed.
        """
        if fits := self.free >> length:
            room = length + (fits & -fits).bit_length() - 1
            number = self._take(room)
        else:
            room, number = self.capacity, self.made
            self.made += 1
        if left := room - length:
            self.bins[left].append(number)
            self.free |= 1 << left
            self.open += 1
            if self.open > self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
        return number, self.capacity - room


def pack(pieces: DataFrame, keys: list[str], expected: int, capacity: int = 4096, open_bins: int = 8192,
         rows_per_task: int = 25_000) -> DataFrame:
    """Adds sequence_id and offset to ``pieces``, whose column length is at most ``capacity``.

    The pieces (``expected`` says roughly how many there are) are dealt to tasks by a hash of
    ``keys``, about ``rows_per_task`` each, and every task fills its own sequences. With a column of
    their content among the keys, pieces without an id spread too. So the number of tasks grows with
    the input, and each leaves only its last few sequences partly empty. A task takes its pieces in a fixed order, longest
    first, so a task that runs again after a lost executor gives the same sequences.
    """
    tasks = max(1, -(-expected // rows_per_task))
    names = pieces.columns

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = OpenBins(capacity, open_bins), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in placed], pa.int64()),
                 pa.array([at for _, at in placed], pa.int64())], names=[*names, "sequence_id", "offset"])

    added = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return (pieces.repartition(tasks, *keys).sortWithinPartitions(F.desc("length"), *keys)
            .mapInArrow(fill, StructType([*pieces.schema.fields, *added])))
