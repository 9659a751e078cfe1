"""Packing tokenised documents into fixed-length sequences.

Documents become token ids with an end id. Only documents longer than a
sequence are cut. The pieces are packed best fit decreasing: from the longest
piece down, each goes where it leaves the least room. Equal pieces are
interchangeable, so the packing is decided on the number of pieces of each
length (at most one count for each possible length), with a segment tree that
finds the tightest open sequence. The resulting plan says, for runs of equal
pieces, where they go; applying it numbers the pieces of each length and
looks their place up, in parallel.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hackledger.session import materialize
from hackledger.sources.tables import read_table

SEQUENCE = 2048
#: Words whose ids a Python worker remembers (about 200 bytes each).
CACHED_WORDS = 1_000_000
#: Text that is tokenised at once, or a single longer text.
BLOCK_BYTES = 8 << 20
#: Groups that the pieces of one length are numbered in.
LENGTH_GROUPS = 256
_PIECES = "doc_id long, piece int, start long, length long, ids binary"
_PIECE_TYPES = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}


#: Latin letters that normalisation only lower-cases, as Python does.
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-įıĲ-ſ]+")
_LATIN_WORD = rf"\A(?P<core>{_LATIN.pattern})(?P<mark>[.,;:!?]*)\z"


class ModelCharacters(dict):
    """How a tokenizer's model writes each character."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = "".join(p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(code)))
        return self[code]


class WordTokenizer:
    """Token ids of texts by a tokenizer that treats white-space separated words independently.

    Ids of words are remembered, and a word's closing punctuation is looked
    up apart, so that most words need no new tokenisation.
    """

    loaded: tuple[tuple[int, str], WordTokenizer] | None = None

    def __init__(self, definition: str, dtype: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.code, self.known = Tokenizer.from_str(definition), {"<u2": "H", "<u4": "I"}[dtype], {}
        # Normal lower-case words can go straight to the model, written in its own characters, if that gives the same ids.
        self.characters = ModelCharacters(self.tokenizer)
        self.normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self.lowers = self.normal("WORD") == "word"
        self.direct = all(self._plain_ids(w) == self.tokenizer.encode(w, add_special_tokens=False).ids
                          for w in ("a", "word", "counterexample", "über", "été"))

    def _plain_ids(self, word: str) -> list[int]:
        """Ids of a word of lower-case letters in composed form."""
        return [t.id for t in self.tokenizer.model.tokenize(word.translate(self.characters))]

    @classmethod
    def get(cls, definition: str, dtype: str) -> WordTokenizer:
        """The worker's tokenizer for a definition, kept between tasks."""
        key = (hash(definition), dtype)
        if cls.loaded is None or cls.loaded[0] != key:
            cls.loaded = key, cls(definition, dtype)
        return cls.loaded[1]

    def _split(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Letters of each word, in lower case if that changes nothing, and its closing punctuation; other words whole.

        Some letters become a letter and a mark when normalised, and marks join
        the punctuation after them, so such words stay whole too.
        """
        latin = pc.extract_regex(words, _LATIN_WORD)
        core, mark, others = pc.struct_field(latin, [0]), pc.struct_field(latin, [1]), pc.is_null(latin)
        parts = []
        for word in words.filter(others).to_pylist():
            letters = word.rstrip(".,;:!?")
            apart = letters.isalpha() and self.normal(letters).isalpha()
            parts.append((letters, word[len(letters):]) if apart else (word, ""))
        return (pc.replace_with_mask(pc.utf8_lower(core) if self.lowers else core, others, pa.array([p[0] for p in parts], words.type)),
                pc.replace_with_mask(mark, others, pa.array([p[1] for p in parts], words.type)))

    def _ids(self, parts: list[str]) -> list[bytes]:
        """Ids of each of the distinct parts, remembered for later calls."""
        fresh = {p: b"" for p in parts if p not in self.known}
        rest = []
        for p in fresh:
            if self.direct and _LATIN.fullmatch(p) and p == p.lower():
                fresh[p] = self.pack(*self._plain_ids(p))
            else:
                rest.append(p)
        for p, e in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            fresh[p] = self.pack(*e.ids)
        ids = [fresh[p] if p in fresh else self.known[p] for p in parts]
        if len(self.known) + len(fresh) <= CACHED_WORDS:
            self.known.update(fresh)
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids, as little-endian numbers of the chosen type. Texts must not be null."""
        split = pc.split_pattern(pc.replace_substring(texts.cast(pa.large_string()), "\n", " "), " ")
        # Every word and part is looked up once; the texts are then put together from the numbers of their parts.
        words = split.flatten().dictionary_encode()
        both = pa.chunked_array(self._split(words.dictionary)).combine_chunks().dictionary_encode()
        ids = self._ids(both.dictionary.to_pylist())
        part_of_word = both.indices.to_numpy().reshape(2, -1).T
        parts = part_of_word[words.indices.to_numpy()].ravel()
        table = pa.array(ids, pa.large_binary())
        joined = table.take(pa.array(parts))
        ends = np.frombuffer(joined.buffers()[1], "<i8")[2 * split.offsets.to_numpy()]
        data = memoryview(joined.buffers()[2] or b"")
        return [bytes(data[i:j]) for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def pack(self, *ids: int) -> bytes:
        """Ids as little-endian numbers of the chosen type."""
        return struct.pack(f"<{len(ids)}{self.code}", *ids)


def default_tokenizer() -> str:
    """Path of the word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def id_type(definition: str) -> str:
    """Smallest of the 16- and 32-bit types that holds every id of a tokenizer."""
    d = json.loads(definition)
    most = max([*d["model"]["vocab"].values(), *(t["id"] for t in d["added_tokens"])])
    return "<u2" if most < 1 << 16 else "<u4"


def token_pieces(docs: DataFrame, tokenizer: str, dtype: str = "<u4", size: int = SEQUENCE, end_id: int = 0) -> DataFrame:
    """Tokenise documents and cut those longer than ``size``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``
    (little-endian numbers of ``dtype``). ``tokenizer`` is the path of a
    definition file; its content travels to the tasks. A null or empty text
    is one piece holding the end id. Only ``doc_id`` and ``text`` are read.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    width, end = np.dtype(dtype).itemsize, np.array([end_id], dtype).tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer.get(definition, dtype)
        for batch in filter(len, batches):
            blocks = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype="int64") // BLOCK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), batch.num_rows]
            for at, to in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(at, to - at)
                rows = []
                for doc, ids in zip(part["doc_id"].to_pylist(), words.encode(part["text"])):
                    ids += end
                    for n, i in enumerate(range(0, len(ids), size * width)):
                        cut = ids[i:i + size * width]
                        rows.append((doc, n, i // width, len(cut) // width, cut))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PIECE_TYPES.values())], [*_PIECE_TYPES])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(pieces, _PIECES)


class OpenSequences:
    """Segment tree over the room left in open sequences, counting those with each amount."""

    def __init__(self, size: int):
        self.first = 1 << size.bit_length()
        self.count = [0] * (2 * self.first)

    def add(self, room: int, sequences: int) -> None:
        at = self.first + room
        while at:
            self.count[at] += sequences
            at //= 2

    def tightest(self, need: int) -> int | None:
        """Least room of at least ``need`` that some open sequence has."""
        at = self.first + need
        if self.count[at]:
            return need
        while at > 1 and (at % 2 or not self.count[at + 1]):
            at //= 2
        if at <= 1:
            return None
        at += 1
        while at < self.first:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        return at - self.first


def best_fit_plan(counts: dict[int, int], size: int = SEQUENCE) -> pd.DataFrame:
    """Best fit decreasing for ``counts`` pieces of each length.

    Each row places a run of equal pieces: from number ``rank`` of its
    ``length`` on, ``each`` of them go to every sequence from ``sequence`` on,
    starting at ``offset``.
    """
    tree, stacks, runs, used = OpenSequences(size), {}, [], 0

    def put(room: int, first: int, n: int) -> None:
        if room and n:
            tree.add(room, n)
            stacks.setdefault(room, []).append((first, n))

    for length in sorted((n for n, c in counts.items() if c), reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, each = size, size // length
                first, free = used, -(-left // each)
                used += free
            else:
                first, free = stacks[room].pop()
                tree.add(room, -free)
                each = room // length
            placed = min(left, free * each)
            runs.append((length, rank, first, each, size - room))
            full, rest = divmod(placed, each)
            put(room - each * length, first, full)
            if rest:
                put(room - rest * length, first + full, 1)
            put(room, first + full + bool(rest), free - full - bool(rest))
            rank, left = rank + placed, left - placed
    return pd.DataFrame(runs, columns=["length", "rank", "sequence", "each", "offset"]).astype("int64")


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length`` (1 to ``size``).

    ``pieces`` is read twice and should be a stored table. Repeated rows are
    packed as often as they occur.
    """
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(LENGTH_GROUPS)))
    cells = grouped.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    cells = materialize(cells.withColumn("before", before), "length-groups")
    counts = {r["length"]: r["n"] for r in cells.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = best_fit_plan(counts, size).sort_values(["length", "rank"])
    keys = plan["length"].to_numpy() * (1 << 48) + plan["rank"].to_numpy()
    runs = {c: plan[c].to_numpy() for c in plan.columns}

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() * (1 << 48) + rank.to_numpy(), "right") - 1
        sequence, inside = np.divmod(rank.to_numpy() - runs["rank"][at], runs["each"][at])
        return pd.DataFrame({"sequence_id": runs["sequence"][at] + sequence,
                             "offset": runs["offset"][at] + inside * length.to_numpy()})

    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    numbered = grouped.withColumn("number", number).join(cells.drop("n"), ["length", "part"])
    spot = F.pandas_udf(place, "sequence_id long, offset long")("length", F.col("before") + F.col("number"))
    return numbered.withColumn("spot", spot).select(*pieces.columns, "spot.sequence_id", "spot.offset")


def packed_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Place of every piece of every document, with the CRC-32 of its ids as 32-bit little-endian numbers."""
    pieces = token_pieces(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(materialize(pieces, "token-pieces"))


def run_packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents of the folder into sequences of 2048 tokens."""
    return packed_documents(read_table(spark, folder, "documents"), tokenizer or default_tokenizer())
