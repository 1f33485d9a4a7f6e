"""SentencePiece encoding and decoding of whole tables of documents.

No piece holds a space mark after another character, so a text falls into words that are
encoded on their own:

* ``bpe`` vocabularies: neighbours are joined in order of rank, as long as the vocabulary has
  the joined piece.  Documents stay where Spark read them.  A task takes some texts at a time and
  joins the pieces of all their distinct words side by side, so nothing is shuffled.
* ``unigram`` vocabularies: the best sum of piece scores.  The corpus' distinct words are exploded
  into substrings of bounded length and equi-joined with the piece table; what matches are the
  edges of the word's lattice.  They are grouped by word and folded, with Spark's ``aggregate``,
  into the places where the word is cut, the bits of one number.  Documents are dealt into chunks
  of a bounded size, and each chunk gets the words that it holds to look them up.

Words of more than 61 characters are rare and are encoded one by one, by the same rules, in time
that grows with their length alone.

Texts are taken as they are (vocabularies with a normaliser need normalised texts), with a
space mark in front.  Characters without a piece become byte pieces.

Defined results: null and empty texts have no pieces, and decode to an empty text.  A literal
space mark in a text is a space.  Repeated rows are encoded one by one.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "▁"
_WORD = f"{MARK}*[^{MARK}\\n]+|{MARK}+|\\n"
_BITS = 61
_APART = 2**31 - 1  # in place of a rank: the vocabulary has no piece that joins both neighbours
_ROWS_AT_ONCE = 200  # rows that a task decodes together


@dataclass(frozen=True)
class Vocabulary:
    """``pieces``: text to (id, score); ``byte_ids``: the piece of each byte."""

    kind: str
    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    unknown: int

    @classmethod
    def load(cls, model_file: str, kind: str) -> Vocabulary:
        """Read a SentencePiece model; ``kind`` is ``bpe`` or ``unigram``, as it was trained."""
        import sentencepiece  # only needed to read such a file

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        return cls(kind, {model.id_to_piece(i): (i, model.get_score(i)) for i in plain}, tuple(byte_ids.get(b, model.unk_id()) for b in range(256)), model.unk_id())

    def table(self, spark: SparkSession) -> DataFrame:
        """(piece, score, rank): ranks from 0, best score first."""
        order = sorted(self.pieces, key=lambda p: (-self.pieces[p][1], p))
        return spark.createDataFrame([(p, self.pieces[p][1], k) for k, p in enumerate(order)], "piece string, score double, rank long")

    @property
    def unknown_score(self) -> float:
        """What a character without a piece counts in a sum of scores."""
        return min((s for _, s in self.pieces.values()), default=0.0) - 10

    def ids(self, word: str, cuts: int | None) -> bytes:
        """The pieces, as 32-bit numbers, of a word that is cut where ``cuts`` has a bit; without cuts, at every character."""
        if len(word) > _BITS:
            places = self._merge(word) if self.kind == "bpe" else self._best(word)
        else:
            places = [k for k in range(len(word) + 1) if cuts is None or cuts >> k & 1]
        out: list[int] = []
        for a, b in zip(places[:-1], places[1:], strict=True):
            found = self.pieces.get(word[a:b])
            out.extend([found[0]] if found else [self.byte_ids[x] for x in word[a:b].encode("utf-8", "replace")])
        return np.array(out, np.int32).tobytes()

    def _merge(self, word: str) -> list[int]:
        """Places where the pieces of a word meet after neighbours have been joined in order of rank."""
        end, before = list(range(1, len(word) + 1)), list(range(-1, len(word)))  # of the piece that starts at a place
        waiting: list[tuple[float, int, int]] = []

        def offer(start: int) -> None:
            if start >= 0 and end[start] < len(word):
                joined = self.pieces.get(word[start : end[end[start]]])
                if joined:
                    heapq.heappush(waiting, (-joined[1], start, end[end[start]]))

        for start in range(len(word)):
            offer(start)
        while waiting:
            _, start, stop = heapq.heappop(waiting)
            middle = end[start]
            if middle and middle < len(word) and end[middle] == stop:  # neither has been joined since
                end[start], end[middle], before[stop] = stop, 0, start
                offer(start)
                offer(before[start])
        return [0, *(e for e in end if e)]

    def _best(self, word: str) -> list[int]:
        """Places where the pieces with the best sum of scores meet."""
        longest, ways = max(map(len, self.pieces), default=1), [(0.0, 0)]
        for stop in range(1, len(word) + 1):
            parts = ((a, self.pieces.get(word[a:stop])) for a in range(max(0, stop - longest), stop))
            ways.append(max([(ways[a][0] + p[1], a) for a, p in parts if p] + [(ways[-1][0] + self.unknown_score, stop - 1)]))
        places = [len(word)]
        while places[-1]:
            places.append(ways[places[-1]][1])
        return places[::-1]


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


def _viterbi(edges: Column, length: Column, unknown_score: float) -> Column:
    """The cuts with the best sum of scores; a character without a piece counts ``unknown_score``."""
    start = F.array(F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("back")))

    def extend(best: Column, end: Column) -> Column:
        def via(from_: Column, score: Column) -> Column:
            return F.struct((best[from_]["total"] + score).alias("total"), from_.cast("int").alias("back"))

        into = F.filter(edges, lambda e: e["start"] + e["size"] == end)
        ways = F.concat(F.transform(into, lambda e: via(e["start"], e["score"])), F.array(via(end - 1, F.lit(unknown_score))))
        return F.concat(best, F.array(F.array_max(ways)))

    best = F.aggregate(F.sequence(F.lit(1), length), start, extend)

    def back(state: Column, at: Column) -> Column:
        hit = state["next"] == at
        return F.struct(F.when(hit, best[at]["back"]).otherwise(state["next"]).alias("next"), F.when(hit, state["cuts"] + _bit(at)).otherwise(state["cuts"]).alias("cuts"))

    return F.aggregate(F.sequence(length, F.lit(1), F.lit(-1)), F.struct(length.alias("next"), F.lit(1).cast("long").alias("cuts")), back)["cuts"]


def cut_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(word, cuts) for distinct ``words`` (word) of up to 61 characters, by the best sum of scores; words without any edge are left out."""
    longest = max(map(len, vocabulary.pieces), default=1)
    word, length, start, size = F.col("word"), F.length("word"), F.col("start"), F.col("size")
    table = vocabulary.table(words.sparkSession).select(F.xxhash64("piece").alias("key"), "score")
    edges = (
        words.where(length.between(1, _BITS))
        .select("word", F.explode(F.sequence(F.lit(0), length - 1)).alias("start"))
        .select("*", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), length - start))).alias("size"))
        .withColumn("key", F.xxhash64(F.substring(word, start + 1, size)))
        .join(F.broadcast(table), "key")  # as long as the vocabulary
        .groupBy("word").agg(F.collect_list(F.struct("score", "start", "size")).alias("edges"))
    )
    return edges.select("word", _viterbi(F.col("edges"), length, vocabulary.unknown_score).alias("cuts"))


class _Joins:
    """The pairs of neighbours that a ``bpe`` vocabulary joins, for many words at a time.

    A piece's number is its rank; a character without a piece has its code point, counted on from there.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        order = sorted(vocabulary.pieces, key=lambda p: (-vocabulary.pieces[p][1], p))
        ranks = {piece: rank for rank, piece in enumerate(order)}
        self.ids = np.array([vocabulary.pieces[p][0] for p in order], np.int32)
        numbers = ranks | {c: len(order) + ord(c) for c in set("".join(order)) - ranks.keys()}
        pairs = {numbers[p[:k]] << 32 | numbers[p[k:]]: rank for p, rank in ranks.items() for k in range(1, len(p)) if p[:k] in numbers and p[k:] in numbers}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[k] for k in self.pairs.tolist()], np.int64)
        self.characters = np.array([(ord(p), rank) for p, rank in ranks.items() if len(p) == 1], np.int64).reshape(-1, 2)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of the piece that joins each pair."""
        if not len(self.pairs):
            return np.full(len(left), _APART)
        pair = left << 32 | right
        at = np.minimum(self.pairs.searchsorted(pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.joined[at], _APART)

    def _join(self, number: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join the characters of words that lie side by side; returns the pieces' numbers and words, each word's together."""
        word = np.repeat(np.arange(len(lengths)), lengths)
        rank = np.full(len(word), _APART)  # of each piece with the next one of its word
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self._rank(number[inner], number[inner + 1])
        ended = []
        while len(word):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            first = np.minimum.reduceat(rank << 32 | np.arange(len(word)), starts)  # the best rank of each word, and its place
            best, at = first >> 32, first & 0xFFFFFFFF
            goes_on = best < _APART
            stays = np.repeat(goes_on, np.diff(starts, append=len(word)))
            ended.append((number[~stays], word[~stays]))
            at = at[goes_on]
            number[at] = best[goes_on]
            stays[at + 1] = False
            rank[at] = rank[at + 1]  # tells whether the word ends here
            at = stays.cumsum()[at] - 1
            number, word, rank = number[stays], word[stays], rank[stays]
            for left in (at[at + 1 < len(word)], at[at > 0] - 1):
                left = left[word[left] == word[left + 1]]
                rank[left] = self._rank(number[left], number[left + 1])
        return tuple(map(np.concatenate, zip(*ended, strict=True))) if ended else (number, word)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words in one array, and for each word where its own start and how many they are."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        short, long = np.flatnonzero(lengths <= _BITS), np.flatnonzero(lengths > _BITS)
        number_of = np.arange(0x110000) + len(self.ids)
        number_of[self.characters[:, 0]] = self.characters[:, 1]
        text = "".join(words[k] for k in short.tolist()) if len(long) else "".join(words)
        number, word = self._join(number_of[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)], lengths[short])

        sizes, ids = np.ones(len(number), np.int64), np.zeros(len(number), np.int32)
        plain = number < len(self.ids)
        ids[plain] = self.ids[number[plain]]
        spelt = [[self.vocabulary.byte_ids[b] for b in chr(c).encode("utf-8", "replace")] for c in (number[~plain] - len(self.ids)).tolist()]
        sizes[~plain] = list(map(len, spelt))
        ids = np.repeat(ids, sizes)
        ids[np.repeat(~plain, sizes)] = list(chain.from_iterable(spelt))

        start, size = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        size[short] = np.bincount(word, sizes, len(short))
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        start[short[word[heads]]] = (sizes.cumsum() - sizes)[heads]
        alone = [np.frombuffer(self.vocabulary.ids(words[k], None), np.int32) for k in long.tolist()]
        size[long] = list(map(len, alone))
        start[long] = len(ids) + size[long].cumsum() - size[long]
        return np.concatenate([ids, *alone]), start, size


def _split_text(text: str | None, split: re.Pattern = re.compile(_WORD)) -> list[str]:
    return split.findall(MARK + text.replace(" ", MARK)) if text else []


def _encode_in_place(documents: DataFrame, vocabulary: Vocabulary, chars_at_once: int) -> DataFrame:
    joins = _Joins(vocabulary)

    def encode_texts(texts: list[str | None]) -> pa.ListArray:
        found = list(map(_split_text, texts))
        codes, words = pd.factorize(np.array(list(chain.from_iterable(found)), object))
        ids, start, size = joins.encode(words.tolist())
        sizes = size[codes]
        ends = np.r_[0, sizes.cumsum()]
        places = np.repeat(start[codes] - ends[:-1], sizes) + np.arange(ends[-1])
        return pa.ListArray.from_arrays(ends[np.cumsum([0, *map(len, found)])].astype(np.int32), ids[places])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chars = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            bounds = [0, *(np.flatnonzero(np.diff(chars // chars_at_once)) + 1).tolist(), len(batch)]
            for first, end in zip(bounds[:-1], bounds[1:], strict=True):
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([part["doc_id"], encode_texts(part["text"].to_pylist())], ["doc_id", "pieces"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, pieces array<int>")


class _Coded(dict):
    """Words' pieces, found when a word is first looked up.  ``cuts``: the cuts of some of the words."""

    def __init__(self, vocabulary: Vocabulary, cuts: dict[str, int]):
        self.vocabulary, self.cuts = vocabulary, cuts

    def __missing__(self, word: str) -> bytes:
        own = self[word] = self.vocabulary.ids(word, self.cuts.pop(word, None))
        return own


def encode(documents: DataFrame, vocabulary: Vocabulary, chunk_chars: int = 5_000_000) -> DataFrame:
    """(doc_id, pieces: array of ids) for each row of ``documents`` (doc_id, text)."""
    if vocabulary.kind == "bpe":
        return _encode_in_place(documents, vocabulary, chars_at_once=500_000)
    total = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // chunk_chars))
    dealt = documents.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 64)), F.lit(chunks)).alias("chunk")).repartition(chunks, "chunk")
    key = documents.schema["doc_id"].dataType.simpleString()

    def list_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, texts in batch.groupby("chunk")["text"]:
                found: set[str] = set()
                for text in texts:
                    found.update(_split_text(text))
                yield pd.DataFrame({"word_chunk": chunk, "word": pd.Series([w for w in found if 1 < len(w) <= _BITS], dtype=object)})

    words = dealt.mapInPandas(list_words, "word_chunk long, word string").repartition("word").distinct()
    every = words.groupBy("word").agg(F.count("word_chunk").alias("chunks")).where("chunks > 0")  # the same columns, so Spark reuses the shuffle
    cuts = words.join(cut_words(every.select("word"), vocabulary), "word")

    def look_up(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        coded = _Coded(vocabulary, dict(zip(known["word"], known["cuts"].tolist(), strict=True)))
        found = [np.frombuffer(b"".join(map(coded.__getitem__, _split_text(t))), np.int32) for t in texts["text"]]
        return pd.DataFrame({"doc_id": texts["doc_id"], "pieces": found})

    return dealt.groupBy("chunk").cogroup(cuts.groupBy("word_chunk")).applyInPandas(look_up, f"doc_id {key}, pieces array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The rows of ``encoded`` (doc_id, pieces) with their ``text``."""
    size = max([vocabulary.unknown, *vocabulary.byte_ids, *(i for i, _ in vocabulary.pieces.values())]) + 1
    parts = [b""] * size
    for piece, (i, _) in vocabulary.pieces.items():
        parts[i] = piece.replace(MARK, " ").encode()
    for byte, i in enumerate(vocabulary.byte_ids):
        if i != vocabulary.unknown:
            parts[i] = bytes([byte])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelt = pa.array(parts, pa.binary())
        for batch in batches:
            for first in range(0, len(batch), _ROWS_AT_ONCE):
                part = batch.slice(first, _ROWS_AT_ONCE)
                own = part["pieces"]
                ends = np.r_[0, pc.fill_null(pc.list_value_length(own), 0).to_numpy(zero_copy_only=False).cumsum()]
                joined = pc.binary_join(pa.ListArray.from_arrays(ends.astype(np.int32), spelt.take(own.flatten())), b"")
                texts = pa.array([t[1:].decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([part["doc_id"], own, texts], ["doc_id", "pieces", "text"])

    key = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "pieces").mapInArrow(run, f"doc_id {key}, pieces array<int>, text string")
