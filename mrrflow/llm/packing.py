"""Packing tokenized documents into training sequences of a fixed length, by bin completion.

A document becomes token ids plus an end id; one longer than a sequence is cut into full pieces and a rest.
Lengths are whole numbers up to the sequence length, so how pieces can be combined depends only on how many there
are of each length.  That table has at most ``capacity`` rows at any corpus size; the search runs on it:

* the *best-fit* solution (longest piece first, each into the fullest sequence with room) is the first incumbent;
* if it needs more sequences than the *waste bound* proves necessary, a branch-and-bound search completes the sequence
  around the longest piece left with each *undominated filling*: one in which no piece that is left over could stand
  in for a piece, or for several, without overflowing.  A branch ends when its sequences and the waste bound of
  what is left can't beat the incumbent; the best-fit solution of what is left may replace the incumbent;
* one step fills many sequences alike where there are many pieces of the lengths it takes.

Spark numbers the pieces of each length and looks up the place that the solution gives to each number, so no piece
passes through the driver.  ``EFFORT`` bounds the branches tried; it can cost sequences, never pieces.

Defined results: NULL and empty texts are a single end id; repeated rows are packed each; an empty table gives an
empty result.
"""

from __future__ import annotations

import json
import os
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from mrrflow.session import new_workspace
from mrrflow.sources.tables import publish_table

CAPACITY = 4096
END_ID = 1
EFFORT = 100
# Fillings tried per branch, and distinct lengths tried for each of a filling's pieces.
FILLINGS = 16
# Words whose ids a Python worker remembers; beyond that it starts anew.
REMEMBERED = 600_000
# str.split() also splits at these four, which the tokenizer takes for punctuation.
NOT_SPACE = "\x1c\x1d\x1e\x1f"

# Stands between words that are asked for together.
MARK = "|"

# Normalization steps that change no lower-case word of letters up to U+00FF.
SPARING_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "},
)

_encoders: dict[str, WordEncoder] = {}


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_plain(text: str) -> bool:
    """Whether ``text`` is in lower case and has no letter beyond U+00FF."""
    return text == text.lower() and (text.isascii() or max(text) <= "\xff")


class WordEncoder:
    """Token ids of whole texts, as little-endian 32-bit bytes, from ids remembered per word.

    It holds for tokenizers that drop white space, fold case and never merge across words.  Words are remembered in
    lower case, save those with letters beyond U+00FF, whose case and composition may depend on their neighbours.
    """

    def __init__(self, definition: str):
        self.tokenizer = self.for_plain = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        steps = parts.get("normalizer") or {}
        if all(step in SPARING_STEPS for step in steps.get("normalizers", [steps])):
            # Normalizing takes a third of the tokenizer's time.
            self.for_plain = Tokenizer.from_str(json.dumps({**parts, "normalizer": None}))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self._words(text) for text in texts]
        self._learn(set().union(*[words for words in split if words is not None]))
        ids = self.known.__getitem__
        whole = iter(self._ask([text for text, words in zip(texts, split) if words is None]))
        return [next(whole) if words is None else b"".join(map(ids, words)) for words in split]

    @staticmethod
    def _words(text: str) -> list[str] | None:
        """The words to look up; None where the tokenizer must see the whole text."""
        if "<|" in text or any(c in text for c in NOT_SPACE):
            return None
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return [w.lower() if w.isascii() else w for w in text.split()]
        return text.lower().split()

    def _ask(self, texts: list[str]) -> list[bytes]:
        tokenizer = self.for_plain if all(map(is_plain, texts)) else self.tokenizer
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False) if texts else []
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _ask_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word.  Many words are asked for as one text, with a mark between them that is a token of its own."""
        mark = np.frombuffer(self._ask([MARK])[0], "<u4")
        if len(mark) != 1:
            return self._ask(words)
        groups = [words[i : i + 500] for i in range(0, len(words), 500)]
        found = []
        for group, ids in zip(groups, self._ask([f" {MARK} ".join(group) for group in groups])):
            ends = (4 * np.flatnonzero(np.frombuffer(ids, "<u4") == mark)).tolist()
            if len(ends) == len(group) - 1:
                found += [ids[start:end] for start, end in zip([0, *[end + 4 for end in ends]], [*ends, len(ids)])]
            else:  # a word holds the mark
                found += self._ask(group)
        return found

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        new = [w for w in words if w not in known]
        # Punctuation that follows the last letter is tokenized apart from it.
        stems = {w: w.rstrip(string.punctuation) for w in new if w[-1] in string.punctuation}
        stems = {w: stem for w, stem in stems.items() if stem[-1:].isalpha()}
        needed = {w for w in new if w not in stems} | {part for w, stem in stems.items() for part in (stem, w[len(stem) :])}
        marked, plain, others = [], [], []
        for w in needed:
            if w not in known:
                (marked if MARK in w else plain if is_plain(w) else others).append(w)
        known.update(zip(marked, self._ask(marked)))
        known.update(zip(plain, self._ask_words(plain)))
        known.update(zip(others, self._ask_words(others)))
        known.update((w, known[stem] + known[w[len(stem) :]]) for w, stem in stems.items())


def encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer definition, kept for as long as the Python worker lives."""
    if definition not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def cut_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's pieces: ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (little-endian 32-bit).

    ``tokenizer`` is the path of a definition file, by default the one in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or tokenizer_file(), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())  # a few MB, whatever the corpus

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for some in range(0, batch.num_rows, 256):
                part = batch.slice(some, 256)
                rows, pieces, starts, ids = [], [], [], []
                for row, found in enumerate(encode([t or "" for t in part.column(1).to_pylist()])):
                    found += end
                    for piece, at in enumerate(range(0, len(found), 4 * capacity)):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(at // 4)
                        ids.append(found[at : at + 4 * capacity])
                lengths = pa.array([len(i) // 4 for i in ids], pa.int64())
                columns = [part.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [*columns, lengths, pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"]
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary"
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY, effort: int = EFFORT) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each goes to and its ``offset`` there; sequences have no gaps.

    ``pieces`` has a ``length`` from 1 to ``capacity``; its other columns are kept.
    """
    spark = pieces.sparkSession
    schema = T.StructType([*pieces.schema, T.StructField("_task", T.IntegerType()), T.StructField("_nth", T.LongType())])
    numbered = publish_table(pieces.mapInArrow(_number_by_length, schema), new_workspace(spark, "pieces"))
    counts = numbered.groupBy("_task", "length").agg(F.count(F.lit(1)).alias("_count"))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    # A row per task and length: what the window sorts for a length grows with the number of tasks, not of pieces.
    counts = publish_table(
        counts.withColumn("_before", F.coalesce(F.sum("_count").over(earlier), F.lit(0))), new_workspace(spark, "piece-counts")
    )
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_count").alias("n")).collect()}
    places = spark.sparkContext.broadcast(Places(fill_sequences(by_length, capacity, effort), capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, number):  # no annotations: Spark would have to resolve them from this module
        return places.value.of(length.to_numpy(), number.to_numpy())

    place = place.asNondeterministic()  # evaluated once, not for each of its fields
    counts = counts.drop("_count").hint("merge")  # its file is small for what it holds, too small a sign for a broadcast
    found = numbered.join(counts, ["_task", "length"]).withColumn("_place", place("length", F.col("_nth") + F.col("_before")))
    return found.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: ``sequence_id``, ``n_tokens`` and its ``ids``, from packed pieces with their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # at most ``capacity`` tokens in all
    whole = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), whole.alias("ids"))


def _number_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the task's number and each row's number among the task's rows of its length."""
    from pyspark import TaskContext

    task = TaskContext.get().partitionId()
    seen: Counter = Counter()
    for batch in batches:
        numbers = []
        for length in batch.column("length").to_pylist():
            numbers.append(seen[length])
            seen[length] += 1
        added = [pa.array([task] * batch.num_rows, pa.int32()), pa.array(numbers, pa.int64())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "_task", "_nth"])


class Places:
    """Where the pieces of each length go, as runs: the run's first number, copies per sequence, first sequence, offset."""

    def __init__(self, solution: list[tuple[int, tuple[int, ...]]], capacity: int):
        runs: dict[int, list[tuple[int, int, int, int]]] = {}
        used: Counter = Counter()
        first = 0
        for times, lengths in solution:
            offset = 0
            for length, copies in sorted(Counter(lengths).items(), reverse=True):
                runs.setdefault(length, []).append((used[length], copies, first, offset))
                used[length] += times * copies
                offset += length * copies
            first += times
        self.runs = {length: np.array(rows, np.int64).T for length, rows in runs.items()}

    def of(self, lengths: np.ndarray, numbers: np.ndarray):
        import pandas as pd

        found = np.zeros((2, len(lengths)), np.int64)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            starts, copies, first, offset = self.runs[length]
            run = np.searchsorted(starts, numbers[rows], side="right") - 1
            sequence, copy = np.divmod(numbers[rows] - starts[run], copies[run])
            found[:, rows] = first[run] + sequence, offset[run] + copy * length
        return pd.DataFrame({"sequence_id": found[0], "offset": found[1]})


def waste_bound(counts: np.ndarray) -> int:
    """Sequences that are needed at least for ``counts[length]`` pieces of each length.

    For every limit k: pieces over half a sequence need one each; the room beside them, without that beside pieces
    over capacity - k, which no piece of k or more can use, holds what it can of the other pieces from k on.
    """
    capacity = len(counts) - 1
    half = capacity // 2
    pieces, tokens = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    k = np.arange(1, half + 1)
    beside = pieces[capacity - k] - pieces[half]
    room = beside * capacity - (tokens[capacity - k] - tokens[half])
    more = np.maximum(tokens[half] - tokens[k - 1] - room, 0)
    return int(max(pieces[-1] - pieces[half] + np.max(-(-more // capacity), initial=0), -(-tokens[-1] // capacity)))


def best_fit(counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """Best-fit decreasing for many pieces at once: how many sequences are filled with which lengths."""
    capacity = len(counts) - 1
    open_by_room: list[list[tuple[int, tuple[int, ...]]]] = [[] for _ in range(capacity + 1)]
    rooms = np.zeros(capacity + 1, bool)

    def put(room: int, times: int, lengths: tuple[int, ...]) -> None:
        open_by_room[room].append((times, lengths))
        rooms[room] = True

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = length + int(np.argmax(rooms[length:]))
            if rooms[room]:
                times, lengths = open_by_room[room].pop()
                rooms[room] = bool(open_by_room[room])
            else:
                room, times, lengths = capacity, left, ()
            copies = min(room // length, left)
            filled = min(times, left // copies)
            put(room - copies * length, filled, lengths + (length,) * copies)
            if times > filled and lengths:
                put(room, times - filled, lengths)
            left -= filled * copies
    return [group for groups in open_by_room for group in groups]


def fillings(counts: np.ndarray, room: int, width: int = FILLINGS) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with pieces of ``counts``, fullest first."""
    found: dict[tuple[int, ...], int] = {}
    held = counts > 0
    upto = np.cumsum(held)

    def dominated(lengths: tuple[int, ...], spare: int) -> bool:
        """Whether a piece left over could stand in for some of the filling's."""
        sums = {0: 0}
        for length in lengths:
            for total, n in list(sums.items()):
                sums[total + length] = max(n + 1, sums.get(total + length, 0))
        for total, n in sums.items():
            low = total if n > 1 else total + 1
            for other in np.flatnonzero(held[low : total + spare + 1]) + low if upto[total + spare] > upto[low - 1] else ():
                if counts[other] > lengths.count(other):
                    return True
        return False

    def extend(lengths: tuple[int, ...], spare: int, longest: int) -> None:
        fit = [n for n in np.flatnonzero(held[: min(spare, longest) + 1])[::-1][:width].tolist() if counts[n] > lengths.count(n)]
        for length in fit:
            if len(found) >= width * width:
                return
            extend((*lengths, length), spare - length, length)
        if not fit and not dominated(lengths, spare):
            found[lengths] = spare

    extend((), room, room)
    return sorted(found, key=lambda f: (found[f], len(f)))[:width]


def fill_sequences(by_length: dict[int, int], capacity: int = CAPACITY, effort: int = EFFORT) -> list[tuple[int, tuple[int, ...]]]:
    """How many sequences to fill with which lengths, so that all pieces are used in as few sequences as are found."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_length.items():
        counts[length] = n

    def sequences(solution: list[tuple[int, tuple[int, ...]]]) -> int:
        return sum(times for times, _ in solution)

    incumbent = best_fit(counts)
    fewest, needed = sequences(incumbent), waste_bound(counts)
    branches = [([], 0, counts)]
    while branches and fewest > needed and effort:
        done, n_done, left = branches.pop()
        if n_done + waste_bound(left) >= fewest:
            continue
        effort -= 1
        rest = best_fit(left)
        if n_done + sequences(rest) < fewest:
            incumbent, fewest = done + rest, n_done + sequences(rest)
        longest = int(np.flatnonzero(left)[-1])
        others = left.copy()
        others[longest] -= 1
        for filling in reversed(fillings(others, capacity - longest)):
            lengths = (longest, *filling)
            most = min(int(left[n]) // k for n, k in Counter(lengths).items())
            times = max(most // 2, 1)
            after = left.copy()
            np.subtract.at(after, list(lengths), times)
            branches.append(([*done, (times, lengths)], n_done + times, after))
    return incumbent
