"""Packing documents into training sequences of a fixed length.

Each document's ids end with an end id; only documents longer than a sequence are cut.  Pieces are
packed best-fit, longest first, in groups of bounded size, which Spark deals out over the cluster.
Where that leaves gaps, each sequence is also filled as well as the pieces left allow, and the packing
with fewer sequences is taken.  A local search then works on the sequences that are not full: it moves pieces, or exchanges one or
two pieces for one, wherever that makes a fuller sequence fuller, until emptier ones run empty.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlens.llm.tokens import library_words, worker_words
from courtlens.session import ship_package

CAPACITY = 2048
GROUP_PIECES = 50_000
_NO_GAIN = 200  # sequences in a row that can't be emptied before the search ends
_TRIES = 500  # pieces tried for a sequence before the fullest one found is taken


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = 0,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents as pieces of at most ``capacity`` ids: ``doc_id``, ``piece`` from 0, ``start`` (the
    document's ids before it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    A NULL or empty text is a piece of just the end id."""
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_words(library_words, vocabulary, False)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = []
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc, ids in zip(part.column(0).to_pylist(), words.encode(texts)):
                    ids = np.append(ids, end_id).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start:start + capacity]
                        rows.append((doc, piece, start, len(own), own.tobytes()))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), text).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


class _Sequences:
    """Sequences of piece lengths, found by the room that is left in them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.items: list[list[int]] = []  # of each sequence: its pieces
        self.room: list[int] = []
        self.by_room: list[set[int]] = [set() for _ in range(capacity + 1)]
        self.rooms = 0  # bit r: some sequence has room r

    def hide(self, one: int) -> None:
        """Let no piece be put there until its room is set again."""
        old = self.by_room[self.room[one]]
        old.discard(one)
        if not old:
            self.rooms &= ~(1 << self.room[one])

    def set_room(self, one: int, room: int) -> None:
        self.hide(one)
        self.room[one] = room
        self.by_room[room].add(one)
        self.rooms |= 1 << room

    def best(self, length: int) -> int | None:
        """The sequence with the least room that takes ``length``."""
        fitting = self.rooms >> length
        return next(iter(self.by_room[length + (fitting & -fitting).bit_length() - 1])) if fitting else None

    def put(self, item: int, length: int) -> None:
        one = self.best(length)
        if one is None:
            self.add([item], length)
        else:
            self.items[one].append(item)
            self.set_room(one, self.room[one] - length)

    def add(self, items: list[int], length: int) -> None:
        self.items.append(items)
        self.room.append(self.capacity)
        self.set_room(len(self.items) - 1, self.capacity - length)


def _fullest(room: int, left: dict[int, int], bits: int) -> list[int]:
    """Lengths that together fill ``room`` best, of those ``left`` (with their counts; ``bits`` has their bits)."""
    best, least, tries = [], room, _TRIES
    chosen: list[int] = []

    def search(room: int, longest: int) -> None:
        nonlocal best, least, tries
        if room < least:
            best, least = list(chosen), room
        fitting = bits & (2 << min(room, longest)) - 1
        while fitting and least and tries:
            length = fitting.bit_length() - 1
            fitting ^= 1 << length
            if chosen.count(length) < left[length]:
                tries -= 1
                chosen.append(length)
                search(room - length, length)
                chosen.pop()

    search(room, room)
    fitting = bits & (2 << least) - 1
    while fitting and least:  # after many tries short pieces may still fit
        length = fitting.bit_length() - 1
        more = min(left[length] - best.count(length), least // length)
        best += [length] * more
        least -= length * more
        fitting = fitting & ~(1 << length) & (2 << least) - 1
    return best


def _filled(lengths: list[int], capacity: int) -> _Sequences:
    """Sequences that each take the longest piece left and what fills the rest best."""
    items = defaultdict(list)
    for item, length in enumerate(lengths):
        items[length].append(item)
    left, bits = {length: len(own) for length, own in items.items()}, sum(1 << length for length in items)
    packed = _Sequences(capacity)
    while bits:
        longest = bits.bit_length() - 1
        left[longest] -= 1
        lengths_of_one = [longest, *_fullest(capacity - longest, left, bits)]
        left[longest] += 1
        needed = Counter(lengths_of_one)
        for _ in range(min(left[length] // count for length, count in needed.items())):
            packed.add([items[length].pop() for length in lengths_of_one], sum(lengths_of_one))
        for length in needed:
            left[length] = len(items[length])
            if not left[length]:
                bits ^= 1 << length
    return packed


def pack(lengths: list[int], capacity: int = CAPACITY) -> tuple[list[int], list[int]]:
    """For each piece its sequence and its offset there."""
    packed = _Sequences(capacity)
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        packed.put(item, lengths[item])
    if len(packed.items) > -(-sum(lengths) // capacity):
        packed = min(packed, _filled(lengths, capacity), key=lambda p: len(p.items))
        _empty_sequences(packed, lengths)
    sequence, offset = [0] * len(lengths), [0] * len(lengths)
    for one, items in enumerate(packed.items):
        at = 0
        for item in items:
            sequence[item], offset[item] = one, at
            at += lengths[item]
    return sequence, offset


def _empty_sequences(packed: _Sequences, lengths: list[int]) -> None:
    """Empty the emptiest sequences into the others by moves and exchanges.

    Every step makes the fuller sequence fuller, so the sum of squared fills grows and it ends.
    """
    holders: dict[int, set[int]] = defaultdict(set)  # of each length: sequences with room that hold it
    for one, items in enumerate(packed.items):
        if packed.room[one]:
            for item in items:
                holders[lengths[item]].add(one)

    def change(one: int, out: list[int], into: list[int]) -> None:
        for item in out:
            packed.items[one].remove(item)
        packed.items[one] += into
        packed.set_room(one, packed.room[one] + sum(lengths[i] for i in out) - sum(lengths[i] for i in into))
        held = {lengths[i] for i in packed.items[one]} if packed.room[one] else set()
        for length in {lengths[i] for i in out + into}:
            (holders[length].add if length in held else holders[length].discard)(one)
        if not packed.room[one]:
            for length in {lengths[i] for i in packed.items[one]}:
                holders[length].discard(one)

    def step(source: int) -> bool:
        """Fill one other sequence better with one or two pieces of ``source``."""
        items = sorted(packed.items[source], key=lambda i: -lengths[i])
        own = packed.room[source]
        packed.hide(source)  # else it might be its own best place
        found = next(((i, one) for i in items if (one := packed.best(lengths[i])) is not None), None)
        packed.set_room(source, own)
        if found:
            change(source, [found[0]], [])
            change(found[1], [], [found[0]])
            return True
        offers = [[i] for i in items] + [[a, b] for n, a in enumerate(items[:12]) for b in items[n + 1:12]]
        for offer in offers:
            size = sum(lengths[i] for i in offer)
            for gain in range(packed.rooms.bit_length() - 1, 0, -1):
                for one in holders.get(size - gain, ()):
                    if one != source and packed.room[one] >= gain and packed.room[one] - gain < own + gain:
                        back = next(i for i in packed.items[one] if lengths[i] == size - gain)
                        change(one, [back], offer)
                        change(source, offer, [back])
                        return True
        return False

    stuck = 0
    order = sorted((one for one, room in enumerate(packed.room) if room), key=lambda one: -packed.room[one])
    for source in order:
        while packed.items[source] and step(source):
            pass
        if not packed.items[source]:
            packed.hide(source)  # else the next ones would just move there
        stuck = stuck + 1 if packed.items[source] else 0
        if stuck >= _NO_GAIN:
            break


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a training sequence.

    Needs ``doc_id``, ``piece`` and ``length``; other columns pass through.  It counts the rows first,
    so hand it a stored table.  Full pieces are sequences of their own and aren't packed.
    """
    ship_package(pieces.sparkSession)
    short = pieces.where(F.col("length") < capacity)
    groups = max(1, -(-short.count() // group_pieces))
    group = next(name for n in count() if (name := f"packing_group_{n}") not in pieces.columns)

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("doc_id", "piece", "length")])
        sequence, offset = pack(rows["length"].to_pylist(), capacity)
        number = np.array(sequence, np.int64) * groups + rows[group][0].as_py()
        return (rows.drop_columns([group]).append_column("offset", pa.array(offset, pa.int64()))
                .append_column("sequence_id", pa.array(number, pa.int64())))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    # Pieces without an id are dealt by their place and length.
    placed = (short.withColumn(group, F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(groups)))
              .groupBy(group).applyInArrow(place, f"{fields}, offset long, sequence_id long"))
    whole = pieces.where(F.col("length") == capacity).select(
        *pieces.columns, F.lit(0).cast("long").alias("offset"), (-1 - F.monotonically_increasing_id()).alias("sequence_id"))
    return placed.unionByName(whole)
