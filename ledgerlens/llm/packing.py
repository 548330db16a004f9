"""Packing tokenised documents into training sequences of one fixed capacity.

The plan is made from the number of pieces of each length, at most as many
numbers as the capacity, so it costs the same for any corpus. Long lengths are
put into groups of equally many pieces and rounded up to the longest of their
group; a linear program then finds how often to use which combination of these
few sizes. Real pieces take the rounded places, and the pieces left over, most of
them short, go by best fit where the least room remains. Pieces find their place
by their number among those of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm import bpe
from ledgerlens.llm.tables import free_name, materialize, pick

GROUPS = 128  # groups of equally many long pieces, and so sizes in a combination
SHORT = 4  # pieces of at most 1 / SHORT of the capacity are short
NUMBERED_ROWS = 100_000  # pieces of one length that are numbered in one task, about
_STEPS = 3000  # steps after which the linear program is good enough


def _combinations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """How often to use which combination of ``sizes``: the cutting-stock program by column generation.

    Starts with one combination per size. The current prices of the sizes tell,
    through a knapsack over the capacity, which combination would pay most; it
    replaces one in use until none pays.
    """
    n = len(sizes)
    base = np.diag((capacity // sizes).astype(float))
    used = counts / np.diag(base)
    for _ in range(_STEPS):
        price = np.linalg.solve(base.T, np.ones(n))
        worth = np.zeros(capacity + 1)  # of the best combination with so many pieces that fits each room
        picks = []
        for _ in range(capacity // int(sizes.min())):
            offers = np.full((n, capacity + 1), -np.inf)
            for i, size in enumerate(sizes):
                offers[i, size:] = worth[:capacity + 1 - size] + price[i]
            best = offers.argmax(axis=0)
            better = offers.max(axis=0)
            gain = better > worth + 1e-12
            picks.append(np.where(gain, best, -1))
            worth = np.where(gain, better, worth)
        if worth[capacity] <= 1 + 1e-9:
            break
        new, room = np.zeros(n), capacity
        for chosen in reversed(picks):
            if chosen[room] >= 0:
                new[chosen[room]] += 1
                room -= sizes[chosen[room]]
        change = np.linalg.solve(base, new)
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        used = np.maximum(used - ratio[out] * change, 0)
        used[out] = ratio[out]
        base[:, out] = new
    return [(int(times + 1e-6), base[:, i].astype(int)) for i, times in enumerate(used) if times >= 1 - 1e-6]


class PackingPlan:
    """Where the pieces of each length go, by their number among equally long ones.

    Equally filled sequences are kept together as a stack ``[copies, fills]``; a fill
    ``(length, first, each)`` says that every copy holds ``each`` pieces of a length,
    numbered from ``first`` on.
    """

    def __init__(self, counts: np.ndarray, capacity: int):
        """``counts[n]`` is the number of pieces of length ``n``."""
        self.capacity = capacity
        self.left = counts.astype(np.int64).copy()
        self.next = np.zeros(capacity + 1, dtype=np.int64)
        self.stacks: dict[int, list] = {}  # by the room that is left
        self.rooms: list[int] = []
        self._fill_combinations()
        self._best_fit()
        self._number_sequences()

    def _put(self, room: int, stack: list) -> None:
        if room not in self.stacks:
            self.stacks[room] = []
            insort(self.rooms, room)
        self.stacks[room].append(stack)

    def _take(self, length: int, count: int) -> int:
        first = int(self.next[length])
        self.next[length] += count
        self.left[length] -= count
        return first

    @staticmethod
    def _split(stack: list, copies: int) -> tuple[list, list]:
        """The first ``copies`` of a stack, and the others."""
        rest = [(length, first + copies * each, each) for length, first, each in stack[1]]
        return [copies, list(stack[1])], [stack[0] - copies, rest]

    def _fill_combinations(self) -> None:
        lengths = np.flatnonzero(self.left)[::-1]
        lengths = lengths[lengths > self.capacity // SHORT]
        if not len(lengths):
            return
        before = np.cumsum(self.left[lengths]) - self.left[lengths]
        group = before * GROUPS // self.left[lengths].sum()
        groups = [lengths[group == g].tolist() for g in np.unique(group)]
        sizes = np.array([members[0] for members in groups])
        demand = np.array([self.left[members].sum() for members in groups], dtype=float)
        for times, pieces in _combinations(sizes, demand, self.capacity):
            stacks = [(self.capacity, [times, []])]
            places = np.repeat(np.arange(len(groups)), pieces).tolist()
            for turn, g in enumerate(places, 1):
                filled = []
                while stacks:
                    room, stack = stacks.pop()
                    if turn < len(places):
                        length = next((n for n in groups[g] if self.left[n]), None)
                    else:  # the last place also gets the room that rounding has left
                        length = max(np.flatnonzero(self.left[:room + 1]).tolist(), default=None)
                    if length is None:
                        filled.append((room, stack))
                        continue
                    copies = min(stack[0], int(self.left[length]))
                    if copies < stack[0]:
                        stack, rest = self._split(stack, copies)
                        stacks.append((room, rest))
                    stack[1].append((length, self._take(length, copies), 1))
                    filled.append((room - length, stack))
                stacks = filled
            for room, stack in stacks:
                if stack[1]:
                    self._put(room, stack)

    def _best_fit(self) -> None:
        """Longest first, put what is left where it leaves least room, else into new sequences."""
        for length in np.flatnonzero(self.left)[::-1].tolist():
            while count := int(self.left[length]):
                at = bisect_left(self.rooms, length)
                room = self.rooms[at] if at < len(self.rooms) else self.capacity
                each = min(room // length, count)
                if at < len(self.rooms):
                    stack = self.stacks[room].pop()
                    if not self.stacks[room]:
                        del self.stacks[room], self.rooms[at]
                else:
                    stack = [count // each, []]
                copies = min(stack[0], count // each)
                if copies < stack[0]:
                    stack, rest = self._split(stack, copies)
                    self._put(room, rest)
                stack[1].append((length, self._take(length, copies * each), each))
                self._put(room - each * length, stack)

    def _number_sequences(self) -> None:
        rows, sequence = [], 0
        for room in self.rooms:
            for copies, fills in self.stacks[room]:
                offset = 0
                for length, first, each in fills:
                    rows.append((length, first, each, sequence, offset))
                    offset += each * length
                sequence += copies
        self.sequences = sequence
        table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
        self.length, self.first, self.each, self.sequence, self.offset = table.T
        self.key = self._key(self.length, self.first)

    @staticmethod
    def _key(length: np.ndarray, number: np.ndarray) -> np.ndarray:
        return length.astype(np.int64) << 44 | number

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these numbers among those of their length."""
        run = np.searchsorted(self.key, self._key(length, number), side="right") - 1
        copy, turn = np.divmod(number - self.first[run], self.each[run])
        return self.sequence[run] + copy, self.offset[run] + turn * length


def _cut(ids: pa.ListArray, capacity: int, end_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All token ids with ``end_id`` after each document, the bounds of the pieces, and those of the documents among them."""
    ends = ids.offsets.to_numpy()[1:].astype(np.int64)
    values = np.insert(ids.values.to_numpy(), ends, end_id).astype("<i4")
    ends = ends + np.arange(1, len(ends) + 1)
    length = np.diff(ends, prepend=0)
    documents = np.concatenate(([0], np.cumsum(-(-length // capacity))))
    piece = np.arange(documents[-1]) - np.repeat(documents[:-1], np.diff(documents))
    starts = np.repeat(ends - length, np.diff(documents)) + piece * capacity
    return values, np.append(starts, len(values)), documents


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, *, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Tokenised documents in pieces that fit: ``id, piece, start, length, ids_crc32, ids``.

    A document is its token ids and ``end_id``. Only longer ones than ``capacity``
    are cut, every ``capacity`` ids; ``start`` counts the document's ids before
    the piece. ``ids_crc32`` is a checksum of the ids, each as four bytes, lowest
    first; without ``with_ids`` the ids themselves are left out. A null or empty text is
    ``end_id`` alone. Repeated rows and rows with a null id are documents like others;
    other columns are not read, and an empty table gives an empty result.
    """
    tokenizer = bpe.shared_tokenizer(tokenizer_file)

    @F.arrow_udf("array<struct<length:bigint,ids_crc32:bigint" + (",ids:array<int>>>" if with_ids else ">>"))
    def cut(texts: pa.Array) -> pa.Array:
        values, bounds, documents = _cut(tokenizer().encode_column(texts.fill_null("")), capacity, end_id)
        sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        fields = {"length": pa.array(np.diff(bounds)), "ids_crc32": pa.array(sums, pa.int64())}
        if with_ids:
            fields["ids"] = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))
        return pa.ListArray.from_arrays(pa.array(documents, pa.int32()), pa.StructArray.from_arrays([*fields.values()], [*fields]))

    return (pick(docs, id=id_col, text=text_col).select("id", F.posexplode(cut(F.col("text"))).alias("piece", "cut"))
            .select("id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), "cut.*"))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece its place: the columns of ``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` needs ``id``, ``piece`` and ``length`` (1 to ``capacity``). Sequences are
    filled without gaps from offset 0. Pieces are numbered within their length in
    parts of bounded size, so a length that very many pieces share is spread over
    tasks. ``pieces`` is read several times: pass a written table.
    """
    found = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()  # one row per length
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in found:
        counts[row["length"]] = row["n"]
    plan = PackingPlan(counts, capacity)
    part, first, number = (free_name(pieces, name) for name in ("part", "first", "number"))
    parts = F.lit((-(-counts // NUMBERED_ROWS)).tolist())
    spread = pieces.withColumn(part, F.pmod(F.xxhash64("id", "piece"), F.greatest(F.get(parts, F.col("length").cast("int")), F.lit(1))))
    sizes = spread.groupBy("length", part).agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy(part)) - F.col("n")
    own = F.row_number().over(Window.partitionBy("length", part).orderBy("id", "piece")) - 1
    numbered = spread.withColumn(number, own).join(sizes.select("length", part, earlier.alias(first)), ["length", part])

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in plan.place(length.to_numpy(), number.to_numpy())],
                                          ["sequence_id", "offset"])

    spot = free_name(pieces, "spot")
    placed = numbered.withColumn(spot, place(F.col("length"), F.col(first) + F.col(number)))
    return placed.select(*pieces.columns, f"{spot}.sequence_id", f"{spot}.offset")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The training rows ``sequence_id, ids, starts`` of packed pieces that still carry their ``ids``.

    ``starts`` holds the offset at which each piece of the sequence begins.
    """
    held = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("held"))
    return held.select("sequence_id", F.flatten("held.ids").alias("ids"), F.col("held.offset").alias("starts"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, *, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Tokenise, cut and pack a document table: ``id, piece, start, length, ids_crc32, sequence_id, offset``.

    The ids themselves are not moved; join them from ``token_pieces`` where
    sequences are written.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity, id_col=id_col, text_col=text_col, with_ids=False)
    return pack(materialize(pieces, "pieces"), capacity)
