"""Best-fit decreasing packing of tokenized documents into sequences of fixed length.

Whole pieces fill a sequence alone. For the rest, best fit decreasing only asks how many pieces
of each length there are, so the packing is planned on the counts: all pieces of one length are
placed together, tightest open sequences first. The plan's size depends on the sequence length,
not on the number of documents, and every piece then finds its place by its rank among the
pieces of its length. Pieces of one length are ranked in the order of their documents, and the
sequences are numbered in the order of their first pieces, so an order given to the documents
carries over to the sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_batches
from quarry.llm.tokens import encoder, tokenizer_folder
from quarry.operators.ordering import with_positions
from quarry.session import cut_lineage, tidy

END_ID = 2  # closes every document
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACE = ["file", "row"]  # of a document in the order of its table


def in_stored_order(docs: DataFrame) -> DataFrame:
    """``docs`` with ``PLACE``: its file and the row there, or else the row in the order of partitions.

    A table that is read again comes in any order, but Spark numbers the files it writes in the
    order of the rows.
    """
    try:
        name = F.col("_metadata.file_name")
        # Numbers have five digits or more, so longer names come later.
        file = F.concat(F.lpad(F.length(name).cast("string"), 4, "0"), name)
        return docs.select("*", file.alias("file"), F.col("_metadata.row_index").alias("row"))
    except AnalysisException:  # not a scan of Parquet files
        return docs.select("*", F.lit("").alias("file"), F.monotonically_increasing_id().alias("row"))


def document_pieces(docs: DataFrame, capacity: int, folder: str | None = None) -> DataFrame:
    """Tokenize ``doc_id, text`` and cut documents longer than ``capacity``; see ``PIECES``.

    Every piece but the first has ``capacity`` tokens. A null text is empty: one end token. Each
    piece also has the ``PLACE`` of its document.
    """
    folder = tokenizer_folder(folder)
    end = END_ID.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(folder)
        for batch in batches:
            rows = []
            for doc_id, text, *place in zip(batch["doc_id"], batch["text"], *(batch[c] for c in PLACE)):
                ids = encode(text or "") + end
                n = len(ids) // 4
                stops = range(n % capacity or capacity, n + 1, capacity) if n > capacity else (n,)
                start = 0
                for piece, stop in enumerate(stops):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop]), *place))
                    start = stop
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *PLACE])

    placed = in_stored_order(docs.select("doc_id", "text"))
    return map_batches(placed, cut, f"{PIECES}, file string, row long", "doc_id")


class OpenSequences:
    """Open sequences by remaining room, under a segment tree over the rooms 0 to ``capacity``.

    A node tells whether any room below it is open, so the tightest room for a length is found
    in logarithmic time. Sequences with equal room are kept as runs ``[first, last)`` of ids.
    """

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.open[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def add(self, room: int, first: int, last: int) -> None:
        if first < last and room:
            self.runs[room].append((first, last))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The smallest open room of at least ``length``."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child, or the root after the last leaf
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        return node - self.leaves


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """``(length, low, high, per_sequence, first_sequence, offset)`` for every run of pieces.

    ``counts`` maps each length to its number of pieces. Pieces ``low`` to ``high - 1`` of a
    length go ``per_sequence`` to a sequence, one after the other from ``offset`` on.
    """
    plan, free, next_id = [], OpenSequences(capacity), 0
    for length in sorted(counts, reverse=True):
        low, total = 0, counts[length]
        while low < total:
            room = free.tightest(length)
            if room is None:
                room, first = capacity, next_id
                last = next_id = next_id + -((low - total) // (capacity // length))
            else:
                first, last = free.take(room)
            fit = room // length
            high = min(total, low + fit * (last - first))
            plan.append((length, low, high, fit, first, capacity - room))
            full, rest = divmod(high - low, fit)
            free.add(room - fit * length, first, first + full)
            if rest:
                free.add(room - rest * length, first + full, first + full + 1)
            free.add(room, first + full + bool(rest), last)
            low = high
    return plan


@tidy
def pack_documents(docs: DataFrame, capacity: int = 1024, folder: str | None = None) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id``, ``text``) into sequences of ``capacity`` tokens.

    Returns one row per piece: ``PIECES`` with ``sequence_id`` and ``offset``, the piece's place
    in its sequence. Sequences have no gaps and follow the stored order of ``docs``. Repeated rows
    and rows without a ``doc_id`` are packed as often as they occur, and no rows give no rows.
    """
    pieces = cut_lineage(document_pieces(docs, capacity, folder))
    # At most one count per length.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    shorter = dict(zip(sorted(counts), accumulate((counts[n] for n in sorted(counts)), initial=0)))
    plan = docs.sparkSession.createDataFrame(
        [(*run, shorter[run[0]]) for run in plan_packing(counts, capacity)],
        "length long, low long, high long, fit long, first_sequence long, base long, shorter long",
    )
    order = [F.col(c) for c in (*PLACE, "piece")]
    ranked = with_positions(pieces, [F.col("length"), *order])
    rank = F.col("pos") - 1 - F.col("shorter")
    nth = rank - F.col("low")
    packed = cut_lineage(
        ranked.join(F.broadcast(plan), "length")  # bounded by the capacity
        .where((rank >= F.col("low")) & (rank < F.col("high")))
        .select(
            *pieces.columns,
            (F.col("first_sequence") + F.floor(nth / F.col("fit"))).alias("planned"),
            (F.col("base") + nth % F.col("fit") * F.col("length")).alias("offset"),
        )
    )
    first = with_positions(packed.where("offset = 0").select("planned", *PLACE, "piece"), order)
    return packed.join(first.select("planned", (F.col("pos") - 1).alias("sequence_id")), "planned").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
