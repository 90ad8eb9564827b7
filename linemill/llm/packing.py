"""Pack documents into few training sequences of a fixed number of tokens.

Lengths are whole numbers up to the capacity, so the plan needs only how many pieces
have each length, however large the corpus is. Large lengths are put in groups of about
equal size and rounded up to their group's longest; column generation finds fillings of
a sequence with these few sizes that use the fewest sequences. Real lengths then take the
places of the rounded ones, the last place of a sequence going to the longest that fits
the room really left, and all others go where they fit best, longest first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.llm.frames import get_file, put_file, saved
from linemill.llm.tokens import encoded, tokenizer_json
from linemill.session import scratch_path
from linemill.sources.tables import read_table

CAPACITY = 1024


def size_groups(counts: dict[int, int], groups: int) -> list[list[int]]:
    """Lengths, longest first, cut into groups of about equally many pieces."""
    total, out, held = sum(counts.values()), [[]], 0
    for length in sorted(counts, reverse=True):
        if out[-1] and held + counts[length] / 2 > total * len(out) / groups:
            out.append([])
        out[-1].append(length)
        held += counts[length]
    return out


def best_filling(sizes: list[int], worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits, by dynamic programming."""
    smallest, largest, steps = min(sizes), max(sizes), np.array(sizes)
    padded, last = np.full(largest + capacity + 1, -np.inf), np.full(capacity + 1, -1)
    value = padded[largest:]
    value[:smallest] = 0
    for room in range(smallest, capacity + 1):
        found = padded[largest + room - steps] + worth
        i = int(found.argmax())
        value[room] = value[room - 1]
        if found[i] > value[room] + 1e-12:
            value[room], last[room] = found[i], i
    filling, room = np.zeros(len(sizes)), capacity
    while room >= smallest:
        if last[room] < 0:
            room -= 1
        else:
            filling[last[room]] += 1
            room -= sizes[last[room]]
    return value[capacity], filling


def fillings(sizes: list[int], demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Fillings and how often to use each: the linear programme's optimum, rounded down."""
    basis = np.diag([float(capacity // s) for s in sizes])
    for _ in range(60 * len(sizes)):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, new = best_filling(sizes, worth, capacity)
        if value <= 1 + 1e-9:
            break
        used, step = np.linalg.solve(basis, demand), np.linalg.solve(basis, new)
        ratio = np.where(step > 1e-9, np.maximum(used, 0) / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(np.argmin(ratio))] = new
    times = np.floor(np.linalg.solve(basis, demand) + 1e-9)
    return [(basis[:, j].astype(int), int(t)) for j, t in enumerate(times) if t > 0]


def plan(counts: dict[int, int], capacity: int = CAPACITY, groups: int = 96, small: int = 256, spare: int = 32) -> np.ndarray:
    """Where the pieces of each length go: rows ``(length, first, n, sequence, offset)``.

    A filling is used as long as the real lengths leave at most ``spare`` tokens free; what
    it leaves over, and all lengths up to ``small``, is placed by best fit.

    Of the pieces of a length, in any fixed order, those from ``first`` on go to ``n``
    sequences in a row from ``sequence`` on, at ``offset``.
    """
    left = {length: n for length, n in counts.items() if n and length > 0}
    taken: dict[int, int] = defaultdict(int)
    open_blocks: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)  # by room

    def take(length: int, n: int) -> int:
        first = taken[length]
        taken[length] += n
        left[length] -= n
        return first

    large = {length: n for length, n in left.items() if length > small}
    if large:
        parts = size_groups(large, groups)
        sizes = [part[0] for part in parts]
        for filling, times in fillings(sizes, np.array([float(sum(large[x] for x in p)) for p in parts]), capacity):
            slots = [g for g, n in enumerate(filling) for _ in range(n)]
            while times and slots:
                lengths, wanted, room = [], {}, capacity
                for i, g in enumerate(slots):
                    fits = parts[g] if i + 1 < len(slots) else range(min(room, capacity), 0, -1)
                    length = next((x for x in fits if left.get(x, 0) > wanted.get(x, 0)), None)
                    if length is not None:
                        lengths.append(length)
                        wanted[length] = wanted.get(length, 0) + 1
                        room -= length
                if not lengths or room > spare:
                    break
                n = min([times, *(left[x] // k for x, k in wanted.items())])
                open_blocks[room].append((n, [(x, take(x, n)) for x in lengths]))
                times -= n
    for length in sorted(left, reverse=True):
        while left[length]:
            room = next((r for r in range(length, capacity + 1) if open_blocks.get(r)), None)
            if room is None:
                per = capacity // length
                n, extra = divmod(left[length], per)
                n, per = (n, per) if n else (1, extra)
                open_blocks[capacity - per * length].append((n, [(length, take(length, n)) for _ in range(per)]))
                continue
            block_n, held = open_blocks[room].pop()
            n = min(block_n, left[length])
            if n < block_n:
                open_blocks[room].append((block_n - n, [(x, first + n) for x, first in held]))
            open_blocks[room - length].append((n, [*held, (length, take(length, n))]))
    rows, sequence = [], 0
    for blocks in open_blocks.values():
        for n, held in blocks:
            offset = 0
            for length, first in held:
                rows.append((length, first, n, sequence, offset))
                offset += length
            sequence += n
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


#: The lower bits of a row's number count within the task that wrote it.
TASK_BITS = 33


def write_places(rows: DataFrame, counts: dict[int, int], root: str, capacity: int) -> None:
    """Plan all pieces and write, for each task that saved ``rows (_row, length)``, the
    sequence and offset of its rows in order: one small file for whoever reads them."""
    part = F.shiftright("_row", TASK_BITS).alias("_part")
    sizes = rows.groupBy(part, "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = saved(sizes.select("_part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "lengths")
    steps = plan(counts, capacity)
    base = np.cumsum([0, *(counts.get(x, 0) for x in range(capacity + 1))])  # numbers before each length
    starts = base[steps[:, 0]] + steps[:, 1]

    def run(own: pd.DataFrame, taken: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("_row")
        offsets = np.zeros(capacity + 1, dtype=np.int64)
        offsets[taken["length"]] = taken["before"]
        length = own["length"].to_numpy()
        number = base[length] + offsets[length] + own.groupby("length").cumcount().to_numpy()
        k = np.searchsorted(starts, number, side="right") - 1
        places = np.stack([steps[k, 3] + number - starts[k], steps[k, 4]]).astype("<i8")
        put_file(root, f"part-{taken['_part'].iloc[0]}", places.tobytes())
        return taken[["_part"]].head(1)

    own = rows.select(part, "_row", "length")
    own.groupBy("_part").cogroup(before.groupBy("_part")).applyInPandas(run, "_part long").count()


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: every row placed, none overlapping.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``); other columns pass
    through. Rows are written once and never shuffled or joined: only their numbers and
    lengths are, to find their places. The plan's size depends on the capacity and not on
    the corpus.
    """
    numbered = pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id())
    rows = saved(numbered, "pieces")
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths from {min(counts)} to {max(counts)} do not fit 1 to {capacity}")
    root = scratch_path(pieces.sparkSession, "places")
    write_places(rows.select("_row", "length"), counts, root, capacity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, places = None, None
        for batch in batches:
            row = batch.column("_row").to_numpy()
            part, place = row >> TASK_BITS, row & ((1 << TASK_BITS) - 1)
            found = np.empty((2, len(row)), dtype=np.int64)
            for i in np.unique(part):
                if i != known:
                    known, places = i, np.frombuffer(get_file(root, f"part-{i}"), dtype="<i8").reshape(2, -1)
                found[:, part == i] = places[:, place[part == i]]
            kept = [c for c in batch.schema.names if c != "_row"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *map(pa.array, found)], [*kept, "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("_row").schema.fields)
    return rows.mapInArrow(run, f"{kinds}, sequence_id long, offset long")


def pieces_of(documents: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Cut ``(doc_id, ids)`` into pieces: ``(doc_id, piece, start, length, ids)``.

    Only documents beyond the capacity are cut, into full pieces after a first one that
    takes the rest.
    """
    n = (F.octet_length("ids") / 4).cast("long")
    cut = documents.withColumn("_n", n).withColumn("_first", (F.col("_n") - 1) % capacity + 1)
    cut = cut.select("doc_id", "ids", "_first", F.explode(
        F.sequence(F.lit(0), ((F.col("_n") - F.col("_first")) / capacity).cast("int"))).alias("piece"))
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("_first") + (F.col("piece") - 1) * capacity).cast("long")
    length = F.when(F.col("piece") == 0, F.col("_first")).otherwise(capacity).cast("long")
    cut = cut.select("doc_id", "piece", start.alias("start"), length.alias("length"), "ids")
    return cut.withColumn("ids", F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")))


def packed_documents(docs: DataFrame, model: str, capacity: int = CAPACITY) -> DataFrame:
    """Training sequences of all documents, one row per piece with its ``ids``.

    Null texts count as empty: such a document is its end id alone.
    """
    return pack(pieces_of(encoded(docs, model), capacity), capacity)


def packing_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place, and its ids as a checksum."""
    pieces = pieces_of(encoded(read_table(spark, sf_dir, "documents"), tokenizer_json()))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
