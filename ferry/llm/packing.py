"""Best-fit packing of token sequences by a configuration linear program.

A configuration is a set of piece lengths that fit into one sequence. The program asks how often each is to be used so
that all pieces are covered by as few sequences as possible. It sees only the histogram of lengths, which has at most
as many entries as a sequence has tokens, so it costs the same for any corpus. An interior-point method prices the
lengths, a knapsack recursion finds the best configuration for each price list, and multiplicities are rounded down. The
few pieces that remain go best-fit. Often configurations that fill a sequence to the last token hold nearly all pieces,
which no solution can better; where that is proven, the program isn't solved. Spark then numbers the pieces of each
length and looks up their places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.ranking import rank_rows
from ferry.llm.storage import store
from ferry.llm.tokens import read_text, text_encoder

#: Pieces that are numbered together in one task, on average.
PIECES_PER_BUCKET = 20_000


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of each document's pieces.

    A document is its text's ids and ``end_id``; NULL counts as an empty text. Only one longer than ``capacity`` is cut.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast({"file": read_text(tokenizer_file)})
    end, names = np.array([end_id], "<u4").tobytes(), ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer.value, space_joins_word=False)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if n == "piece" else pa.int64()) for c, n in zip(columns, names)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fillings(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """For each room from 0 to ``capacity``, the length to put in next for the largest total price (0: none)."""
    best, pick = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        fitting = np.searchsorted(lengths, room, side="right")
        best[room], pick[room] = best[room - 1], pick[room - 1]
        if fitting:
            values = prices[:fitting] + best[room - lengths[:fitting]]
            top = fitting - 1 - int(values[::-1].argmax())  # of equals the longest: short ones fit in anywhere
            if values[top] > best[room]:
                best[room], pick[room] = values[top], lengths[top]
    return pick


def _fill(pick: np.ndarray, first: int, capacity: int) -> list[int]:
    """``first`` and the best filling of the room it leaves."""
    configuration, room = [first], capacity - first
    while pick[room]:
        configuration.append(int(pick[room]))
        room -= configuration[-1]
    return configuration


def solve_program(counts: np.ndarray, capacity: int, known: Iterable[Sequence[int]] = (), least: float = 0,
                  gap: float = 0.001, turns: int = 100) -> list[tuple[tuple[int, ...], float]]:
    """Configurations and how often to use each, in fractions, so that together they hold ``counts`` of each length.

    Column generation: the program over the configurations found so far gives prices, at which the knapsack recursion
    looks for better ones, for each length the best that holds it. Prices are drawn half way to those that prove the
    most, which saves turns. Ends when the total is within ``gap`` of what is proven to be necessary. ``known``
    configurations and a proven ``least`` number of sequences shorten the search.
    """
    lengths = np.flatnonzero(counts)
    pieces, pool, found = counts[lengths].astype(float), {}, []

    def add(configuration: Sequence[int]) -> None:
        parts, times = np.unique(configuration, return_counts=True)
        pool.setdefault(tuple(sorted(configuration)), (np.searchsorted(lengths, parts), times))

    for configuration in (*known, *([int(length)] for length in lengths)):
        add(configuration)
    prices, proving, total = lengths / capacity, lengths / capacity, np.inf
    for _ in range(turns if len(lengths) else 0):
        pick = best_fillings(lengths, prices, capacity)
        worth = _worth(pick, dict(zip(lengths.tolist(), prices)), capacity)
        if prices @ pieces / worth > least:
            least, proving = prices @ pieces / worth, prices / worth
        if total <= (1 + gap) * least:
            break
        for length in lengths:
            add(_fill(pick, int(length), capacity))
        # Prices need to be no more exact than what is left to gain.
        uses, dual, spare = _interior_point([*pool.values()], pieces, min(max(gap, total / least - 1), 0.2) / 4)
        total, found, prices = uses.sum(), [*zip(pool, uses.tolist())], (proving + dual) / 2
        if len(pool) > 6 * len(lengths) + 1000:  # those far too dear at these prices are found again if needed
            pool = {configuration: held for (configuration, held), loss in zip(pool.items(), spare) if loss < 0.1}
    return found


def _interior_point(columns: list[tuple[np.ndarray, np.ndarray]], pieces: np.ndarray,
                    gap: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The fewest uses of ``columns`` (places of lengths, how many of each) that cover ``pieces``, up to ``gap``.

    Also returns the price of each length and what each column lacks to be worth a whole sequence at these prices.
    """
    n, m = len(pieces), len(columns)
    sizes = np.array([len(places) for places, _ in columns])
    place, column = np.concatenate([places for places, _ in columns]), np.repeat(np.arange(m), sizes)
    share = np.concatenate([times for _, times in columns]) / pieces[place]
    # Every two lengths of one column meet in a cell of the equations' matrix.
    first = np.repeat(np.arange(len(place)), sizes[column])
    second = np.arange(len(first)) - np.repeat(np.cumsum(sizes[column]) - sizes[column], sizes[column])
    second += (np.cumsum(sizes) - sizes)[column[first]]
    cell, product, owner = place[first] * n + place[second], share[first] * share[second], column[first]

    def cover(uses: np.ndarray) -> np.ndarray:
        return np.bincount(place, share * uses[column], n)

    def worth(price: np.ndarray) -> np.ndarray:
        return np.bincount(column, share * price[place], m)

    uses, price = np.full(m, 2 / cover(np.ones(m)).min()), np.full(n, 0.5 / worth(np.ones(n)).max())
    excess, spare = cover(uses) - 1, 1 - worth(price)
    for _ in range(100):
        distance = uses @ spare + price @ excess
        if distance < gap * price.sum():
            break
        matrix = np.bincount(cell, product * (uses / spare)[owner], n * n).reshape(n, n)
        matrix[np.diag_indices(n)] += excess / price
        aim = 0.15 * distance / (m + n)
        of_uses, of_excess = aim / spare - uses, aim / price - excess
        price_step = np.linalg.solve(matrix, of_excess - cover(of_uses))
        spare_step = -worth(price_step)
        uses_step = of_uses - uses / spare * spare_step
        steps = (uses, uses_step), (excess, of_excess - excess / price * price_step), (price, price_step), (spare, spare_step)
        far = min(1.0, *(0.95 / (-step / value).max(initial=0.5) for value, step in steps))
        for value, step in steps:
            value += far * step
    return uses, price / pieces, spare


def _worth(pick: np.ndarray, prices: dict[int, float], capacity: int) -> float:
    """The total price of the best filling of an empty sequence."""
    total, room = 0.0, capacity
    while pick[room]:
        total += prices[int(pick[room])]
        room -= int(pick[room])
    return total


def fewest_sequences(counts: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``counts[length]`` pieces of each length can do without.

    Pieces over half a sequence need one each. For any least length, those of up to half a sequence and at least that
    long only fit into what the long pieces leave free where it is enough for them, or else into further sequences.
    """
    number = np.concatenate([[0], np.cumsum(counts)])  # of pieces shorter than the index
    volume = np.concatenate([[0], np.cumsum(counts * np.arange(capacity + 1))])
    least, half = np.arange(capacity // 2 + 1), capacity // 2 + 1
    shared = capacity - least + 1
    free = capacity * (number[shared] - number[half]) - (volume[shared] - volume[half])
    further = -(-(volume[half] - volume[least] - free) // capacity)
    return int(number[-1] - number[half] + np.maximum(further, 0).max())


class _Plan:
    """Configurations in use and the pieces ``left`` of each length."""

    def __init__(self, counts: np.ndarray):
        self.left, self.used = counts.astype(np.int64).copy(), []

    def use(self, configuration: Sequence[int], part: int = 1, most: float = np.inf) -> int:
        """Use it as often as a ``part``th of the pieces left allows, but not over ``most`` times."""
        parts, times = np.unique(configuration, return_counts=True)
        copies = int(min(-(-(self.left[parts] // times).min() // part), most))
        if copies:
            self.left[parts] -= copies * times
            self.used.append((list(configuration), copies))
        return copies

    def fit_rest(self) -> list[tuple[list[int], int]]:
        """Best fit: the longest piece, then always the longest that still fits."""
        while self.left.any():
            free, room, configuration = self.left.copy(), len(self.left) - 1, []
            while len(fitting := np.flatnonzero(free[:room + 1])):
                configuration.append(int(fitting[-1]))
                free[configuration[-1]] -= 1
                room -= configuration[-1]
            self.use(configuration)
        return self.used


def configurations(counts: np.ndarray, capacity: int, gap: float = 0.002) -> list[tuple[list[int], int]]:
    """Configurations and how many sequences use each, covering ``counts[length]`` pieces of each length exactly.

    Completely full configurations are quickly found, and nothing betters them where they hold nearly all pieces. Unless
    that is proven, up to ``gap``, the program is solved as well, and the plan with fewer sequences is taken.
    """
    full = _full_configurations(counts, capacity)
    if _sequences(full) <= (1 + gap) * fewest_sequences(counts, capacity):
        return full
    return min(full, _program_configurations(counts, capacity, [c for c, _ in full], gap), key=_sequences)


def _sequences(used: list[tuple[list[int], int]]) -> int:
    return sum(copies for _, copies in used)


def _full_configurations(counts: np.ndarray, capacity: int, rounds: int = 8, rate: float = 0.5) -> list[tuple[list[int], int]]:
    """Full configurations first, the rest best-fit.

    In rounds, the lengths are priced and each one, longest first, gets the best configuration that holds it. Only full
    ones are used, half as often as the pieces left allow, so that no early choice uses a length up. Lengths that lag
    behind get dearer.
    """
    plan, prices = _Plan(counts), np.arange(capacity + 1) / capacity
    for _ in range(rounds):
        lengths = np.flatnonzero(plan.left)
        if not len(lengths):
            break
        pick = best_fillings(lengths, prices[lengths], capacity)
        for length in lengths[::-1]:
            if plan.left[length]:
                configuration = _fill(pick, int(length), capacity)
                if sum(configuration) == capacity:
                    plan.use(configuration, part=2)
        lag = plan.left[lengths] / counts[lengths]
        prices[lengths] *= np.exp(rate * (lag - lag.mean()))
    return plan.fit_rest()


def _program_configurations(counts: np.ndarray, capacity: int, known: list[Sequence[int]], gap: float,
                            rounds: int = 8) -> list[tuple[list[int], int]]:
    """The solved program's configurations, rounded down; then again for the pieces left, and the last ones best-fit.

    Where rounding leaves less than half of the sequences, the configurations that lost most are used once more each.
    """
    plan = _Plan(counts)
    for _ in range(rounds):
        if not plan.left.any():
            break
        found = solve_program(plan.left, capacity, known, fewest_sequences(plan.left, capacity), gap)
        missing = sum(uses for _, uses in found) / 2
        for configuration, uses in found:
            missing -= plan.use(configuration, most=uses // 1)
        for configuration, _ in sorted(found, key=lambda part: -(part[1] % 1)):
            if missing <= 0:
                break
            missing -= plan.use(configuration, most=1)
        known = [c for c, uses in found if uses > 0.001 and plan.left[list(c)].all()]
    return plan.fit_rest()


def place_table(used: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows of (length, first rank, first sequence, offset): runs of equally long pieces that go to successive
    sequences, sorted by length and rank."""
    places, sequence, seen = [], 0, {}
    for configuration, copies in used:
        offset = 0
        for length in configuration:
            places.append((length, seen.get(length, 0), sequence, offset))
            seen[length] = seen.get(length, 0) + copies
            offset += length
        sequence += copies
    return np.array(sorted(places), np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces."""
    histogram = pieces.groupBy("length").count().collect()  # at most `capacity` rows
    counts = np.zeros(capacity + 1, np.int64)
    for row in histogram:
        counts[row["length"]] = row["count"]
    places = pieces.sparkSession.sparkContext.broadcast(place_table(configurations(counts, capacity)))
    buckets = int(counts.sum()) // PIECES_PER_BUCKET + 1
    ranked = rank_rows(pieces, ["length"], F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)),
                       ["doc_id", "piece"], "rank")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "rank"))
            run = table[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    return ranked.mapInArrow(
        placed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every piece of ``docs`` with its sequence and its place there. Rows that repeat are packed each time."""
    return pack_pieces(store(cut_pieces(docs, tokenizer_file, end_id, capacity), "pieces"), capacity)
