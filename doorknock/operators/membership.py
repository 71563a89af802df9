"""Which of many universes every voter belongs to.

Testing each voter against each universe takes time with the product of both.
Here every filter field answers for all universes at once: each of its values
has one bit per universe, set if the universe accepts that value or does not
filter on the field.  A voter's universes are the bits that all fields share.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

ROWS_AT_ONCE = 2_000
# Values of one field whose bits are kept from batch to batch.
VALUES_KEPT = 4_000
# Labels whose counts a task keeps before it passes them on.
LABELS_KEPT = 200
# What going through one more group of voters costs, in words of bits.
GROUP_COST = 5_000


class AcceptedValues:
    """What each universe accepts in one filter field: some values, or a range (lowest, highest)."""

    def __init__(self, universes: int, accepted: dict):
        free = np.ones(-(-universes // 64) * 64, dtype=bool)
        free[universes:] = False
        free[list(accepted)] = False
        self.unfiltered = np.packbits(free, bitorder="little")
        by_value, ranges = defaultdict(list), []
        for place, wanted in accepted.items():
            if isinstance(wanted, tuple):
                ranges.append((place, *wanted))
            else:
                for value in wanted:
                    by_value[value].append(place)
        self.by_value = {value: np.array(places) for value, places in by_value.items()}
        self.places = np.array([r[0] for r in ranges], dtype=np.int64)
        self.lowest, self.highest = (np.array([r[i] for r in ranges], dtype=float) for i in (1, 2))
        self.seen: dict = {}

    def bits(self, value) -> np.ndarray:
        """The universes that accept ``value``, one bit each; a missing value passes no filter."""
        found = self.by_value.get(value, ())
        if len(self.places) and value is not None:
            found = self.places[(self.lowest <= value) & (value <= self.highest)]
        if not len(found):
            return self.unfiltered
        row = self.unfiltered.copy()
        np.bitwise_or.at(row, found >> 3, (1 << (found & 7)).astype(np.uint8))
        return row

    def rows(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The different sets of bits that ``values`` have, and which of them each value has."""
        coded = values.dictionary_encode()
        known = coded.dictionary.to_pylist()
        codes = coded.indices.fill_null(len(known)).to_numpy(zero_copy_only=False)
        bits, places = [self.unfiltered], []
        if len(self.seen) > VALUES_KEPT:
            self.seen.clear()
        for value in [*known, None]:
            row = self.seen.get(value)
            if row is None:
                row = self.seen[value] = self.bits(value)
            places.append(0 if row is self.unfiltered else len(bits))
            if places[-1]:
                bits.append(row)
        return np.array(bits).view(np.uint64), np.array(places)[codes]


def members(fields: list[AcceptedValues], columns: list[pa.Array]) -> pa.Array:
    """For every row the places of its universes, ascending.

    Rows are taken in groups that agree in one field, the one that rules out most,
    so that only the words of bits which that field leaves are looked at."""
    found = [field.rows(column) for field, column in zip(fields, columns)]
    cost = [np.count_nonzero(bits, axis=1)[codes].sum() + GROUP_COST * len(bits) for bits, codes in found]
    leading, group = found.pop(int(np.argmin(cost)))
    order = np.argsort(group, kind="stable")
    ends = np.cumsum(np.bincount(group, minlength=len(leading)))
    sizes, places = [np.zeros(1, dtype=np.int64)], []
    for bits, first, end in zip(leading, [0, *ends], ends):
        words = np.flatnonzero(bits)
        for start in range(first, end, ROWS_AT_ONCE):
            rows = order[start:min(start + ROWS_AT_ONCE, end)]
            shared = np.tile(bits[words], (len(rows), 1))
            for other, codes in found:
                part = codes[rows]
                shared &= other[:, words][part] if len(other) < len(rows) else other[part[:, None], words]
            at, word = np.nonzero(shared)
            one, bit = np.nonzero(np.unpackbits(shared[at, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            sizes.append(np.bincount(at[one], minlength=len(rows)))
            places.append(words[word[one]] * 64 + bit)
    grouped = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()),
                                       pa.array(np.concatenate(places) if places else [], pa.int32()))
    return grouped.take(pa.array(np.argsort(order)))


def universes_of(universes: int, accepted: dict[str, dict], values: dict[str, Column]) -> Column:
    """The places of the universes that a voter belongs to, ascending.

    ``accepted`` says for each filter field what the universes that filter on it
    accept (place -> values or range); ``values`` has the column to hold against it."""
    fields = [AcceptedValues(universes, wanted) for wanted in accepted.values()]

    @F.arrow_udf("array<int>")
    def found(voters: pa.Array) -> pa.Array:
        return members(fields, voters.flatten())

    # Spark would otherwise run it again for every filter on its result.
    return found.asNondeterministic()(F.struct(*(values[name].alias(name) for name in accepted)))


def tallies(universes: int, columns: list[str]):
    """For ``mapInArrow`` over voters sorted by ``household_key``, with their universes in ``sets``:
    (place, section, label, n), how many voters of each universe have each value of ``columns``.

    The section ``household_key`` counts households; a missing key is a household of its own."""
    def run(batches):
        counts: dict = {}
        last, seen = None, np.zeros(universes, dtype=bool)

        def found():
            rows = [(np.flatnonzero(n), section, label, n) for (section, label), n in counts.items()]
            for at, section, label, n in rows:
                yield pa.RecordBatch.from_arrays([
                    pa.array(at, pa.int32()), pa.array([section] * len(at), pa.string()),
                    pa.array([label] * len(at), pa.string()), pa.array(n[at], pa.int64())], ["place", "section", "label", "n"])
            counts.clear()

        def add(section, label, places):
            n = np.bincount(places, minlength=universes)
            counts[section, label] = counts[section, label] + n if (section, label) in counts else n

        for batch in batches:
            if not len(batch):
                continue
            sets, keys = batch.column("sets"), batch.column("household_key")
            places = sets.flatten().to_numpy().astype(np.int64)
            voter = np.repeat(np.arange(len(batch)), sets.value_lengths().to_numpy())
            for section in columns:
                coded = batch.column(section).dictionary_encode()
                labels = [*coded.dictionary.to_pylist(), None]
                codes = coded.indices.fill_null(len(labels) - 1).to_numpy(zero_copy_only=False).astype(np.min_scalar_type(len(labels)))[voter]
                order = np.argsort(codes, kind="stable")
                ends = np.cumsum(np.bincount(codes, minlength=len(labels)))
                for label, start, end in zip(labels, [0, *ends], ends):
                    if end > start:
                        add(section, label, places[order[start:end]])
            # Households are numbered from 0, the one that the last batch ended with.
            opens = np.ones(len(batch), dtype=bool)
            opens[0] = last is None or keys[0].as_py() != last
            opens[1:] = pc.fill_null(pc.not_equal(keys[1:], keys[:-1]), True).to_numpy(zero_copy_only=False)
            home = np.cumsum(opens)
            home, place = np.divmod(np.unique(home[voter] * universes + places), universes)
            add("household_key", None, place[(home > 0) | ~seen[place]])
            final = int(opens.sum())
            if final:
                seen[:] = False
            seen[place[home == final]] = True
            last = keys[-1].as_py()
            if len(counts) > LABELS_KEPT:
                yield from found()
        yield from found()
    return run
