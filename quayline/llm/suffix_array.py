"""A suffix array over many sequences of symbols, with its LCP array and LCP intervals, in built-in functions only.

Suffixes are sorted by prefix doubling (Manber and Myers 1993). A suffix's ``rank`` is the number of suffixes that are
known to be smaller, so in the end it is its slot in the array. Equal suffixes share the first of their slots and count
as one entry, which takes the weight out of large groups of copies.

Rows are named by the ``PLACE`` columns: the two that identify a sequence, and a position in it. Their order says which
of two rows is earlier. No window is larger than one sequence or the square root of the number of rows.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.operators.joins import GroupSummary
from quayline.runtime.workspace import materialize, materialize_with_metrics

SEQUENCE_KEY = ("owner", "variant")
POSITION_KEY = (*SEQUENCE_KEY, "position")

_END = -1
# Each join settles this many bits of an LCP, with up to 2 ** this many lookups on each side.
_BITS_PER_PASS = 4


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    value: str,
    aggregate: Callable[[str], Column] = F.sum,
    combine: Callable[[Column, Column], Column] = operator.add,
) -> DataFrame:
    """Append ``running``: the aggregate of ``value`` over the rows of the same keys, in order, up to and with this one.

    It is taken within each ``block``, which must not decrease along the order, and then combined with the aggregate of
    the blocks before. So no window has more of a key than one block, or one row per block.
    """
    df = df.withColumn("block", block)
    totals = df.groupBy(*keys, "block").agg(aggregate(value).alias("total"))
    earlier = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = totals.select(
        *keys, "block", aggregate("total").over(earlier).alias("carried")
    )
    within = aggregate(value).over(Window.partitionBy(*keys, "block").orderBy(*order))
    joined = df.join(carried, [*keys, "block"]).withColumn("within", within)
    so_far = F.coalesce(combine(F.col("carried"), F.col("within")), "within")
    return joined.withColumn("running", so_far).drop("block", "carried", "within")


class SuffixArray:
    """Sorts the suffixes that start at the rows of ``symbols``, of which there are ``size``.

    A sequence may consist of several strings, with missing positions between them. Each row has its ``PLACE``, the
    ``length`` of its string, the number of symbols ``remaining`` in it from this one on, and as ``rank`` the number of
    rows with a smaller symbol. ``suffixes`` has these rows and all their columns with the final ``rank``, and in
    ``ranks`` those that they had when sorted by their first 1, 2, 4, ... symbols.
    """

    def __init__(self, symbols: DataFrame, size: int):
        self._block_slots = math.isqrt(size) + 1
        in_sequence = Window.partitionBy(*SEQUENCE_KEY).orderBy("position")
        finished = []
        live = symbols.withColumn("ranks", F.array("rank"))
        for prefix in (2**level for level in count()):
            # A suffix that is shorter than the sorted prefix has its final rank. It gets no second one to sort by.
            following = F.when(
                F.col("remaining") > prefix, F.lead("rank", prefix).over(in_sequence)
            )
            live = materialize(
                live.withColumn(
                    "next", following.when(F.col("remaining") == prefix, _END)
                )
            )
            pairs = self._ranked_pairs(live)
            # If twice the prefix tells no more suffixes apart, then no longer one does.
            if not pairs.measured["moved"]:
                break
            finished.append(live.filter(F.col("length") < prefix))
            rank = F.coalesce("pair_rank", "rank")
            ranked = pairs.joined_to(live.filter(F.col("length") >= prefix))
            live = ranked.withColumns(
                {"rank": rank, "ranks": F.array_append("ranks", rank)}
            ).select(*live.columns)
        self.suffixes = materialize(
            reduce(DataFrame.unionByName, finished, live).drop("next").hint("rebalance")
        )

    def entries(self, *columns: str) -> DataFrame:
        """One row for each different suffix: its ``rank``, its number of ``copies``, and the ``lcp`` array.

        ``first`` is a struct of the earliest copy's ``PLACE``, ``remaining`` and further ``columns``. ``lcp`` is the
        length of the prefix that it has in common with the entry before, which starts at the slot ``previous``.
        """
        first = F.min(F.struct(*POSITION_KEY, "remaining", "ranks", *columns))
        entries = materialize(
            self.suffixes.groupBy("rank").agg(
                F.count("*").alias("copies"), first.alias("first")
            )
        )
        before = entries.select(
            (F.col("rank") + F.col("copies")).alias("rank"),
            F.col("rank").alias("previous"),
            F.col("first").alias("neighbour"),
        )
        # Neighbours that had the same rank for 2**k symbols but not for twice as many have that as their highest bit.
        agreeing = F.zip_with("first.ranks", "neighbour.ranks", operator.eq)
        bits = F.zeroifnull(F.array_size(F.filter(agreeing, lambda agrees: agrees)))
        pairs, found = materialize_with_metrics(
            entries.join(before, "rank", "left").withColumn("bits", bits),
            bits=F.zeroifnull(F.max("bits")),
        )
        pairs = pairs.withColumn("lcp", F.floor(F.pow(F.lit(2), F.col("bits") - 1)))
        for level in reversed(range(0, found["bits"] - 1, _BITS_PER_PASS)):
            pairs = materialize(self._extended(pairs, level))
        return pairs.select(
            "rank",
            "copies",
            F.col("first").dropFields("ranks").alias("first"),
            "previous",
            "lcp",
        )

    def later_copies(self, depth: str, *columns: str) -> DataFrame:
        """The suffixes whose first ``depth`` symbols also stand at an earlier place.

        The column ``depth`` must follow from those symbols, and is null for suffixes that do not count. Entries that
        share these symbols form an LCP interval, whose earliest suffix is the ``source`` of the others: a struct of its
        ``PLACE`` and further ``columns``. ``matched`` is the whole length for which a suffix agrees with its source.
        """
        entries = self.entries(depth, *columns).filter(
            F.col("first")[depth].isNotNull()
        )
        entries = entries.withColumn(
            "opens", F.when(F.col("lcp") < F.col("first")[depth], F.col("rank"))
        )
        entries = with_running_aggregate(
            entries, [], self._block("rank"), ["rank"], "opens", F.max, F.greatest
        )
        entries = materialize(entries.withColumnRenamed("running", "interval"))
        earliest = F.min(F.struct("first", "rank"))
        sources = entries.groupBy("interval").agg(
            earliest.alias("source"), F.count("*").alias("entries")
        )
        entries = GroupSummary(sources, ["interval"], "entries").joined_to(
            entries, "inner"
        )

        # An entry agrees with the source for the least LCP between them. So each LCP goes to that of its two entries
        # which is farther from the source. The one that opens the interval is not needed, and stands for the source.
        is_opening = F.col("opens").isNotNull()
        beyond = F.when(F.col("rank") > F.col("source.rank"), F.col("rank")).otherwise(
            F.col("previous")
        )
        slot = F.when(is_opening, F.col("source.rank")).otherwise(beyond)
        steps = entries.select(
            "interval",
            slot.alias("rank"),
            F.signum(slot - F.col("source.rank")).cast("int").alias("side"),
            F.abs(slot - F.col("source.rank")).alias("away"),
            F.when(is_opening, F.col("source.first.remaining"))
            .otherwise(F.col("lcp"))
            .alias("lcp"),
            F.col("source.first").dropFields("remaining", depth).alias("source"),
        )
        matches = with_running_aggregate(
            steps,
            ["interval", "side"],
            self._block("away"),
            ["away"],
            "lcp",
            F.min,
            F.least,
        )
        matches = matches.select("rank", "source", F.col("running").alias("matched"))
        matches = GroupSummary(
            matches.join(entries.select("rank", "copies"), "rank"), ["rank"], "copies"
        )
        is_later = F.struct(*POSITION_KEY) > F.struct(
            *(F.col("source")[name].alias(name) for name in POSITION_KEY)
        )
        counted = self.suffixes.filter(F.col(depth).isNotNull())
        return (
            matches.joined_to(counted, "inner").filter(is_later).drop("copies", "ranks")
        )

    def _block(self, slot: str) -> Column:
        return F.floor(F.col(slot) / self._block_slots)

    def _ranked_pairs(self, live: DataFrame) -> GroupSummary:
        """For each ``rank`` and ``next``, the ``pair_rank``: how many suffixes have a smaller pair."""
        pairs = (
            live.filter(F.col("next").isNotNull())
            .groupBy("rank", "next")
            .agg(F.count("*").alias("copies"))
        )
        pairs = with_running_aggregate(
            pairs, ["rank"], self._block("next"), ["next"], "copies"
        )
        pairs = pairs.withColumn(
            "pair_rank", F.col("rank") + F.col("running") - F.col("copies")
        ).drop("running")
        return GroupSummary(
            pairs,
            ["rank", "next"],
            "copies",
            moved=F.count_if(F.col("pair_rank") != F.col("rank")),
        )

    def _extended(self, pairs: DataFrame, level: int) -> DataFrame:
        """Fill in the bits of ``lcp`` down to ``level``: count how many further steps of that size have equal ranks."""
        step = 2**level
        unknown_bits = F.least(F.col("bits") - 1 - level, F.lit(_BITS_PER_PASS))
        numbers = F.sequence(F.lit(0), F.pow(F.lit(2), unknown_bits).cast("int") - 2)
        probes = pairs.filter(unknown_bits > 0).withColumn("probe", F.explode(numbers))
        probes = probes.select(
            "rank", "lcp", "probe", F.inline(F.array("first", "neighbour"))
        )
        position = F.col("position") + F.col("lcp") + F.col("probe") * step
        probes = probes.select(
            "rank", "probe", *SEQUENCE_KEY, position.cast("int").alias("position")
        )
        ranks = self.suffixes.filter(F.col("remaining") >= step).select(
            *POSITION_KEY, F.get("ranks", level).alias("found")
        )

        both_sides = (
            probes.join(ranks, list(POSITION_KEY), "left")
            .repartition("rank")
            .groupBy("rank", "probe")
        )
        compared = both_sides.agg(
            ((F.count("found") < 2) | (F.min("found") < F.max("found"))).alias(
                "differs"
            )
        )
        agreeing = F.coalesce(
            F.min(F.when(F.col("differs"), F.col("probe"))), F.count("*")
        )
        extended = pairs.join(
            compared.groupBy("rank").agg(agreeing.alias("steps")), "rank", "left"
        )
        return extended.withColumn(
            "lcp", F.col("lcp") + F.zeroifnull("steps") * step
        ).drop("steps")
