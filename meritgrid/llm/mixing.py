"""Interleaving of sources to target weights, by proportionate-fair scheduling.

Time runs in slots that each hold one block of one source. Block k of a source
with share w is released at slot k / w and due at slot (k + 1) / w; in every slot
the released block with the earliest deadline runs. A single sequence can always
meet all deadlines, so at any slot each source is less than one block away from
its share. Shares are exact fractions, so no error adds up, however long the order.
"""

from __future__ import annotations

from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meritgrid.llm.storage import quoted, stored

#: Ranges into which the documents of each source are dealt, so that no task orders a whole source.
RANGES = 1024


def flattened_weights(docs: DataFrame, size: Column, power: float = 0.5) -> DataFrame:
    """Weights (source, weight) in proportion to each source's size to a power; below 1 lifts small sources."""
    total = F.sum(F.greatest(size, F.lit(1))).cast("double")
    return docs.groupBy("source").agg(F.pow(total, F.lit(power)).alias("weight"))


def schedule(weights: list[float], blocks: list[int]) -> list[array]:
    """The slots of each source's blocks, in order; ``weights`` are positive, ``blocks`` counts each source's blocks.

    Takes one step per block. When a source has run out, its slots stay empty.
    """
    ratios = [float(x).as_integer_ratio() for x in weights]
    grain = max((below for _, below in ratios), default=1)  # all are powers of two
    quotas = [above * (grain // below) for above, below in ratios]
    total, slots, now = sum(quotas), [array("q") for _ in quotas], 0
    waiting, ready = [(0, i) for i, count in enumerate(blocks) if count], []
    heapify(waiting)
    while waiting or ready:
        if not ready:
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            i = heappop(waiting)[1]
            heappush(ready, (-(-(len(slots[i]) + 1) * total // quotas[i]), i))
        i = heappop(ready)[1]
        slots[i].append(now)
        now += 1
        if len(slots[i]) < blocks[i]:
            heappush(waiting, (len(slots[i]) * total // quotas[i], i))
    return slots


def mix_sources(docs: DataFrame, weights: DataFrame, size: Column, block: int, seed: int = 0,
                places: tuple[str, str] = ("mix_slot", "mix_start")) -> DataFrame:
    """Place every document in one mixed order; adds ``mix_slot`` and ``mix_start``, which sort it.

    ``places`` gives these columns other names; older columns of the same names are replaced.

    ``weights`` has distinct (source, weight) rows with positive weights.
    ``size`` measures a document (say, its characters; at least 1 is counted) and
    ``block`` is the size of a block. The documents of a source are shuffled by
    ``seed``, measured one behind the other, and belong to the block in which they
    start (``mix_start`` is that place). When a source has run out, its slots stay
    empty and the others keep their relative weights, so no document is dropped or
    repeated. A null source is a source of its own; one without a weight is an
    error. Null sizes and empty texts count 1; equal rows each get a place.
    """
    names = {x: f"__mix_{x}" for x in ("range", "key", "size", "before", "offset", "source", "at", "name", "turn", "slot", "start")}
    n = {k: F.col(v) for k, v in names.items()}
    ids = F.xxhash64("doc_id", F.lit(seed))
    placed = (docs.withColumn(names["size"], F.coalesce(F.greatest(size.cast("long"), F.lit(1)), F.lit(1)))
              .withColumn(names["key"], ids).withColumn(names["range"], F.pmod(ids, F.lit(RANGES))))
    ranges = stored(placed.groupBy(F.col("source").alias(names["source"]), n["range"].alias(names["at"]))
                    .agg(F.sum(n["size"]).alias("total")), "mix-ranges")
    plan = _places(ranges.groupBy(n["source"].alias("source")).agg(F.sum("total").alias("total")), weights, block)
    up_to = Window.partitionBy(names["source"]).orderBy(names["at"]).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(n["source"], n["at"], F.coalesce(F.sum("total").over(up_to), F.lit(0)).alias(names["offset"]))
    own = Window.partitionBy("source", names["range"]).orderBy(names["key"], "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn(names["before"], F.coalesce(F.sum(n["size"]).over(own), F.lit(0)))
    placed = placed.join(ranges, F.col("source").eqNullSafe(n["source"]) & (n["range"] == n["at"]), "left")
    placed = placed.withColumn(names["start"], (n["offset"] + n["before"]).cast("long"))
    placed = placed.join(plan.toDF(names["name"], names["turn"], names["slot"]),
                         F.col("source").cast("string").eqNullSafe(n["name"])
                         & (F.floor(n["start"] / block) == n["turn"]), "left")
    slot, start = places
    return placed.select(*(F.col(quoted(x)) for x in docs.columns if x not in places), n["slot"].alias(slot), n["start"].alias(start))


def _places(totals: DataFrame, weights: DataFrame, block: int) -> DataFrame:
    """The slot of every block: (source, turn, slot), with the source as a string."""
    wanted = weights.select(F.col("source").alias("name"), F.col("weight").cast("double").alias("weight"))
    # a source without documents keeps its share, so that the others' weights mean the same
    rows = (totals.join(wanted, F.col("source").eqNullSafe(F.col("name")), "full")
            .select(F.coalesce("source", "name").cast("string").alias("source"), "weight", F.coalesce("total", F.lit(0)).alias("total"))
            .orderBy("source").collect())
    if missing := [r.source for r in rows if r.weight is None]:
        raise ValueError(f"sources without a weight: {missing[:10]}")
    slots = schedule([r.weight for r in rows], [-(-r.total // block) for r in rows])
    counts = [len(x) for x in slots]
    return totals.sparkSession.createDataFrame(pa.table({
        "source": pa.array(np.repeat(np.array([r.source for r in rows], object), counts), pa.string()),
        "turn": np.concatenate([np.zeros(0, np.int64), *(np.arange(x) for x in counts)]),
        "slot": np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(x, np.int64) for x in slots if x)])}))


def in_mixed_order(docs: DataFrame, block: int, power: float = 0.5, places: bool = False) -> DataFrame:
    """The rows of ``docs``, unchanged, sorted across and within partitions by their place in the mixture.

    Sources are weighted by their characters to a power. Spark may read written files
    back in another order; with ``places`` the rows keep ``mix_slot`` and ``mix_start``,
    which sort them again. Null and empty texts count as one character, a null source is
    a source of its own, and repeated rows all stay.
    """
    chars = F.length("text")
    names = ("mix_slot", "mix_start") if places else ("__mix_slot", "__mix_start")
    mixed = mix_sources(docs, flattened_weights(docs, chars, power), chars, block, places=names)
    mixed = mixed.repartitionByRange(*names).sortWithinPartitions(*names)
    return mixed if places else mixed.drop(*names)
