"""Worklists of loans at risk: every customer with one manager, and managers evenly loaded."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creditlake.operators.sequence import ordinal_within

#: Smallest customers of each size class that are handed out one by one, and bundles per level, for each manager.
_SLOTS = 8


def _in_bundles(loads: DataFrame, slots: int) -> DataFrame:
    """Customers with a load, put into bundles (size, level, slot) that are handed out whole.

    A size class holds loads within a factor of two. Its ``slots`` smallest customers are bundles of their own (level 0);
    the others go into ``slots`` bundles of 2 customers, as many of 4, of 8 and so on. Numbers of bundles thus
    grow with the logarithm of the number of customers.
    """
    sized = loads.withColumn("size", F.length(F.bin("cents")))
    smallest = (sized.withColumn("_nth", F.row_number().over(Window.partitionBy("size").orderBy("cents", "customer_id")))
                .filter(F.col("_nth") <= slots))
    alone = smallest.select("customer_id", "cents", "size", F.lit(0).alias("level"), (F.col("_nth") - 1).cast("long").alias("slot"))
    others = sized.join(smallest.select("customer_id"), "customer_id", "left_anti").withColumn("_hash", F.xxhash64("customer_id"))
    numbered = ordinal_within(others, ["size"], [F.col("_hash"), F.col("customer_id")], F.shiftright("_hash", 52), "_nth")
    place = F.col("_nth") - 1
    level = F.length(F.bin(F.floor(place / slots) + 2)) - 1
    return alone.unionByName(numbered.select("customer_id", "cents", "size", level.alias("level"), (place % slots).alias("slot")))


def share_customers(loads: DataFrame, managers: int) -> DataFrame:
    """The manager (1 to ``managers``) of each customer; ``loads`` has one row per customer_id with its load in ``cents``.

    A manager's load exceeds the least loaded manager's by no more than the manager's own smallest customer. Bundles go,
    largest customers first, to whoever has least so far. What a bundle of several customers puts a manager ahead, the smaller
    bundles after it make up for, so everyone who got one also gets single customers of that size class, the smallest one last.
    Only the sums of the bundles, some thousand rows, are looked at in one place. Customers without load are dealt by their id.
    """
    bundled = _in_bundles(loads.filter("cents > 0"), _SLOTS * managers)
    key = ["size", "level", "slot"]
    sums = bundled.groupBy(*key).agg(F.sum(F.col("cents").cast("decimal(38,0)")).alias("total")).collect()
    least = [(0, m) for m in range(1, managers + 1)]
    shares = []
    for b in sorted(sums, key=lambda b: (-b.size, -b.level, -b.total, b.slot)):
        load, manager = least[0]
        heapq.heapreplace(least, (load + int(b.total), manager))
        shares.append((b.size, b.level, b.slot, manager))
    chosen = loads.sparkSession.createDataFrame(shares, "size int, level int, slot long, manager_no int")
    idle = loads.filter("cents <= 0").select("customer_id", (F.pmod(F.xxhash64("customer_id"), F.lit(managers)) + 1).cast("int").alias("manager_no"))
    return bundled.join(F.broadcast(chosen), key).select("customer_id", "manager_no").unionByName(idle)


def recovery_worklists(at_risk: DataFrame, managers: int) -> DataFrame:
    """Each loan's manager and its priority there: the largest balance first, unknown balances last.

    ``at_risk`` has one row per loan and is read several times, so it should be a stored table. Null and negative balances are no load.
    """
    balance = F.col("outstanding_balance")
    load = F.greatest(F.coalesce(balance, F.lit(0)), F.lit(0))
    loads = at_risk.groupBy("customer_id").agg((F.sum(load) * 100).cast("long").alias("cents"))
    # Rises as balances fall, so that a manager's loans are numbered in many small blocks.
    block = F.coalesce((-F.signum(balance) * F.floor(F.log2(F.abs(balance) + 1) * 16)).cast("long"), F.lit(2**31))
    listed = ordinal_within(at_risk.join(share_customers(loads, managers), "customer_id"), ["manager_no"],
                            [balance.desc_nulls_last(), F.col("loan_id")], block, "priority")
    return listed.select("loan_id", "customer_id", "manager_no", F.col("priority").cast("int").alias("priority"), "delinquency_bucket", "outstanding_balance")
