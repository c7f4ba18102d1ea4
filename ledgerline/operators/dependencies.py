"""Finding which columns of a table determine others, but for a few exceptions.

Sets of columns are tried from small to large, and a set is left out for what part of it determines
already. A rule's exceptions are the rows outside the most frequent value of each group. Leaving out
groups can only lower their number, so a rule whose exceptions in a small share of the groups are too
many for the whole table is wrong. Most rules fall that way, and only the rest are counted in full.
"""

from __future__ import annotations

import json
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

#: Rules are counted in one group of so many first, then in more, at last in all.
SHARES = (64, 8, 1)
Rule = tuple[tuple[int, ...], int]


def count_exceptions(rows: DataFrame, rules: list[Rule], share: int = 1) -> dict[Rule, tuple[int, int]]:
    """Exceptions and groups of each rule over one group in ``share``, chosen by a hash of its values.

    ``rows`` has ``codes``, a hash per column. A rule is the numbers of the determining columns and of the
    dependent one. Every step adds up before it moves rows, so a frequent value is no large group.
    """
    dependents: dict[tuple[int, ...], list[int]] = {}
    for columns, dependent in rules:
        dependents.setdefault(columns, []).append(dependent)
    sets = list(dependents)
    known = F.from_json(F.lit(json.dumps([{"id": i, "x": x, "open": dependents[x]} for i, x in enumerate(sets)])),
                        "array<struct<id:int,x:array<int>,open:array<int>>>")
    keyed = F.transform(known, lambda s: F.struct(
        s["id"].alias("id"), s["open"].alias("open"),
        F.aggregate(s["x"], F.lit(0).cast("long"), lambda h, i: F.xxhash64(h, F.get("codes", i))).alias("group")))
    met = rows.select("codes", F.explode(F.filter(keyed, lambda k: F.pmod(k["group"], F.lit(share)) == 0)).alias("k"))
    values = met.select("k.id", "k.group", "codes", F.explode("k.open").alias("dependent")).select(
        "id", "group", "dependent", F.get("codes", F.col("dependent")).alias("value"))
    counts = values.groupBy("id", "group", "dependent", "value").agg(F.count(F.lit(1)).alias("n"))
    groups = counts.groupBy("id", "group", "dependent").agg((F.sum("n") - F.max("n")).alias("rest"))
    found = groups.groupBy("id", "dependent").agg(F.sum("rest").alias("rest"), F.count(F.lit(1)).alias("groups")).collect()
    return {(sets[r["id"]], r["dependent"]): (r["rest"], r["groups"]) for r in found}


def discover_rules(df: DataFrame, most_columns: int = 3, tolerance: float = 0.01) -> list[tuple[list[str], str, int, int]]:
    """The smallest column sets that determine another column: ``determinants, dependent, exceptions, groups``.

    A rule holds if at most ``tolerance`` of the rows are exceptions. Values are compared by 64-bit hashes, nulls
    as a value of their own. The number of rules tried grows with the columns, not with the rows.
    """
    checkpoint_root(df.sparkSession)
    rows = df.select(F.array(*[F.xxhash64(F.col(f"`{c}`").isNull(), F.col(f"`{c}`")) for c in df.columns]).alias("codes")).checkpoint()
    most = int(rows.count() * tolerance)
    holding: dict[Rule, tuple[int, int]] = {}
    for size in range(most_columns + 1):
        open_ = [
            (x, a) for x in combinations(range(len(df.columns)), size) for a in range(len(df.columns))
            if a not in x and not any((part, a) in holding for n in range(size) for part in combinations(x, n))]
        for share in SHARES if size else (1,):
            counted = count_exceptions(rows, open_, share) if open_ else {}
            # A rule without a group in the share has no exceptions yet.
            open_ = [r for r in open_ if counted.get(r, (0, 0))[0] <= most]
        holding |= {r: counted[r] for r in open_ if r in counted}
    return [(sorted(df.columns[i] for i in x), df.columns[a], *n) for (x, a), n in holding.items()]
