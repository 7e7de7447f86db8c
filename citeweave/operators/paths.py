"""Short directed paths in the citation graph. ``edges`` are distinct, without loops."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.vectors import fingerprint
from citeweave.operators.pairs import join_ends
from citeweave.operators.ranking import top_k
from citeweave.operators.skew import fanout_join, lookup
from citeweave.sources.catalog import PAIR_KEYS
from citeweave.sources.storage import materialize

MAX_HOPS = 4
LONG_LIST = 500
CIRCLE_PAIR = ["circle", "dst_id"]


def find_two_hop_candidates(
    edges: DataFrame, k: int = 10, long_list: int = LONG_LIST
) -> DataFrame:
    """For each paper, the ``k`` papers that it does not cite but most of its references do.

    A much-cited paper with a huge reference list would multiply the two. So an ordinary paper walks
    no list of over ``long_list`` entries. All papers that cite the same long lists form a *circle*,
    for which those lists are added up and ranked once. A paper takes the first few of that ranking,
    and otherwise only looks up there what it has found in other ways. The result is exact: what it
    never sees has no other path and ranks behind ``k`` candidates that it does see.
    """
    lengths = materialize(edges.groupBy(F.col("src_id").alias("paper_id")).count())
    first_steps = edges.selectExpr("src_id", "dst_id AS via_id")
    onward = edges.selectExpr("src_id AS via_id", "dst_id", "1 AS paths")
    long_lists = lengths.filter(F.col("count") > long_list).selectExpr(
        "paper_id AS via_id"
    )
    best = partial(top_k, group=["src_id"], order=[F.desc("paths"), "dst_id"], k=k)
    if long_lists.isEmpty():
        return best(_sum_paths(fanout_join(first_steps, onward, ["via_id"]), edges))

    shared = f"dst_count > {long_list} AND src_count + {k} < {long_list}"
    steps = materialize(join_ends(edges, lengths))
    members = materialize(
        steps.filter(shared)
        .groupBy("src_id", F.expr(f"int(src_count + {k + 1}) AS enough"))
        .agg(
            F.sort_array(F.collect_list("dst_id")).alias("lists"),
            F.expr("max_by(dst_id, struct(dst_count, dst_id)) AS longest"),
        )
        .withColumn("circle", fingerprint(F.col("lists")))
    )
    listed = materialize(lookup(onward, long_lists, ["via_id"]))
    sums, heads = _rank_per_reference_set(members, listed, long_list)
    leading = lookup(members, heads, ["circle"]).selectExpr(
        "src_id", "explode(slice(head, 1, enough)) AS dst_id", "0 AS paths"
    )
    own_steps = steps.filter(f"NOT ({shared})").selectExpr("src_id", "dst_id AS via_id")
    walked = (
        fanout_join(own_steps, onward, ["via_id"]).drop("via_id").unionByName(leading)
    )
    seen = materialize(_sum_paths(walked, edges))
    seen = materialize(
        lookup(seen, members.drop("enough", "lists"), ["src_id"], "left")
    )
    seen = lookup(
        seen, sums.selectExpr("circle", "dst_id", "paths AS more"), CIRCLE_PAIR, "left"
    )
    seen = seen.selectExpr(*PAIR_KEYS, "longest", "paths + coalesce(more, 0) AS paths")
    return best(_add_longest_list_paths(seen, listed).select(*PAIR_KEYS, "paths"))


def find_shortest_indirect_paths(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """For each distinct pair, the fewest ``hops`` from ``src_id`` to ``dst_id``, up to four.

    The pair's own edge may not be used. ``shortest_paths`` counts the paths of that length.

    Walks are counted on the whole graph, so that pairs can share their work, and those over the
    own edge are then taken off. Within four hops such a walk is a cycle at one end plus that edge,
    and it has been taken off twice if it both starts and ends with it.
    """
    plain = pairs.selectExpr(
        *PAIR_KEYS, "src_id AS from_id", "dst_id AS to_id", "0 AS own", "1 AS sign"
    )
    corrections = pairs.join(edges, PAIR_KEYS, "left_semi").selectExpr(
        *PAIR_KEYS,
        "stack(3, src_id, src_id, 1, -1, dst_id, dst_id, 1, -1, dst_id, src_id, 2, 1)",
    )
    terms = materialize(plain.union(corrections))
    asked = terms.selectExpr("from_id AS src_id", "to_id AS dst_id").distinct()
    walks = count_walks(asked, edges, MAX_HOPS).toDF(
        "from_id", "to_id", "length", "walks"
    )
    shortest = (
        lookup(terms, walks, ["from_id", "to_id"])
        .groupBy(*PAIR_KEYS, F.expr("length + own AS hops"))
        .agg(F.expr("sum(sign * walks) AS paths"))
        .filter(f"paths > 0 AND hops BETWEEN 2 AND {MAX_HOPS}")
        .groupBy(PAIR_KEYS)
        .agg(
            F.min("hops").alias("hops"),
            F.min_by("paths", "hops").alias("shortest_paths"),
        )
    )
    return pairs.join(shortest, PAIR_KEYS, "left").fillna({"shortest_paths": 0})


def count_walks(pairs: DataFrame, edges: DataFrame, longest: int) -> DataFrame:
    """For each distinct pair and ``length`` up to ``longest``, its ``walks`` if there are any.

    The gap between two papers is narrowed by one edge at a time, from whichever end has fewer
    edges to try, so a hub is expanded only against a greater hub. Equal gaps are solved once.
    """
    ends = edges.selectExpr(
        "stack(2, src_id, 1, 0, dst_id, 0, 1) AS (paper_id, out, in)"
    )
    degrees = ends.groupBy("paper_id").agg(
        F.sum("out").alias("out"), F.sum("in").alias("in")
    )
    degrees = materialize(degrees)
    outgoing = edges.selectExpr("src_id", "dst_id AS next_src")
    incoming = edges.selectExpr("src_id AS next_dst", "dst_id")

    def solve(gaps: DataFrame, hops: int) -> DataFrame:
        """The walks of 2 to ``hops`` edges across each gap."""
        gaps = materialize(
            join_ends(gaps, degrees)
            .filter("src_out > 0 AND dst_in > 0")
            .selectExpr(*PAIR_KEYS, "src_out <= dst_in AS forward")
        )
        forward = fanout_join(gaps.filter("forward"), outgoing, ["src_id"])
        backward = fanout_join(gaps.filter("NOT forward"), incoming, ["dst_id"])
        steps = forward.selectExpr(*PAIR_KEYS, "next_src", "dst_id AS next_dst").union(
            backward.selectExpr(*PAIR_KEYS, "src_id", "next_dst")
        )
        rest = edges.selectExpr(*PAIR_KEYS, "1 AS length", "1L AS walks")
        if hops > 2:
            steps = materialize(steps)
            narrower = steps.selectExpr(
                "next_src AS src_id", "next_dst AS dst_id"
            ).distinct()
            rest = rest.union(solve(narrower, hops - 1))
        rest = rest.toDF("next_src", "next_dst", "length", "walks")
        return materialize(
            lookup(steps, rest, ["next_src", "next_dst"])
            .groupBy(*PAIR_KEYS, F.expr("length + 1 AS length"))
            .agg(F.sum("walks").alias("walks"))
        )

    direct = pairs.join(edges, PAIR_KEYS, "left_semi").selectExpr(
        *PAIR_KEYS, "1 AS length", "1L AS walks"
    )
    return direct.union(solve(pairs, longest)) if longest > 1 else direct


def _rank_per_reference_set(
    members: DataFrame, listed: DataFrame, size: int
) -> tuple[DataFrame, DataFrame]:
    """Per circle: the ``paths`` over all its lists but the longest, and its best ``size`` ids.

    Many circles may share one longest list, so of that only the lowest ids are read.
    """
    circles = materialize(members.select("circle", "lists", "longest").distinct())
    steps = circles.selectExpr("circle", "longest", "explode(lists) AS via_id")
    lowest = materialize(top_k(listed, ["via_id"], ["dst_id"], size).drop("place"))
    walked = fanout_join(steps.filter("via_id != longest"), listed, ["via_id"])
    begun = fanout_join(steps.filter("via_id = longest"), lowest, ["via_id"])
    sums = materialize(
        walked.unionByName(begun.withColumn("paths", F.lit(0)))
        .groupBy(*CIRCLE_PAIR, "longest")
        .agg(F.sum("paths").alias("paths"))
    )
    first = top_k(
        _add_longest_list_paths(sums, listed),
        ["circle"],
        [F.desc("paths"), "dst_id"],
        size,
    )
    head = F.expr("sort_array(collect_list(struct(place, dst_id))).dst_id AS head")
    return sums, materialize(first.groupBy("circle").agg(head))


def _add_longest_list_paths(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """Count one more path where ``dst_id`` stands on the list of the paper ``longest``."""
    found = lookup(
        rows, listed.toDF("longest", "dst_id", "more"), ["longest", "dst_id"], "left"
    )
    return found.withColumn("paths", F.expr("paths + coalesce(more, 0)")).drop("more")


def _sum_paths(walked: DataFrame, edges: DataFrame) -> DataFrame:
    """Paths per pair, for the pairs of different papers that have no edge of their own."""
    steps = walked.filter("src_id != dst_id").selectExpr(
        *PAIR_KEYS, "paths", "false AS cited"
    )
    return (
        steps.union(edges.selectExpr(*PAIR_KEYS, "0 AS paths", "true AS cited"))
        .groupBy(PAIR_KEYS)
        .agg(F.sum("paths").alias("paths"), F.bool_or("cited").alias("cited"))
        .filter("NOT cited")
        .drop("cited")
    )
