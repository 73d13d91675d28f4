"""Fixity checks for WARC archive replicas using Merkle trees.

Each file has a tree whose leaves are its records. Each internal node hashes, in order, the child
nodes that start within one byte range, up to a single root. Each site can build and store the trees
for its own replica. The audit compares root hashes and traverses only the mismatched branches.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    named_struct,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from reelmart.operators.joins import semi_join
from reelmart.operators.unions import union_all
from reelmart.sources.scratch import materialize


def build_fixity_trees(
    records: DataFrame, range_bytes: Sequence[int] = (2**17, 2**23)
) -> DataFrame:
    """Build each file's Merkle tree from the output of :func:`reelmart.llm.warc.hash_records`.

    Records are ``level`` 0, followed by one level per size in ``range_bytes`` (ascending), then the
    roots. Each row is a node with its ``file``, ``offset``, ``length``, ``sha256`` and ``parent``
    offset. Trees are comparable only if they were built with the same ranges.
    """
    offset = col("offset")
    parents = [*(offset - offset % size for size in range_bytes), lit(0), lit(None)]

    def with_level_and_parent(nodes: DataFrame, level: int) -> DataFrame:
        return nodes.withColumns(
            {"level": lit(level), "parent": parents[level].cast("long")}
        )

    records = records.select("file", "offset", "length", "sha256", "record_id", "url")
    children = sort_array(collect_list(struct("offset", "length", "sha256")))
    levels = [with_level_and_parent(materialize(records), 0)]
    for level in range(1, len(parents)):
        ranges = (
            levels[-1]
            .groupBy("file", col("parent").alias("offset"))
            .agg(
                F.sum("length").alias("length"),
                sha2(to_json(children), 256).alias("sha256"),
            )
        )
        levels.append(with_level_and_parent(ranges, level))
    return levels[0].unionByName(
        materialize(union_all(levels[1:])), allowMissingColumns=True
    )


def audit_replicas(trees: Mapping[str, DataFrame]) -> DataFrame:
    """Find corrupt records, given trees keyed by replica name. Intact replicas produce no rows.

    The expected record at each offset is chosen by majority vote, with ties going to the replica
    listed first. Each row has ``replica``, ``file``, ``offset``, ``length``, ``record_id``,
    ``url``, ``expected_sha256``, ``found_sha256``, a replica to ``repair_from``, and a ``problem``:

    - ``altered``: the record's bytes differ.
    - ``missing``: no record starts at the offset, as in a lost or truncated file. If only a
      record's first ten bytes are corrupt, it is read as part of the previous record, which is
      reported as altered.
    - ``moved``: the record is intact but at a different offset in the file.
    - ``unexpected``: a record starts at an offset where none is expected.
    """
    if len(trees) < 2:
        raise ValueError("an audit needs at least two replicas")
    nodes = union_all(
        tree.withColumn("holder", lit(i)) for i, tree in enumerate(trees.values())
    )
    heights = [height for _, height in nodes.groupBy("holder").max("level").collect()]
    if len(set(heights)) > 1:
        raise ValueError("the trees were built with different ranges")
    root_level = max(heights, default=0)
    frontier = nodes.filter(col("level") == root_level)
    all_match = (count("*") == len(trees)) & (F.min("sha256") == F.max("sha256"))
    for level in reversed(range(root_level)):
        branches = frontier.groupBy("file", col("offset").alias("parent"))
        mismatched = materialize(
            branches.agg(all_match.alias("agreed")).filter("not agreed")
        )
        frontier = semi_join(
            nodes.filter(col("level") == level), mismatched.drop("agreed")
        )
    return _classify_mismatches(
        materialize(_find_replica_mismatches(frontier, list(trees)))
    )


def _find_replica_mismatches(leaves: DataFrame, replicas: list[str]) -> DataFrame:
    """Return a row per replica and offset where the record, or its absence, loses the vote."""
    leaf = struct("length", "sha256", "record_id", "url")
    replica_leaves = (
        F.max(when(col("holder") == i, leaf)) for i in range(len(replicas))
    )
    by_offset = leaves.groupBy("file", "offset").agg(
        array(*replica_leaves).alias("copies")
    )
    hashes = col("copies.sha256")

    def build_vote_key(digest: Column, replica_index: Column) -> Column:
        votes_against = F.size(
            F.filter(hashes, lambda other: ~other.eqNullSafe(digest))
        )
        return named_struct(lit("against"), votes_against, lit("holder"), replica_index)

    winner = array_min(transform(hashes, build_vote_key))["holder"]
    with_winner = by_offset.withColumn("winner", winner)
    copies = with_winner.select("*", posexplode("copies").alias("holder", "own"))
    expected = col("copies")[col("winner")]
    found = col("own")
    return copies.filter(~expected["sha256"].eqNullSafe(found["sha256"])).select(
        lit(replicas)[col("holder")].alias("replica"),
        "file",
        "offset",
        *(
            coalesce(expected, found)[name].alias(name)
            for name in ("length", "record_id", "url")
        ),
        expected["sha256"].alias("expected_sha256"),
        found["sha256"].alias("found_sha256"),
        lit(replicas)[col("winner")].alias("repair_from"),
    )


def _classify_mismatches(findings: DataFrame) -> DataFrame:
    def build_join_args(
        key: str, source: str, flag: str
    ) -> tuple[DataFrame, list[str], str]:
        hashes = (
            findings.select("replica", "file", col(source).alias(key))
            .dropna()
            .distinct()
        )
        return hashes.withColumn(flag, lit(True)), ["replica", "file", key], "left"

    problem = (
        when(col("found_elsewhere"), "moved")
        .when(isnull("found_sha256"), "missing")
        .when(isnotnull("expected_sha256"), "altered")
        .when(isnull("expected_elsewhere"), "unexpected")
    )
    return (
        findings.join(
            *build_join_args("expected_sha256", "found_sha256", "found_elsewhere")
        )
        .join(*build_join_args("found_sha256", "expected_sha256", "expected_elsewhere"))
        .select(*findings.columns, problem.alias("problem"))
        .filter("problem is not null")
    )
