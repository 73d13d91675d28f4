"""Resumable warehouse copy with per-step commits, for loads too long to restart from scratch.

Each step copies one dimension or one batch of facts. Rows are written to a hidden staging
directory, committed by a journal entry that records the directory, and then moved into the table.
A failure before the commit leaves no visible data; after the commit, a restart only has to
complete the move.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from reelmart.operators.sizing import get_input_files_signature
from reelmart.plans.audits import table_checksums
from reelmart.schema import DIMENSION_KEYS, FACT_TABLE, STAR_TABLES
from reelmart.sources.files import Location
from reelmart.sources.parquet import write_to_staging, table_path
from reelmart.sources.scratch import resolve_output_dir
from reelmart.warehouse import Source, Warehouse, open_warehouse


def resume_warehouse_load(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    fact_batches: int = 4,
    steps_per_run: int = 8,
) -> DataFrame:
    """Copy a warehouse in resumable runs, or finish an interrupted copy, and audit the result.

    Each run stops after ``steps_per_run`` steps, by default partway through the fact table, and
    the next resumes using only the journal. Returns each target table's row count, the distinct
    count and sum of its first column, and total sales for the fact table.
    """
    if steps_per_run < 1:
        raise ValueError("steps_per_run must be at least 1")
    target = resolve_output_dir(spark, target)
    finished = False
    while not finished:
        finished = resume_copy(spark, source, target, fact_batches, steps_per_run)
    checksums = table_checksums(open_warehouse(spark, target))
    return checksums.select(
        "table_name",
        col("row_count").alias("stored_rows"),
        "distinct_ids",
        "id_sum",
        "total_sales",
    )


def resume_copy(
    spark: SparkSession,
    source: Source,
    target: str,
    fact_batches: int,
    max_steps: int | None = None,
) -> bool:
    """Run up to ``max_steps`` pending steps and return whether the copy is complete.

    The first run determines the batch bounds. Later runs reuse them and ignore ``fact_batches``.
    """
    warehouse = open_warehouse(spark, source)
    root = Location(spark, target)
    batch_bounds = _get_or_create_batch_bounds(warehouse, root, fact_batches)

    steps = {
        name: (warehouse[name], table_path(target, name)) for name in DIMENSION_KEYS
    }
    for batch_id, (lower_bound, upper_bound) in enumerate(
        pairwise([None, *batch_bounds, None])
    ):
        output_path = f"{table_path(target, FACT_TABLE)}/load_batch={batch_id}"
        steps[f"{FACT_TABLE}-{batch_id}"] = (
            _filter_id_range(warehouse.facts, lower_bound, upper_bound),
            output_path,
        )

    steps_executed = 0
    for step_name, (df, output_path) in steps.items():
        journal_entry = root / "_journal" / f"{step_name}.json"
        if not journal_entry.exists():
            if steps_executed == max_steps:
                return False
            journal_entry.create_json({"staged": write_to_staging(df, target).name})
            steps_executed += 1
        staging_dir = root / journal_entry.read_json()["staged"]
        if staging_dir.exists():
            staging_dir.move_to(Location(spark, output_path))
    return True


def _get_or_create_batch_bounds(
    warehouse: Warehouse, root: Location, fact_batches: int
) -> list[int]:
    """Return the batch bounds from the journal, computing and recording them on the first run.

    Batches are transaction id ranges with roughly equal row counts. Ids increase over time, so
    predicate pushdown lets each batch skip most of the other batches' files.
    """
    source_signature = [
        list(get_input_files_signature(warehouse[name])) for name in STAR_TABLES
    ]
    plan_file = root / "_journal" / "plan.json"
    if not plan_file.exists():
        if root.names():
            raise FileExistsError(
                f"{root.path} is neither empty nor an unfinished copy"
            )
        batch_bounds = _compute_batch_bounds(warehouse.facts, fact_batches)
        plan_file.create_json({"source_digest": source_signature, "cuts": batch_bounds})
    plan = plan_file.read_json()
    if plan["source_digest"] != source_signature:
        raise ValueError(f"the copy in {root.path} was started from other source files")
    return plan["cuts"]


def _compute_batch_bounds(facts: DataFrame, num_batches: int) -> list[int]:
    if num_batches < 2:
        return []
    quantiles = [i / num_batches for i in range(1, num_batches)]
    return (
        facts.agg(
            percentile_approx("transaction_id", quantiles, 20 * num_batches)
        ).first()[0]
        or []
    )


def _filter_id_range(
    facts: DataFrame, lower_bound: int | None, upper_bound: int | None
) -> DataFrame:
    if lower_bound is not None:
        facts = facts.filter(col("transaction_id") > lower_bound)
    return (
        facts
        if upper_bound is None
        else facts.filter(col("transaction_id") <= upper_bound)
    )
