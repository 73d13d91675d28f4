"""Incremental update of a loaded warehouse from its three feeds."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmart.loads.accounts import upsert_customer_dim
from reelmart.loads.dimensions import open_prepared_warehouse
from reelmart.loads.fact_text import merge_fact_corrections
from reelmart.loads.full import load_missing_tables
from reelmart.loads.maintained import get_or_create_facts
from reelmart.loads.members import add_dimension_members, extend_date_dim
from reelmart.loads.purchases import append_purchases
from reelmart.rules import AS_OF, EXTENDED_END, EXTENDED_START
from reelmart.schema import TRANSACTION_SCHEMA
from reelmart.session import run_concurrently
from reelmart.sources.scratch import resolve_output_dir
from reelmart.warehouse import Source


def update_warehouse(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    first_day: date = EXTENDED_START,
    last_day: date = EXTENDED_END,
    as_of: date = AS_OF,
    members: Source | None = None,
    files: str | None = None,
) -> DataFrame:
    """Incrementally update the warehouse in ``target`` from the feeds in ``source``.

    A new target is first loaded from the source's tables. The date, customer and other dimensions
    are committed before the facts so that foreign keys resolve. Fact corrections are merged next,
    and purchases are appended last. Invalid records are quarantined in ``malformed_lines``,
    ``rejected_customer_records`` and ``rejected_purchases``; rejected purchases are retried on
    every run.

    Each step is idempotent and uses a single commit, so an interrupted update is safe to rerun.
    Returns the stored facts with selected dimension attributes.
    """
    target = resolve_output_dir(spark, target)
    load_missing_tables(spark, source, target, as_of)
    # These steps write to separate tables, so they can run in any order.
    dimension_steps = [
        partial(extend_date_dim, first_day=first_day, last_day=last_day),
        partial(upsert_customer_dim, as_of=as_of),
        partial(add_dimension_members, members=members),
    ]
    run_concurrently(spark, lambda step: step(spark, source, target), dimension_steps)
    merge_fact_corrections(spark, source, target, files=files)
    append_purchases(spark, source, target)

    warehouse = open_prepared_warehouse(spark, target, as_of)
    warehouse.create_views()
    attributes = {
        "date": ["full_date"],
        "customer": ["customer_id", "gender", "age_group"],
        "movie": ["movie_id"],
        "cinema": ["cinema_name"],
    }
    facts = get_or_create_facts(spark, target, source).read()
    return (
        warehouse.replace(transaction_ft=facts)
        .sales(optional=attributes, wide=True, **attributes)
        .select(
            "transaction_id",
            "purchase_id",
            *TRANSACTION_SCHEMA.names[1:],
            *sum(attributes.values(), []),
        )
    )
