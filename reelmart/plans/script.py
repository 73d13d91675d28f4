"""Run a SQL script against a warehouse and write the results as tables."""

import re
from collections import Counter
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from reelmart.loads.dimensions import open_prepared_warehouse
from reelmart.operators.unions import union_with_labels
from reelmart.sources.files import Location
from reelmart.sources.parquet import write_table
from reelmart.sources.scratch import resolve_output_dir
from reelmart.warehouse import Source

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)
_RESULT_NAME = re.compile(r"^\s*--\s*name:\s*([A-Za-z]\w*)\s*$", re.MULTILINE)

# Compatibility shim for PostgreSQL scripts that compute ages with ``extract(year from age(a, b))``.
_AGE_FUNCTION = """
    create or replace temporary function age(later date, earlier date)
    returns interval year to month
    return make_ym_interval(0, cast(
        ((year(later) - year(earlier)) * 1200 + (month(later) - month(earlier)) * 100
         + day(later) - day(earlier)) div 100 as int
    ))
"""


def run_sql_script(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    script: str | None = None,
) -> DataFrame:
    """Run a SQL script against the seven star schema tables and write each result as a table.

    Derived columns are available whether or not the source has been loaded. A ``-- name: xyz``
    comment names a statement's result; unnamed results are numbered. Statements with no result set,
    such as view definitions, are only executed. ``script`` defaults to a bundled yearly summary.
    Returns the name, statement number, columns and row count of each stored result.
    """
    if script:
        sql_text = Location(spark, script).read_text()
    else:
        sql_text = (files(__package__) / "yearly_summary.sql").read_text(
            encoding="utf-8"
        )
    statements = _index_by_result_name(split_statements(sql_text))
    target = resolve_output_dir(spark, target)
    open_prepared_warehouse(spark, source).create_views()
    spark.sql(_AGE_FUNCTION)

    summaries = {}
    for statement_no, (name, statement) in enumerate(statements.items(), 1):
        result = spark.sql(statement)
        if result.columns:
            table = write_table(
                result.toDF(*_deduplicate_column_names(result.columns)), target, name
            )
            summaries[name] = table.agg(
                lit(statement_no).alias("statement_no"),
                lit(", ".join(table.columns)).alias("columns"),
                count("*").alias("row_count"),
            )
    if not summaries:
        raise ValueError("no statement of the script returns rows")
    return union_with_labels(summaries, "result")


def split_statements(script: str) -> list[str]:
    """Split on semicolons outside quotes and comments, dropping empty or comment-only statements."""
    statements = (stmt.strip() for stmt in _STATEMENT.findall(script))
    return [
        stmt
        for stmt in statements
        if re.sub(_COMMENT, "", stmt, flags=re.DOTALL).strip()
    ]


def _index_by_result_name(statements: list[str]) -> dict[str, str]:
    statements_by_name = {}
    for statement_no, statement in enumerate(statements, 1):
        name_match = _RESULT_NAME.search(statement)
        name = name_match.group(1) if name_match else f"result_{statement_no:02d}"
        if name in statements_by_name:
            raise ValueError(f"the script has two results named {name}")
        statements_by_name[name] = statement
    return statements_by_name


def _deduplicate_column_names(columns: list[str]) -> list[str]:
    """Add numeric suffixes to duplicate column names, which queries allow but tables do not."""
    seen = Counter()
    names = []
    for column in columns:
        seen[column.lower()] += 1
        names.append(
            column if seen[column.lower()] == 1 else f"{column}_{seen[column.lower()]}"
        )
    return names
