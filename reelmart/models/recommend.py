"""Recommend movies based on what other customers purchased next.

A movie's score for a customer is its distance-weighted transition count from that customer's
latest movie, across all purchase histories, plus its share of all purchases. The model is a table
of counts, so it trains in one pass. It also yields a ranked list per movie, so the exact top unseen
movies can be read from the top of two lists (transitions and overall popularity) instead of
scoring every movie for every customer.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    desc,
    explode,
    isnull,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    when,
)

from reelmart.operators.grouping import summarize_by_key
from reelmart.operators.joins import lookup_join
from reelmart.operators.ordering import with_series_columns
from reelmart.operators.sizing import choose_task_count
from reelmart.plans.movies import get_online_audiences
from reelmart.sources.scratch import materialize
from reelmart.warehouse import Source, Warehouse, open_warehouse


def recommend_movies(
    spark: SparkSession,
    source: Source,
    *,
    n: int = 10,
    memory: int = 5,
    hold_out: bool = True
) -> DataFrame:
    """Recommend to each online customer ``n`` movies they have not purchased.

    Each purchase counts as a transition from each of the previous ``memory`` movies, with weights
    1, 1/2, 1/3 and so on. With ``hold_out``, the latest movie of every customer with three or more
    is excluded from training, so the recommendations can be evaluated against it.
    """
    if not 2 <= memory <= 16:
        raise ValueError("memory must be 2 to 16 purchases")
    histories = _build_purchase_histories(open_warehouse(spark, source), memory)
    is_latest = col("recency") == 1
    is_held_out = is_latest & col("earlier")[1].isNotNull() & lit(hold_out)
    training = histories.filter(~is_held_out)
    latest_movie = when(is_held_out, col("earlier")[0]).otherwise(col("movie_key"))
    seed_movies = histories.filter(is_latest).select(
        "customer_key", latest_movie.alias("latest")
    )

    candidate_ranks = _get_candidate_ranks(histories, seed_movies, n)
    rankings = _rank_next_movies(training, memory)
    purchase_count = histories.count()
    candidate_count = 2 * (purchase_count + n * seed_movies.count())
    scored_candidates = lookup_join(
        _with_list_key(candidate_ranks),
        _with_list_key(rankings),
        ["overall", "after", "place"],
        tasks=choose_task_count(spark, candidate_count + rankings.count()),
    )
    key_columns = ["customer_key", "movie_key"]
    candidates = scored_candidates.select(
        *key_columns, "score", lit(False).alias("seen")
    ).unionByName(
        training.select(*key_columns, lit(True).alias("seen")), allowMissingColumns=True
    )
    tasks = choose_task_count(spark, candidate_count + purchase_count)
    return summarize_by_key(
        candidates,
        ["customer_key"],
        partial(_get_top_unseen_movies, n=n),
        tasks,
        like=candidate_ranks,
    )


def _get_top_unseen_movies(candidates: DataFrame, n: int) -> DataFrame:
    """Return each customer's top ``n`` movies, excluding those marked ``seen`` in any of their rows."""
    rank_window = Window.partitionBy("customer_key").orderBy(desc("score"), "movie_key")
    return (
        candidates.groupBy("customer_key", "movie_key")
        .agg(F.max("score").alias("score"), F.max("seen").alias("seen"))
        .filter(~col("seen"))
        .withColumn("list_rank", row_number().over(rank_window))
        .filter(col("list_rank") <= n)
        .select("customer_key", "list_rank", "movie_key", "score")
    )


def _with_list_key(df: DataFrame) -> DataFrame:
    """Give the ``overall`` list a non-null join key, so the join keeps its requested task count."""
    return df.withColumn("overall", isnull("after")).fillna(0, "after")


def _build_purchase_histories(warehouse: Warehouse, memory: int) -> DataFrame:
    """Return each purchase with its ``recency`` (1 is latest) and preceding movies (``earlier``)."""

    def build_previous_movies_column(recency_window: WindowSpec) -> dict:
        offsets = range(1, memory + 1)
        return {
            "earlier": array(
                *(lead("movie_key", n).over(recency_window) for n in offsets)
            )
        }

    purchases = get_online_audiences(warehouse)
    histories = with_series_columns(
        purchases.select(
            "customer_key", "movie_key", bitwise_not("last_transaction").alias("age")
        ),
        ["customer_key"],
        ["age"],
        build_previous_movies_column,
        ahead=memory,
        number="recency",
        like=warehouse.facts.filter("is_online"),
        tasks=warehouse.fact_tasks,
    )
    return materialize(histories.drop("age"))


def _rank_next_movies(training: DataFrame, memory: int) -> DataFrame:
    """Rank each movie's successors in ``place``; a null ``after`` marks the popularity ranking."""
    spark = training.sparkSession
    purchase_count = training.count()
    purchase_share = (count("*") / purchase_count).alias("score")
    popularity = materialize(training.groupBy("movie_key").agg(purchase_share))
    # Sum weights as integers over a common denominator. Floating-point sums could differ in a
    # retried task, and the downstream sort could then drop or duplicate a row.
    denominator = math.lcm(*range(1, memory + 1))
    scaled_weight = (denominator / (col("between") + 1)).cast("long")
    score = (F.sum(scaled_weight) / denominator + F.max("score")).alias("score")
    transitions = (
        lookup_join(
            training,
            popularity,
            ["movie_key"],
            tasks=choose_task_count(spark, purchase_count),
        )
        .select("movie_key", "score", posexplode("earlier").alias("between", "after"))
        .filter(col("after").isNotNull())
    )
    transition_scores = summarize_by_key(
        transitions,
        ["after", "movie_key"],
        lambda df: df.groupBy("after", "movie_key").agg(score),
        choose_task_count(spark, purchase_count * memory),
        like=training.select("movie_key", explode("earlier").alias("after")).dropna(),
    )
    scored = materialize(
        transition_scores.unionByName(popularity, allowMissingColumns=True)
    )
    ranked = with_series_columns(
        scored.withColumn("cost", -col("score")),
        ["after"],
        ["cost", "movie_key"],
        number="place",
        tasks=choose_task_count(spark, scored.count()),
    )
    return materialize(ranked.drop("cost"))


def _get_candidate_ranks(
    histories: DataFrame, seed_movies: DataFrame, n: int
) -> DataFrame:
    """Return the ranks to look up in a customer's two lists: the top ``n``, plus one per purchase."""
    recency = col("recency")
    start_rank = when(recency == 1, 1).otherwise(recency + n)
    tasks = choose_task_count(histories.sparkSession, histories.count())
    return (
        lookup_join(
            histories.select("customer_key", "recency"),
            seed_movies,
            ["customer_key"],
            tasks=tasks,
        )
        .withColumn("place", explode(sequence(start_rank, recency + n)))
        .select(
            "customer_key", "place", explode(array("latest", lit(None))).alias("after")
        )
    )
