"""A lognormal model of ticket prices per city."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, log, var_pop

from reelmart.warehouse import Source, open_warehouse

_EFFECT_COLUMNS = ["year_effect", "weekend_effect", "online_effect", "promotion_effect"]
_ESTIMATE_COLUMNS = ["intercept", *_EFFECT_COLUMNS, "sigma"]


def fit_ticket_price_model(
    spark: SparkSession, source: Source, *, base_year: int = 2014, min_rows: int = 30
) -> DataFrame:
    """Regress log ticket price on year, weekend, channel and promotion for each city.

    Uses ordinary least squares; ``sigma`` is the root mean squared residual. Estimates are null
    for cities with fewer than ``min_rows`` transactions or with collinear predictors.

    The predictors have only eight combinations per year. Spark aggregates each to its sufficient
    statistics (count, mean and variance), so one task can fit a city exactly at any sales volume.
    """
    is_valid = expr("tickets_sold > 0 and total_price > 0 and is_online is not null")
    predictors = (
        col("sale_year") - base_year,
        col("is_weekend"),
        col("is_online"),
        col("promotion_key").isNotNull(),
    )
    log_price = log(col("total_price").cast("double") / col("tickets_sold"))
    stats_df = (
        open_warehouse(spark, source)
        .sales(where=is_valid, date=["sale_year", "is_weekend"], cinema=["city"])
        .select(
            "transaction_id",
            "city",
            *(
                value.cast("int").alias(name)
                for value, name in zip(predictors, _EFFECT_COLUMNS)
            ),
            log_price.alias("log_price"),
        )
        .distinct()
        .groupBy("city", *_EFFECT_COLUMNS)
        .agg(
            count("*").alias("rows"),
            avg("log_price").alias("mean"),
            var_pop("log_price").alias("variance"),
        )
    )

    def fit_city(group_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        design = np.column_stack(
            [np.ones(len(pdf)), pdf[_EFFECT_COLUMNS].to_numpy(float)]
        )
        counts = pdf["rows"].to_numpy()
        means = pdf["mean"].to_numpy()
        estimates = [None] * len(_ESTIMATE_COLUMNS)
        if (
            counts.sum() >= min_rows
            and np.linalg.matrix_rank(design) == design.shape[1]
        ):
            scale = np.sqrt(counts)
            coefficients = np.linalg.lstsq(
                design * scale[:, None], means * scale, rcond=None
            )[0]
            group_mse = (
                pdf["variance"].to_numpy() + (means - design @ coefficients) ** 2
            )
            estimates = [*coefficients, np.sqrt(np.average(group_mse, weights=counts))]
        return pd.DataFrame([[*group_key, counts.sum(), *estimates]])

    estimates_ddl = ", ".join(f"{name} double" for name in _ESTIMATE_COLUMNS)
    return stats_df.groupBy("city").applyInPandas(
        fit_city, f"city string, fitted_rows bigint, {estimates_ddl}"
    )
