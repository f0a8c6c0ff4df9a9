"""Flag settlements whose shares of sales, refunds and fees are outliers for their country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.functions.money import total
from settlebook.operators.keyed import look_up
from settlebook.sources.scratch import materialize
from settlebook.terms import BATCH, IS_REVENUE, REFUND

SETTLEMENT_KEY = (*BATCH, "settlement_id")

# SQL predicates for the four line categories, keyed by share column name.
SHARE_CONDITIONS = {
    "sales_share": f"{IS_REVENUE} AND transaction_type IS DISTINCT FROM '{REFUND}'",
    "refund_share": f"{IS_REVENUE} AND transaction_type = '{REFUND}'",
    "order_fee_share": f"NOT {IS_REVENUE} AND order_id IS NOT NULL",
    "other_share": f"NOT {IS_REVENUE} AND order_id IS NULL",
}

# Converts median absolute deviation (MAD) to standard deviation, assuming a normal distribution.
_MAD_TO_SIGMA = 1.4826


def compute_settlement_shares(lines: DataFrame) -> DataFrame:
    """Compute each line category's share of the total absolute amount, per settlement."""
    sums = (
        total("abs(amount)", name, where=condition)
        for name, condition in SHARE_CONDITIONS.items()
    )
    shares = {
        name: F.try_divide(F.col(name).cast("double"), "turnover")
        for name in SHARE_CONDITIONS
    }
    return (
        lines.where(F.col("settlement_id").isNotNull())
        .groupBy(*SETTLEMENT_KEY)
        .agg(
            F.count("amount").alias("line_count"),
            total("abs(amount)", "turnover"),
            *sums,
        )
        .withColumns(shares)
    )


def _with_smoothed_country_median(
    df: DataFrame, value_col: str, output_col: str, pooled_weight: float
) -> DataFrame:
    """Add the median per country and measure, shrunk toward the pooled median of all countries."""
    median = F.percentile_approx(value_col, 0.5)
    weight = F.col("own_weight")
    pooled_medians = df.groupBy("measure").agg(median.alias("pooled"))
    credibility = F.count("*") / (F.count("*") + pooled_weight)
    smoothed_median = weight * F.col("own") + (1 - weight) * F.col("pooled")
    medians = (
        df.groupBy("country", "measure")
        .agg(median.alias("own"), credibility.alias("own_weight"))
        .join(pooled_medians, "measure")
        .select("country", "measure", "own_weight", smoothed_median.alias(output_col))
    )
    return look_up(df.drop("own_weight"), materialize(medians), ["country", "measure"])


def flag_outliers(
    shares_df: DataFrame,
    threshold: float = 4.0,
    min_sigma: float = 0.01,
    pooled_weight: float = 2.0,
) -> DataFrame:
    """Score each settlement by the largest absolute robust z-score of its shares and flag outliers.

    Scores use the country's median and MAD, so outliers cannot mask themselves by inflating the
    variance. Small settlements are noisier, so the expected standard deviation scales with
    1 / sqrt(line_count), but never falls below ``min_sigma``.

    Each country's median and MAD are shrunk toward the pooled estimates, which act as a prior worth
    ``pooled_weight`` settlements. The country's ``own_weight`` grows with its settlement count.
    """
    shares_df = materialize(shares_df, "mix")
    residual = F.col("share") - F.col("usual_share")
    sqrt_line_count = F.sqrt("line_count")
    unpivoted_df = shares_df.unpivot(
        [*SETTLEMENT_KEY, "line_count"], list(SHARE_CONDITIONS), "measure", "share"
    ).dropna()
    with_median_df = _with_smoothed_country_median(
        unpivoted_df, "share", "usual_share", pooled_weight
    )
    scaled_df = with_median_df.withColumn("scaled", F.abs(residual) * sqrt_line_count)
    sigma = F.hypot(
        _MAD_TO_SIGMA * F.col("deviation") / sqrt_line_count, F.lit(min_sigma)
    )
    max_scores_df = (
        _with_smoothed_country_median(scaled_df, "scaled", "deviation", pooled_weight)
        .withColumn("score", F.abs(residual) / sigma)
        .groupBy(*SETTLEMENT_KEY)
        .agg(
            F.max(F.struct("score", "measure", "usual_share", "own_weight")).alias(
                "worst"
            )
        )
        .select(*SETTLEMENT_KEY, "worst.*")
    )
    return (
        shares_df.join(max_scores_df, list(SETTLEMENT_KEY), "left")
        .fillna({"score": 0.0})
        .withColumn("unusual", F.col("score") > threshold)
    )
