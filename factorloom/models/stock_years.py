"""Daily return vectors per stock-year, and nearest-neighbour search over them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators.neighbours import SearchParams, nearest_neighbours
from factorloom.operators.vectors import DAYS_IN_YEAR, to_vectors
from factorloom.research.pricing import MIN_DAYS_PER_YEAR

# Excess return vectors with a smaller norm have no meaningful direction and are excluded.
_MIN_NORM = 1e-9
# A tile holds up to 100 MB of vectors. With 16 tiles, exact search still shuffles less data per
# stock than one approximate pass.
PEER_SEARCH = SearchParams(
    DAYS_IN_YEAR, bucket_rows=8_192, tile_rows=16_384, exact_tiles=16
)


def build_yearly_vectors(daily_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Build a vector indexed by day of year for each stock-year with enough non-null days."""
    keys = ["stock_id", F.year("trade_date").alias("year")]
    position = F.dayofyear("trade_date") - 1
    vectors = to_vectors(
        daily_df.dropna(subset=list(value_cols)), keys, position, value_cols
    )
    return vectors.withColumn("n_days", F.size("cells")).filter(
        F.col("n_days") >= MIN_DAYS_PER_YEAR
    )


def find_peers_by_returns(
    returns: DataFrame, market: DataFrame, search_params: SearchParams = PEER_SEARCH
) -> DataFrame:
    """Find each stock's nearest neighbours per year, based on returns in excess of the market."""
    returns_with_market = returns.join(F.broadcast(market), "trade_date")
    excess_returns = returns_with_market.withColumn(
        "excess", F.col("ret") - F.col("equal_ret")
    )
    norm = F.sqrt(F.aggregate("cells.excess", F.lit(0.0), lambda acc, x: acc + x * x))
    vectors = build_yearly_vectors(excess_returns, ["excess"]).filter(norm >= _MIN_NORM)
    return nearest_neighbours(vectors, "year", "stock_id", search_params).peers
