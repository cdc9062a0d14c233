"""Cluster batters into styles with k-means on their shares of dot balls, singles and boundaries."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from matchlake.clean.tallies import count_balls, sum_weighted_by_balls
from matchlake.sources.scratch import materialize

NUM_STYLES = 4
MIN_BALLS_FACED = 60
SHARE_CONDITIONS = {
    "dot_share": "runs = 0",
    "single_share": "runs = 1",
    "boundary_share": "runs IN (4, 6)",
}


def batting_styles(deliveries: DataFrame) -> DataFrame:
    """Return the outcome shares and zero-based `style` cluster of each batter with at least `MIN_BALLS_FACED` balls."""
    batters = materialize(
        count_balls(deliveries, "team_name", "batter", "runs")
        .groupBy("team_name", "batter")
        .agg(
            F.sum("balls").alias("balls"),
            *(
                (sum_weighted_by_balls(condition) / F.sum("balls")).alias(name)
                for name, condition in SHARE_CONDITIONS.items()
            ),
        )
        .filter(f"balls >= {MIN_BALLS_FACED}")
    )
    if batters.isEmpty():
        return batters.withColumn("style", lit(0))
    features_df = VectorAssembler(
        inputCols=list(SHARE_CONDITIONS), outputCol="features"
    ).transform(batters)
    model = KMeans(
        k=NUM_STYLES, predictionCol="style", seed=1, maxIter=100, tol=1e-3
    ).fit(features_df)
    return model.transform(features_df).drop("features")
