"""Title metrics shared by reports and models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Audience sizes are strongly right-skewed, so they are log-transformed.
LOG_MEMBERS = "IF(members >= 0, log1p(members), NULL)"


def avg_score() -> Column:
    """Return the mean score, using exact hundredths because Spark's decimal average keeps only six decimal places."""
    return F.expr("double(sum(score) * 100) / nullif(100 * count(score), 0)").alias(
        "avg_score"
    )


def avg_log_members() -> Column:
    return F.avg(F.expr(LOG_MEMBERS)).alias("avg_log_members")
