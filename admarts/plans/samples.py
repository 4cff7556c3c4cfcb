"""A small sample of both inputs that can be handed on: whole users, under replaced ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admarts import preset
from admarts.functions import plain_trim
from admarts.plans.inputs import raw_events, raw_impressions
from admarts.session import work_dir

# For trials only: whoever knows the secret can tell which id became which.
TRIAL_SECRET = "test-secret"

SHAREABLE_SAMPLE_SQL = f"""
SELECT reg_time, sha256('{TRIAL_SECRET}' || uid) AS uid, {", ".join(preset.IMPRESSION_COLUMNS[2:])}
FROM impressions WHERE sha256(uid)[1] = '0'"""


def sample_users(df: DataFrame, secret: str, prefix: str = "0") -> DataFrame:
    """All rows of the users whose hashed id begins with ``prefix``, with ids that only the secret can link to them.

    The choice depends on the id alone, so samples of several tables hold the
    same users.  Each further hexadecimal digit keeps a sixteenth of them.
    """
    chosen = df.where(F.sha2("uid", 256).startswith(prefix))
    return chosen.withColumn("uid", F.sha2(F.concat(F.lit(secret), "uid"), 256))


def write_sample(df: DataFrame, path: str) -> None:
    """Store a sample as CSV files with a header; NULL is nothing and an empty text ``""``."""
    df.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def shareable_sample(impressions: DataFrame, events: DataFrame, path: str, secret: str) -> DataFrame:
    """Write samples of both inputs under ``path`` and return that of the impressions.

    Events name their user with spaces around the id at times; these go first.
    """
    sample = sample_users(impressions.select(*preset.IMPRESSION_COLUMNS), secret)
    fired = events.select(plain_trim("uid").alias("uid"), "tag")
    write_sample(sample, f"{path}/impressions")
    write_sample(sample_users(fired, secret), f"{path}/tag_events")
    return sample


def shareable_sample_job(spark: SparkSession, data_dir: str, secret: str = TRIAL_SECRET) -> DataFrame:
    """One user in sixteen, with all impressions and events, under replaced ids."""
    return shareable_sample(raw_impressions(spark, data_dir), raw_events(spark, data_dir), work_dir(spark, "sample"), secret)
