"""Test that data releases pseudonymize participant IDs."""

import hmac
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from daybook.plain_sql import load_statement
from daybook.privacy.release import pseudonymize, pseudonymous_study_release
from daybook.sources.tables import read_table
from tests.helpers import assert_matches_sql, at

# Dummy secret used only in tests.
SECRET = "not a real secret"


def test_release_contains_all_observations_with_hmac_pseudonyms(
    spark, awkward, tmp_path
):
    release_df = pseudonymous_study_release(spark, awkward, str(tmp_path), SECRET)
    mapping_df = read_table(spark, f"{tmp_path}/key")
    reidentified_df = mapping_df.join(release_df, "subject", "right").drop("subject")
    assert_matches_sql(
        reidentified_df, awkward, load_statement("released_observations")
    )
    for row in mapping_df.withColumn(
        "other", pseudonymize(col("pId"), 9 * SECRET)
    ).collect():
        for pseudonym, secret in ((row.subject, SECRET), (row.other, 9 * SECRET)):
            assert (
                pseudonym
                == hmac.new(secret.encode(), row.pId.encode(), "sha256").hexdigest()
            )
