"""Outer joins distribute records with null join keys across partitions without relying on AQE skew handling."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, spark_partition_id

from firmweave.plans import enrichment, matching
from firmweave.plans.cleaning import clean_records
from tests.support import make_df, write_tables

RECORDS = [
    {"record_id": record_id, "company_name": f"Firm {record_id}"}
    for record_id in range(400)
]


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_enrichment_avoids_skew_for_records_without_responses(session, tmp_path):
    result_df = enrichment.enrich_records(
        session, write_tables(tmp_path, company_records=RECORDS)
    )
    sizes = [
        size
        for _, size in result_df.groupBy(spark_partition_id())
        .agg(count("data_quality_score"))
        .collect()
    ]
    assert sum(sizes) == 400 and max(sizes) < 100


def test_exact_linking_avoids_skew_for_null_join_keys(session):
    links_df = matching.find_exact_links(
        clean_records(make_df(session, "company_records", RECORDS))
    )
    sizes = [
        size for _, size in links_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 400 and max(sizes) < 100
