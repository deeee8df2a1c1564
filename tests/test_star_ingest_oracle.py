"""Ingest and star-schema jobs against their reference SQL."""

import pytest

from hearth.plans import ingest, star
from tests.compare import assert_same, duck

CASES = [
    (ingest.ingest_sales_feed, ingest.INGEST_SALES_FEED_SQL, ["sale_id"]),
    (ingest.quarantine_sales_rows, ingest.QUARANTINE_SALES_ROWS_SQL, ["sale_id"]),
    (ingest.upsert_house_versions, ingest.UPSERT_HOUSE_VERSIONS_SQL, ["house_id"]),
    (star.build_star_schema, star.BUILD_STAR_SCHEMA_SQL, ["sale_id"]),
    (star.add_house_surrogate_key, star.ADD_HOUSE_SURROGATE_KEY_SQL, ["house_id"]),
    (star.star_join_check, star.STAR_JOIN_CHECK_SQL,
     ["house_id", "sale_id", "is_vacation"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, job, sql, key, which):
    folder = f"{data_root}/{which}"
    assert_same(job(spark, folder), duck(folder, sql), key)
