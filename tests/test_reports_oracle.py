"""Each report against its reference SQL, on the regular and the odd tables."""

import pytest

from hearth.plans import features, prep, reports
from tests.compare import assert_same, duck

CASES = [
    (features.build_training_set, features.TRAINING_SET_SQL, ["sale_id"]),
    (features.build_scoring_set, features.SCORING_SET_SQL, ["sale_id"]),
    (features.publish_house_features, features.HOUSE_FEATURES_SQL, ["house_id"]),
    (features.publish_date_features, features.DATE_FEATURES_SQL, ["cal_date"]),
    (reports.price_by_band_and_location, reports.PRICE_BY_BAND_AND_LOCATION_SQL, ["house_age", "location"]),
    (reports.monthly_sales_summary, reports.MONTHLY_SALES_SUMMARY_SQL, ["month"]),
    (reports.feature_profile, reports.FEATURE_PROFILE_SQL, ["feature"]),
    (reports.missing_feature_lookups, reports.MISSING_FEATURE_LOOKUPS_SQL, ["month", "cause"]),
    (reports.top_selling_houses, reports.TOP_SELLING_HOUSES_SQL, ["rank"]),
    (reports.repeat_sale_price_change, reports.REPEAT_SALE_PRICE_CHANGE_SQL, ["house_id"]),
    (reports.channel_quality_report, reports.CHANNEL_QUALITY_REPORT_SQL, ["channel"]),
    (reports.sales_date_spine, reports.SALES_DATE_SPINE_SQL, ["cal_date"]),
    (reports.sales_on_holidays, reports.SALES_ON_HOLIDAYS_SQL, ["month", "is_vacation"]),
    (reports.houses_by_band_and_location, reports.HOUSES_BY_BAND_AND_LOCATION_SQL, ["house_age", "location"]),
    (reports.late_arrival_report, reports.LATE_ARRIVAL_REPORT_SQL, ["sale_month"]),
    (reports.duplicate_delivery_report, reports.DUPLICATE_DELIVERY_REPORT_SQL, ["sale_id"]),
    (reports.house_version_changes, reports.HOUSE_VERSION_CHANGES_SQL, ["house_id"]),
    (reports.primary_key_violations, reports.PRIMARY_KEY_VIOLATIONS_SQL, ["house_id"]),
    (reports.house_feature_history, reports.HOUSE_FEATURE_HISTORY_SQL, ["house_id", "valid_from"]),
    (reports.feature_drift_train_vs_score, reports.FEATURE_DRIFT_TRAIN_VS_SCORE_SQL, ["feature"]),
    (prep.apply_scaler, prep.APPLY_SCALER_SQL, ["sale_id"]),
    (reports.sales_by_day_of_week, reports.SALES_BY_DAY_OF_WEEK_SQL, ["day_of_week"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, job, sql, key, which):
    folder = f"{data_root}/{which}"
    assert_same(job(spark, folder), duck(folder, sql), key, rel=1e-7)
