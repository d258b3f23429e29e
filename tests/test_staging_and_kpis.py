"""Staging and the KPI table against the reference SQL, at two sizes and on odd rows."""

import os

import pytest

from churnkit.plans import kpis, staging
from tests.compare import assert_matches_sql

CASES = [
    (staging.stage_customers, staging.STAGE_CUSTOMERS_SQL),
    (staging.stage_tickets, staging.STAGE_TICKETS_SQL),
    (staging.stage_usage, staging.STAGE_USAGE_SQL),
    (staging.stage_labels, staging.STAGE_LABELS_SQL),
    (kpis.build_customer_kpis, kpis.BUILD_CUSTOMER_KPIS_SQL),
    (kpis.ticket_features, kpis.TICKET_FEATURES_SQL),
    (kpis.usage_features, kpis.USAGE_FEATURES_SQL),
    (kpis.training_features, kpis.TRAINING_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    source = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, source), source, sql)
