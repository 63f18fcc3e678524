import json

import pytest

from basketry.plans import cleaning, customers, inputs


@pytest.mark.parametrize("job, output, report", [
    (cleaning.clean_transactions, "clean_lines", "cleaning_report"),
    (cleaning.orphan_order_lines, "quarantine", None),
    (customers.publish_customer_features, "customer_features", "customer_kpis"),
    (customers.churn_panel, "churn_panel", "panel_summary"),
])
def test_second_run_replaces_the_first(spark, tiny_dir, job, output, report):
    rows = job(spark, tiny_dir).count()
    again = job(spark, tiny_dir)
    written = spark.read.parquet(inputs.output_path(spark, tiny_dir, output))
    assert rows > 0 and again.count() == written.count() == rows
    assert again.schema.fieldNames() == written.columns
    if report:
        documents = spark.read.text(inputs.output_path(spark, tiny_dir, report)).collect()
        assert len(documents) == 1 and json.loads(documents[0].value)
