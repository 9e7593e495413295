"""The quality report has every check once, and totals that agree with it."""
from retainlab.plans.jobs import data_quality_report_job
from retainlab.session import output_dir


def test_report_and_totals(spark, sf0001):
    report = data_quality_report_job(spark, sf0001).collect()
    assert len(report) == len({(r.table_name, r.check) for r in report}) == 49
    totals = {r.table_name: r for r in spark.read.parquet(output_dir(spark, "quality_totals", sf0001)).collect()}
    sizes = {"users": 18, "daily_activity": 12, "subscriptions": 8, "campaigns": 4, "support_tickets": 4, "ground_truth": 3, "overall": 49}
    assert {t: r.n_checks for t, r in totals.items()} == sizes
    assert totals["overall"].n_passed == sum(r.passed for r in report)
    assert all(r.n_failed == r.n_checks - r.n_passed and r.all_passed == (r.n_failed == 0) for r in totals.values())
