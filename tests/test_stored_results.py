"""Jobs that can read what an earlier job stored give the same results as without it."""

import tempfile
from honeyflow.plans import labeling, reports


def _rows(df):
    return sorted(map(str, df.collect()))


def test_reports_from_stored_labels(spark, small):
    out = tempfile.mkdtemp(prefix="stored-", dir="/tmp") + "/labeling"
    labeling.window_labeling(spark, small, out)
    for job in (labeling.labeling_summary, labeling.window_alerts, reports.dataset_profile):
        assert _rows(job(spark, small, stored=out)) == _rows(job(spark, small))
