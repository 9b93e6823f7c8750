"""Publishing jobs write the records, quarantines and taps of each job."""

import os

from streamlens.plans import search as S
from streamlens.plans import text as X
from streamlens.plans import trend_topic
from streamlens.plans.publish import JOBS


def test_publish_all_jobs(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "published")
    for name, job in JOBS.items():
        job(spark, data, f"{out}/{name}")
    assert spark.read.parquet(f"{out}/uppercase_text/output-text").count() == \
        X.uppercase_text(spark, data).count()
    assert spark.read.parquet(f"{out}/trending/search-query-analytics").count() == \
        S.trending_keywords(spark, data).count()
    assert spark.read.parquet(f"{out}/trending_changelog/search-query-analytics-changelog").count() == \
        S.trending_changelog(spark, data).count()
    assert spark.read.parquet(f"{out}/search_enrich/quarantine/raw-search-queries").count() == \
        S.search_rejects(spark, data).count()
    taps = spark.read.text(f"{out}/uppercase_orders/taps/orders-analytics")
    assert taps.where(taps.value.startswith("[analyticsStream]: ")).count() > 0
    assert sorted(map(tuple, spark.read.parquet(f"{out}/trend_table/trend-table").collect())) == sorted(
        map(tuple, trend_topic.trend_latest(spark, data).collect()))
