"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_eligibility_filters_reach_the_scan(spark, sf001):
    from scriptorium.plans.classification import filter_journal_articles

    plan = _plan(filter_journal_articles(spark, sf001))
    assert "PushedFilters: [" in plan and "publication_year" in plan.split("PushedFilters: [")[1].split("]")[0]
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "abstract_inverted_index" not in read and "authorships" not in read


def test_classification_reads_only_needed_nested_fields(spark, sf001):
    from scriptorium.plans.classification import classify_catalog_works

    read = _plan(classify_catalog_works(spark, sf001)).split("ReadSchema: ")[1].split("\n")[0]
    assert "display_name" not in read and "oa_status" not in read and "volume" not in read


def test_top_k_limits_groups_before_the_shuffle(spark, sf001):
    from scriptorium.plans.registry_reports import top_cited_per_member

    plan = _plan(top_cited_per_member(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_version_resolution_aggregates_partially_before_the_shuffle(spark, sf001):
    from scriptorium.plans.registry_reports import dedupe_registry_works

    plan = _plan(dedupe_registry_works(spark, sf001))
    before_shuffle = plan.split("Exchange")[1]
    assert "Aggregate" in before_shuffle


def test_annotation_sample_reads_no_wide_columns(spark, sf001):
    from scriptorium.plans.classification import stratified_label_sample

    plan = _plan(stratified_label_sample(spark, sf001))
    assert "abstract_inverted_index" not in plan and "referenced_works" not in plan and "title" not in plan
