"""Physical plans: pushdown, pruning, top-k operators, and no Python in the hot paths."""

import pytest

import reviewlake.plans.analytics as an
import reviewlake.plans.exploration as ex
import reviewlake.plans.layers as ly


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_verified_filter_reaches_the_scan(spark, sf001, capsys):
    plan = plan_of(ly.silver_rows(spark, sf001), capsys)
    assert "EqualTo(verified_purchase,Y)" in plan and "IsNotNull(customer_id)" in plan


def test_scan_reads_only_the_needed_columns(spark, sf001, capsys):
    plan = plan_of(ex.count_five_star(spark, sf001), capsys)
    assert "ReadSchema: struct<star_rating:string>" in plan


def test_report_scan_is_pruned(spark, sf001, capsys):
    plan = plan_of(ly.report_rating_by_state(spark, sf001), capsys)
    assert "review_body" not in plan and "product_title" not in plan


@pytest.mark.parametrize("job", [ex.most_helpful_review, ex.busiest_purchase_date, an.top_reviewers])
def test_top_one_is_a_top_k_not_a_sort(spark, sf001, capsys, job):
    plan = plan_of(job(spark, sf001), capsys)
    assert "TakeOrderedAndProject" in plan and " Sort " not in plan


@pytest.mark.parametrize("job", [an.top_products_per_category, an.top_review_words])
def test_top_k_per_group_limits_before_the_shuffle(spark, sf001, capsys, job):
    plan = plan_of(job(spark, sf001), capsys)
    head = plan.split("Exchange")
    assert "WindowGroupLimit" in plan and len(head) > 1 and "WindowGroupLimit" in head[-1]


@pytest.mark.parametrize("job", [
    ly.silver_rows, ly.finalized_gold, ly.dim_customer, ly.report_reviews_by_gender,
    an.duplicate_review_bodies, an.near_duplicate_reviews, an.product_rolling_rating,
     an.rating_by_age_band,
])
def test_no_python_evaluation(spark, sf001, capsys, job):
    plan = plan_of(job(spark, sf001), capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_reference_decoding_stays_in_the_jvm(spark, sf001, capsys):
    plan = plan_of(an.clean_review_text(spark, sf001), capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_aggregates_are_partial_before_the_shuffle(spark, sf001, capsys):
    plan = plan_of(ly.finalized_gold(spark, sf001), capsys)
    first_exchange = plan.index("Exchange")
    assert "HashAggregate" in plan[first_exchange:]
    assert plan.count("HashAggregate") >= 2


def test_no_job_evaluates_python(spark, sf001, capsys):
    from reviewlake.__main__ import jobs

    with_python = []
    for name, job in sorted(jobs().items()):
        if "EvalPython" in plan_of(job(spark, sf001), capsys):
            with_python.append(name)
    assert with_python == []
