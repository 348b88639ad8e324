"""Models are evaluated on a held-out time period, which must not leak into training."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from clickloom.plans.ads.log import read_clicks
from clickloom.plans.models.forecast import (
    category_click_forecast,
    forecast_site_clicks,
)
from clickloom.plans.models.fraud import ad_fraud_scores, score_new_users
from clickloom.plans.models.next_page import next_page_prediction
from clickloom.plans.models.propensity import session_order_propensity
from clickloom.plans.models.recommendations import product_recommendations
from clickloom.plans.models.retention import user_return_prediction
from clickloom.plans.models.search_intent import (
    predict_category,
    search_category_prediction,
)
from clickloom.plans.models.segments import user_interest_segments
from clickloom.sources.schemas import ACTIONS
from clickloom.specs import build_specification_sql
from tests.awkward_shop import action, generate_edge_case_tables
from tests.support import (
    assert_rows,
    make_df,
    collect_sorted_rows,
    query_specification,
    write_source,
)

CUTOFF = "2019-04-01"


def area_under_curve(rows: list[tuple[bool, float]]) -> float:
    labels, scores = map(pd.Series, zip(*rows))
    assert scores.between(0, 1).all()
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def count_majority_baseline_hits(cases: list[tuple]) -> int:
    """Count test cases whose label is the most frequent training label for their feature value."""
    label_counts = defaultdict(Counter)
    for feature, label, is_train in cases:
        if is_train:
            label_counts[feature][label] += 1
    majority = {
        feature: max(sorted(counts), key=counts.get)
        for feature, counts in label_counts.items()
    }
    return sum(
        majority.get(feature) == label
        for feature, label, is_train in cases
        if not is_train
    )


def assert_scored_cases(rows: list[tuple], test_cases: list[tuple]) -> None:
    """Check ``rows`` of (*key, cases, prediction, hits) against ``test_cases`` of (*key, label)."""
    label_counts = Counter(test_cases)
    assert {row[:-3]: row[-3] for row in rows} == Counter(
        case[:-1] for case in test_cases
    )
    assert all(
        row[-1] == label_counts[(*row[:-3], row[-2])] and row[-2] is not None
        for row in rows
    )


def test_session_order_propensity(spark, sample):
    query = f"""
        SELECT session_id, bool_or(kind = 'order') FROM rows GROUP BY session_id
        HAVING min(acted_at) >= '{CUTOFF}' AND coalesce(
            min(acted_at) FILTER (kind = 'order') > min(acted_at) + INTERVAL 60 SECOND, true)"""
    result = session_order_propensity(spark, sample).toArrow()
    expected = collect_sorted_rows(
        query_specification(sample, "session_actions", query)
    )
    assert collect_sorted_rows(result, "session_id", "ordered") == expected
    assert (
        area_under_curve(collect_sorted_rows(result, "ordered", "order_probability"))
        >= 0.55
    )


def test_user_return_prediction(spark, sample):
    query = f"""
        SELECT user_id, bool_or(day BETWEEN '{CUTOFF}' AND '2019-04-07') FROM rows
        GROUP BY user_id HAVING min(day) < '{CUTOFF}'"""
    result = user_return_prediction(spark, sample).toArrow()
    expected = collect_sorted_rows(query_specification(sample, "timed_actions", query))
    assert collect_sorted_rows(result, "user_id", "returned") == expected
    assert (
        area_under_curve(collect_sorted_rows(result, "returned", "return_probability"))
        >= 0.7
    )


def test_fraud_scores_and_saved_model_inference(spark, sample, awkward, tmp_path):
    query = """
        SELECT user_id, count(*), user_id IN (SELECT user_id FROM ad_blacklist) FROM rows
        GROUP BY user_id"""
    model_path = str(tmp_path / "model")
    result = ad_fraud_scores(spark, sample, model=model_path).toArrow()
    expected = collect_sorted_rows(query_specification(sample, "ad_clicks", query))
    assert collect_sorted_rows(result, "user_id", "click_count", "listed") == expected
    assert (
        area_under_curve(collect_sorted_rows(result, "listed", "fraud_score")) >= 0.75
    )

    new_user_scores = collect_sorted_rows(
        score_new_users(read_clicks(spark, awkward), model_path)
    )
    assert len(new_user_scores) == len(query_specification(awkward, "ad_clicks", query))
    assert all(0 <= score <= 1 for *_, score in new_user_scores)


def test_next_page_prediction(spark, source):
    query = f"""
        SELECT lag(page_id, 1, -1) OVER own, page_id, lead(page_id) OVER own AS answer,
            lead(acted_at) OVER own < '{CUTOFF}'
        FROM rows WINDOW own AS (PARTITION BY session_id ORDER BY acted_at, page_id)
        QUALIFY answer IS NOT NULL"""
    cases = collect_sorted_rows(query_specification(source, "session_actions", query))
    rows = collect_sorted_rows(next_page_prediction(spark, source))
    assert_scored_cases(rows, [case[:3] for case in cases if not case[3]])
    page_baseline_hits = count_majority_baseline_hits([case[1:] for case in cases])
    assert sum(row[-1] for row in rows) >= 0.95 * page_baseline_hits


def test_search_category_prediction(spark, sample):
    query = f"""
        SELECT keyword, label, rows.acted_at < '{CUTOFF}'
        FROM rows ASOF JOIN (
            SELECT session_id, acted_at, min(click_category_id) AS label
            FROM ({build_specification_sql("actions")})
            WHERE kind = 'click' AND session_id <> '' GROUP BY ALL
        ) clicks ON clicks.session_id = rows.session_id AND rows.acted_at < clicks.acted_at
        WHERE clicks.acted_at <= rows.acted_at + INTERVAL 60 SECOND"""
    cases = collect_sorted_rows(query_specification(sample, "searches", query))
    rows = collect_sorted_rows(search_category_prediction(spark, sample))
    assert_scored_cases(rows, [case[:2] for case in cases if not case[2]])
    assert sum(row[-1] for row in rows) > count_majority_baseline_hits(cases)


def test_unseen_keyword_is_classified_by_tokens(spark, tmp_path):
    rows = []
    for session, (keyword, category) in enumerate(
        [("Green Tea", 1), ("red mug", 2), ("mug", 2)]
    ):
        fields = {"session_id": str(session)}
        rows.append(
            action(**fields, action_time="2019-03-01 10:00:00", search_keyword=keyword)
        )
        rows.append(
            action(**fields, action_time="2019-03-01 10:00:00", click_category_id=8)
        )
        rows.append(
            action(
                **fields, action_time="2019-03-01 10:01:00", click_category_id=category
            )
        )
        rows.append(
            action(**fields, action_time="2019-03-01 10:01:00", click_category_id=9)
        )
    model_path = str(tmp_path / "model")
    search_category_prediction(
        spark, write_source(tmp_path, user_visit_action=rows), model=model_path
    )
    keywords = make_df(spark, "keyword string", [("black tea",), ("spoon",)])
    predictions = predict_category(
        keywords, spark.read.parquet(f"{model_path}/search_intent")
    )
    assert_rows(predictions, [("black tea", 1), ("spoon", 2)])


def test_product_recommendations(spark, source):
    query = f"""
        SELECT DISTINCT day < '{CUTOFF}', user_id, click_product_id FROM rows
        WHERE kind = 'click' AND click_product_id <> -1"""
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for is_train, user, product in collect_sorted_rows(
        query_specification(source, "timed_actions", query)
    ):
        (history if is_train else holdout)[user].add(product)
    for user, *recommendation in sorted(
        collect_sorted_rows(product_recommendations(spark, source))
    ):
        recommendations[user].append(recommendation)
    popularity = Counter(
        product for products in history.values() for product in products
    )
    popular_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )

    assert recommendations.keys() == {
        user for user, seen in history.items() if len(seen) < len(popularity)
    }
    hits = baseline_hits = 0
    for user, user_recommendations in recommendations.items():
        ranks, products, scores = zip(*user_recommendations)
        unseen = [
            product for product in popular_products if product not in history[user]
        ]
        assert ranks == tuple(range(1, min(10, len(unseen)) + 1))
        assert len(set(products)) == len(products) and set(products) <= set(unseen)
        assert list(scores) == sorted(scores, reverse=True)
        hits += not holdout[user].isdisjoint(products)
        baseline_hits += not holdout[user].isdisjoint(unseen[:10])
    if sum(bool(holdout[user] - history[user]) for user in recommendations) >= 200:
        assert hits > baseline_hits


def test_interest_segments(spark, source):
    query = "SELECT user_id, click_category_id FROM rows WHERE kind = 'click'"
    clicks = query_specification(source, "actions", query).to_pandas()
    counts = pd.crosstab(clicks.user_id, clicks.click_category_id)
    shares = counts.div(counts.sum(axis=1), axis=0)
    result = (
        user_interest_segments(spark, source)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    assert result.click_count.to_dict() == counts.sum(axis=1).to_dict()
    assert sorted(set(result.segment)) == list(range(8))

    centroids = shares.groupby(result.segment).mean().to_numpy()
    distances = np.linalg.norm(shares.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), result.segment]
    assert result.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-7)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.85 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


def test_rare_categories_get_separate_feature_dimensions(spark, tmp_path):
    common = [(user, category) for user in range(12) for category in range(1100)]
    rare = [(100 + user, 2000 + user % 3) for user in range(9)]
    clicks = [
        action(user_id=user, click_category_id=category)
        for user, category in common + rare
    ]
    source = write_source(tmp_path, user_visit_action=clicks)
    result = user_interest_segments(spark, source, segments=4, model=source).toPandas()
    assert sorted(Counter(result.segment).values()) == [3, 3, 3, 12]
    assert result.distance.max() < 1e-6
    assert spark.read.parquet(f"{source}/interest_segments").count() == 1103


@pytest.mark.parametrize(
    ("tables", "error_share"), [("sample", 1), ("large_sample", 0.9)]
)
def test_category_click_forecast(spark, request, tables, error_share):
    sample = request.getfixturevalue(tables)
    query = "SELECT click_category_id, day::VARCHAR FROM rows WHERE kind = 'click'"
    clicks = collect_sorted_rows(query_specification(sample, "timed_actions", query))
    actual_counts = Counter(clicks)
    recent_counts = Counter(
        category for category, day in clicks if "2019-03-04" <= day < CUTOFF
    )
    rows = collect_sorted_rows(category_click_forecast(spark, sample))
    assert len(rows) == 7 * len({category for category, day in clicks if day < CUTOFF})
    assert all(
        count == actual_counts[category, str(day)] for category, day, count, _ in rows
    )
    baseline_error = sum(
        abs(count - recent_counts[category] / 28) for category, _, count, _ in rows
    )
    assert (
        sum(abs(count - forecast) for *_, count, forecast in rows)
        <= error_share * baseline_error
    )


def test_site_forecast_keeps_weekly_seasonality_and_ignores_outliers():
    totals = {age: 200 if age % 7 in (1, 2) else 100 for age in range(1, 29)} | {
        11: 5000
    }
    assert forecast_site_clicks(totals, 7) == [100, 100, 100, 100, 100, 200, 200]
    assert forecast_site_clicks({}, 2) == [0, 0]
    assert forecast_site_clicks(totals | {700_000: 1}, 7) == forecast_site_clicks(
        totals, 7
    )


def test_forecast_learns_weekly_seasonality_from_one_year_of_history(spark, tmp_path):
    days = [pd.Timestamp(CUTOFF) - pd.Timedelta(days=age) for age in range(1, 365)]
    peak_mondays = [day for day in days[42:] if day.weekday() == 0]
    clicks = [
        action(action_time=str(day), click_category_id=5)
        for day in days + peak_mondays * 2
    ]
    result = category_click_forecast(
        spark, write_source(tmp_path, user_visit_action=clicks)
    )
    forecasts = [row.forecast_clicks for row in result.sort("day").collect()]
    assert forecasts == pytest.approx([3] + [1] * 6)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (user_return_prediction, ("user_id", "return_probability")),
        (session_order_propensity, ("session_id", "order_probability")),
        (category_click_forecast, ("category_id", "day", "forecast_clicks")),
        (product_recommendations, ("user_id", "product_id", "score")),
        (next_page_prediction, ("previous_page", "page_id", "predicted_page")),
    ],
)
def test_future_rows_do_not_leak_into_predictions(
    spark, awkward, tmp_path, job, columns
):
    actions = generate_edge_case_tables()[ACTIONS]
    future_rows = [row | {"action_time": "2019-04-20 12:00:00"} for row in actions[::3]]
    future_rows += [
        row | {"click_category_id": -1, "order_category_ids": "1"}
        for row in future_rows[::2]
    ]
    extended_source = write_source(tmp_path, user_visit_action=actions + future_rows)
    before, after = (
        {row[:-1]: row[-1] for row in collect_sorted_rows(job(spark, source), *columns)}
        for source in (awkward, extended_source)
    )
    assert before and {key: after[key] for key in before} == pytest.approx(
        before, rel=1e-6
    )
