"""Test the ML models for holdout accuracy, target leakage and valid output on edge-case input."""

import itertools
import math
from collections import Counter, defaultdict
from concurrent.futures import wait

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from qavault.errors import ConvergenceError
from qavault.functions.duckdb_sql import TAG_NAMES
from qavault.plans.learning import queries
from qavault.plans.learning.answered import score_questions, train_answer_model
from qavault.plans.learning.features import CUTOFF, MAX_ITERATIONS
from qavault.plans.learning.tag_recommendations import popular_tags
from qavault.sources.tables import SiteTables
from tests.support.compare import assert_rows, duckdb_rows, rows_of
from tests.support.odd_site import generate_edge_case_site
from tests.support.sites import table, write_site
from tests.support.small_site import START

QUESTIONS_SQL = f"""
SELECT id, creaiondate < '{CUTOFF}', coalesce(viewcount, -1),
       id IN (SELECT parentid FROM qa_posts WHERE posttypeid = 2 AND parentid <> 0),
       coalesce((SELECT list(tag_name) FROM {TAG_NAMES} WHERE post_id = q.id), [])
FROM qa_posts q WHERE posttypeid = 1 AND creaiondate IS NOT NULL
"""

ANSWERED_TAGS_SQL = f"""
SELECT DISTINCT owneruserid, tag_name, creaiondate < '{CUTOFF}'
FROM qa_posts JOIN {TAG_NAMES} ON post_id = nullif(parentid, 0)
WHERE posttypeid = 2 AND owneruserid <> 0 AND creaiondate IS NOT NULL
"""

USER_COUNTS_SQL = """
SELECT id, (SELECT count(*) FROM qa_posts WHERE owneruserid = u.ref AND posttypeid = 1),
       (SELECT count(*) FROM qa_posts WHERE owneruserid = u.ref AND posttypeid = 2),
       (SELECT count(*) FROM qa_comments WHERE userid = u.ref),
       (SELECT count(*) FROM qa_badges WHERE userid = u.ref)
FROM (SELECT id, nullif(id, 0) AS ref FROM qa_users) u
"""


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(spark, pool, large_dir, odd_dir, empty_dir):
    """Submit each model on each dataset and return the futures, keyed by (model, directory)."""
    models = (
        queries.predict_answered,
        queries.predict_views,
        queries.suggest_tags,
        queries.recommend_tags_to_answerers,
        queries.segment_users,
    )
    cases = itertools.product(models, (large_dir, odd_dir, empty_dir))
    return {
        (model, site_dir): pool.submit(model, spark, site_dir)
        for model, site_dir in cases
    }


def load_question_splits(data_dir):
    """Return the training and holdout questions, each as ``{id: (views, answered, tags)}``."""
    rows = duckdb_rows(data_dir, QUESTIONS_SQL)
    return [
        {row[0]: row[2:] for row in rows if row[1] == is_train}
        for is_train in (True, False)
    ]


def collect_ranked_lists(df):
    ranked_lists = defaultdict(list)
    for key, rank, tag in rows_of(df):
        ranked_lists[key].append(tag)
        assert rank == len(set(ranked_lists[key]))
    return ranked_lists


def test_predict_answered(runs, data_dir, large_dir):
    rows = rows_of(runs[queries.predict_answered, data_dir].result())
    _, holdout = load_question_splits(data_dir)
    assert [row[:2] for row in rows] == sorted(
        (key, labels[1]) for key, labels in holdout.items()
    )
    assert all(0 <= probability <= 1 for _, _, probability in rows)
    if data_dir == large_dir:
        pos_scores, neg_scores = (
            np.array([row[2] for row in rows if row[1] == label])
            for label in (True, False)
        )
        assert (pos_scores[:, None] > neg_scores).mean() > 0.67


def test_saved_model_reproduces_holdout_scores(spark, odd_dir, tmp_path):
    path = str(tmp_path / "model")
    scored_df = queries.predict_answered(spark, odd_dir, model_path=path).drop(
        "answered"
    )
    posts_df = SiteTables(spark, odd_dir).posts.filter(
        f"posttypeid = 1 AND creationdate >= '{CUTOFF}'"
    )
    questions_df = posts_df.select(
        "id", "title", "body", "tags", "owneruserid", "creationdate"
    )
    rescored_df = score_questions(
        LogisticRegressionModel.load(path), questions_df
    ).select("id", "probability")
    assert_rows(rescored_df, scored_df.collect())


def test_predict_views(runs, data_dir, large_dir):
    train, holdout = (
        {key: math.log1p(views) for key, (views, _, _) in split.items() if views >= 0}
        for split in load_question_splits(data_dir)
    )
    rows = rows_of(runs[queries.predict_views, data_dir].result())
    assert {key: actual for key, actual, _ in rows} == pytest.approx(holdout)
    assert all(math.isfinite(predicted) for _, _, predicted in rows)
    if data_dir == large_dir:
        _, actual, predicted = np.array(rows).T
        baseline_error = np.linalg.norm(actual - np.mean(list(train.values())))
        assert np.linalg.norm(actual - predicted) < 0.62 * baseline_error


@pytest.mark.parametrize(
    "query, hidden",
    [
        (
            queries.predict_answered,
            {"score": 9, "answercount": 9, "viewcount": 9, "id": 777},
        ),
        (queries.predict_views, {"viewcount": 123456}),
        (queries.suggest_tags, {"tags": "<c++><e>", "owneruserid": 1}),
    ],
    ids=["answered", "views", "tags"],
)
def test_predictions_have_no_target_leakage(spark, pool, tmp_path, query, hidden):
    posts = generate_edge_case_site(seed=3)["qa_posts"] + table(
        "id posttypeid parentid", (5001, 2, 777)
    )
    base_question = dict(
        id=5000,
        posttypeid=1,
        creationdate=CUTOFF,
        title="word",
        viewcount=0,
        tags="<a>",
    )

    def predict(name, question):
        result = query(spark, write_site(tmp_path / name, qa_posts=[*posts, question]))
        return [row[-1] for row in rows_of(result) if row[0] == question["id"]]

    baseline, perturbed = pool.map(
        predict, ("plain", "changed"), (base_question, base_question | hidden)
    )
    assert baseline and baseline == pytest.approx(perturbed)


@pytest.mark.parametrize("training_rows", [0, 1])
def test_models_handle_empty_or_single_row_training_set(spark, tmp_path, training_rows):
    dates = [CUTOFF, *[START] * training_rows]
    rows = [(key, 1, created, 3, "<a>") for key, created in enumerate(dates, 1)]
    posts = table("id posttypeid creationdate viewcount tags", *rows)
    site_dir = write_site(tmp_path, qa_posts=posts, qa_users=[{"id": 1}, {"id": 2}])
    assert 0 < queries.predict_answered(spark, site_dir).first().probability < 1
    assert math.isfinite(
        queries.predict_views(spark, site_dir).first().predicted_log_views
    )
    assert (
        rows_of(queries.suggest_tags(spark, site_dir)) == [(1, 1, "a")] * training_rows
    )
    assert [
        row.segment for row in queries.segment_users(spark, site_dir).collect()
    ] == [0, 0]


def test_suggest_tags(runs, data_dir, large_dir):
    train, holdout = load_question_splits(data_dir)
    tag_counts = Counter(tag for _, _, tags in train.values() for tag in tags)
    suggested = collect_ranked_lists(runs[queries.suggest_tags, data_dir].result())
    assert set(suggested) == set(holdout)
    assert all(
        len(tags) == 3 and set(tags) <= set(tag_counts) for tags in suggested.values()
    )
    if data_dir == large_dir:
        top_tags = {tag for tag, _ in tag_counts.most_common(3)}
        hits = sum(
            not set(suggested[key]).isdisjoint(labels[2])
            for key, labels in holdout.items()
        )
        assert hits > 3 * sum(
            not top_tags.isdisjoint(labels[2]) for labels in holdout.values()
        )


def test_recommend_tags(runs, data_dir, large_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user, tag, is_train in duckdb_rows(data_dir, ANSWERED_TAGS_SQL):
        (train if is_train else holdout)[user].add(tag)
    users_per_tag = Counter(tag for tags in train.values() for tag in tags)
    tags_by_popularity = sorted(
        users_per_tag, key=lambda tag: (-users_per_tag[tag], tag)
    )
    recommended = collect_ranked_lists(
        runs[queries.recommend_tags_to_answerers, data_dir].result()
    )
    assert set(recommended) <= set(train)
    hits = baseline_hits = 0
    for user, answered_tags in train.items():
        candidates = [tag for tag in tags_by_popularity if tag not in answered_tags]
        assert set(recommended[user]) <= set(candidates)
        assert len(recommended[user]) == min(5, len(candidates))
        hits += len(holdout[user].intersection(recommended[user]))
        baseline_hits += len(holdout[user].intersection(candidates[:5]))
    if data_dir == large_dir:
        assert hits > 1.6 * baseline_hits


def test_segment_users(runs, data_dir, large_dir):
    rows = rows_of(runs[queries.segment_users, data_dir].result())
    assert [row[:5] for row in rows] == sorted(duckdb_rows(data_dir, USER_COUNTS_SQL))
    assert len({row[1:] for row in rows}) == len({row[1:5] for row in rows})
    if data_dir == large_dir:
        points = np.log1p([row[1:5] for row in rows])
        segments = np.array([row[5] for row in rows])
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(4)]
        )
        assert (np.diff(centroids.sum(axis=1)) > 0).all()
        nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert (nearest == segments).mean() > 0.99
        total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
        assert ((points - centroids[segments]) ** 2).sum() < 0.35 * total_sum_of_squares


def test_training_converges_before_max_iterations(spark, sample_dir):
    questions_df = SiteTables(spark, sample_dir).posts.selectExpr(
        "*", "id % 3 = 0 AS answered"
    )
    summary = train_answer_model(questions_df).summary
    assert summary.totalIterations < MAX_ITERATIONS
    assert summary.objectiveHistory[-1] == pytest.approx(
        summary.objectiveHistory[-2], rel=1e-5
    )


@pytest.mark.parametrize("query", [queries.predict_answered, queries.predict_views])
def test_training_raises_at_max_iterations(spark, sample_dir, runs, monkeypatch, query):
    wait(runs.values())
    monkeypatch.setattr("qavault.plans.learning.features.MAX_ITERATIONS", 3)
    with pytest.raises(ConvergenceError):
        query(spark, sample_dir)


def test_popular_tags_span_multiple_pages(spark, runs, monkeypatch):
    wait(runs.values())
    monkeypatch.setattr("qavault.plans.learning.tag_recommendations.PAGE_SIZE", 3)
    popularity_df = spark.range(9).selectExpr(
        "chr(97 + id) AS tag_name", "9 - id DIV 2 AS answerers"
    )
    history_df = spark.range(7).selectExpr("least(id, 1) AS user_id")
    candidates_df = popular_tags(history_df, popularity_df, places=2).drop("answerers")
    assert_rows(
        candidates_df,
        [(0, name) for name in "abc"] + [(1, name) for name in "abcdefgh"],
    )
