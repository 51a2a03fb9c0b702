"""Plan shape: no Python evaluation in the analyses, filters and column pruning reach the
scan, stop words are an anti join, top-k limits each group before the shuffle, pivots
take one aggregation, and ratings are reduced before labels are joined."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from ratelens.catalog import table
from ratelens.plans import ratings as R
from ratelens.plans import reviews as V


def _explain(df, mode: str) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def _plan(df) -> str:
    return _explain(df, "formatted")


def _optimized(df) -> str:
    text = _explain(df, "extended")
    return text[text.index("== Optimized Logical Plan =="):text.index("== Physical Plan ==")]


@pytest.fixture(scope="module")
def t(spark, sf001):
    return lambda name: table(spark, sf001, name)


def _analyses(t):
    tokens = V.review_tokens(t("hotel_reviews"), t("stop_words"))
    return {
        "movie_rating_stats": R.movie_rating_stats(t("film_ratings"), t("films")),
        "movie_gender_pivot": R.movie_gender_pivot(t("film_ratings"), t("raters"), t("films")),
        "movie_age_pivot": R.movie_age_pivot(t("film_ratings"), t("raters"), t("films")),
        "genre_rating_stats": R.genre_rating_stats(t("film_ratings"), t("films")),
        "occupation_rating_stats": R.occupation_rating_stats(t("film_ratings"), t("raters"), t("occupation_codes")),
        "yearly_rating_stats": R.yearly_rating_stats(t("film_ratings")),
        "review_tokens": tokens,
        "top_positive_words": V.top_positive_words(tokens),
        "top_category_words": V.top_category_words(tokens),
        "word_label_counts": V.word_label_counts(tokens),
    }


def test_no_python_evaluation(t):
    for name, df in _analyses(t).items():
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, name


def test_stop_words_are_an_anti_join(t):
    plan = _plan(V.review_tokens(t("hotel_reviews"), t("stop_words")))
    assert "LeftAnti" in plan


def test_top_k_limits_groups_before_the_shuffle(t):
    tokens = V.review_tokens(t("hotel_reviews"), t("stop_words"))
    for df in (V.top_positive_words(tokens), V.top_category_words(tokens)):
        plan = _plan(df).split("\n\n")[0]
        assert plan.count("WindowGroupLimit") == 2


def test_label_filter_reaches_the_scan(t):
    tokens = V.review_tokens(t("hotel_reviews"), t("stop_words"))
    plan = _plan(V.top_negative_words(tokens))
    assert "PushedFilters: [IsNotNull(sentiment), EqualTo(sentiment,negative)]" in plan


def test_fact_scan_reads_only_needed_columns(t):
    plan = _plan(R.movie_rating_stats(t("film_ratings"), t("films")))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    pivot = _plan(R.movie_gender_pivot(t("film_ratings"), t("raters"), t("films")))
    assert "ReadSchema: struct<user_id:bigint,gender:string,line_no:bigint>" in pivot


def test_pivot_and_genres_aggregate_before_labelling(t):
    for df in (R.movie_gender_pivot(t("film_ratings"), t("raters"), t("films")),
               R.genre_rating_stats(t("film_ratings"), t("films")),
               R.occupation_rating_stats(t("film_ratings"), t("raters"), t("occupation_codes"))):
        opt = _optimized(df)
        # The ratings side is aggregated below the label join: the plan text lists the
        # inner aggregate of the rating table after the join that consumes it.
        join_at = opt.find("Join Inner")
        assert join_at >= 0 and "Aggregate" in opt[join_at:]
        assert "Pivot" not in opt
