"""When films began to be rated lastingly better or worse than before.

Ratings are summed up per film and day first, so a film of any popularity comes down to one row a
day. The days of a film are then cut in two where the means on both sides differ most clearly,
and each part is searched in the same way.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_cut(days: pd.DataFrame, strength: float, min_ratings: int) -> int | None:
    """The number of ``days`` (n, total, squares, low, high) before the clearest shift, if there is one."""
    if days["low"].min() == days["high"].max():
        return None
    n, total = int(days["n"].sum()), days["total"].sum()
    earlier, sums = days["n"].cumsum().to_numpy()[:-1], days["total"].cumsum().to_numpy()[:-1]
    places = np.flatnonzero((earlier >= min_ratings) & (n - earlier >= min_ratings))
    if not len(places):
        return None
    p, before = earlier[places], sums[places]
    q = n - p
    variance = days["squares"].sum() / n - (total / n) ** 2
    weights = p * (q / n) * (before / p - (total - before) / q) ** 2 / variance
    # Weights that differ by rounding alone are tied.
    first = int(np.argmax(weights >= weights.max() * (1 - 1e-12)))
    return int(places[first]) + 1 if weights[first] >= strength ** 2 * (1 - 1e-12) else None


def film_reception_shifts(ratings: DataFrame, strength: float = 4.0, min_ratings: int = 20) -> DataFrame:
    """``movie_id, first_day, mean_before, n_before, mean_after, n_after``: one row per lasting shift.

    ``first_day`` is the day (UTC) of the first rating after the shift. Means and counts reach back to
    the shift before and on to the next. A shift has at least ``min_ratings`` ratings on either
    side. Its weight, the squared difference of the means in units of their expected error, is at
    least ``strength`` squared. Repeated rows count each time; those without a film, rating or
    time are left out.
    """
    used = ratings.where("movie_id is not null and rating is not null and ts is not null")
    days = used.groupBy("movie_id", F.floor(F.col("ts") / 86_400).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.sum(F.col("rating") * F.col("rating")).alias("squares"),
        F.min("rating").alias("low"), F.max("rating").alias("high"))
    of_film = F.sum("n").over(Window.partitionBy("movie_id"))  # in the shuffle that brings a film's days together
    days = days.withColumn("of_film", of_film).where(F.col("of_film") >= 2 * min_ratings).drop("of_film")

    def shifts(film: pd.DataFrame) -> pd.DataFrame:
        film = film.sort_values("day", ignore_index=True)
        waiting, ends = [(0, len(film))], {0, len(film)}
        while waiting:
            start, end = waiting.pop()
            if cut := best_cut(film.iloc[start:end], strength, min_ratings):
                ends.add(start + cut)
                waiting += [(start, start + cut), (start + cut, end)]
        starts = sorted(ends)[:-1]
        n, total = (np.add.reduceat(film[c].to_numpy(), starts) for c in ("n", "total"))
        means = total / n
        return pd.DataFrame({"movie_id": film["movie_id"].iloc[0], "day": film["day"].to_numpy()[starts[1:]], "mean_before": means[:-1],
                             "n_before": n[:-1], "mean_after": means[1:], "n_after": n[1:]})

    found = days.groupBy("movie_id").applyInPandas(
        shifts, "movie_id bigint, day bigint, mean_before double, n_before bigint, mean_after double, n_after bigint")
    first_day = F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int"))
    return found.select("movie_id", first_day.alias("first_day"), "mean_before", "n_before", "mean_after", "n_after")
