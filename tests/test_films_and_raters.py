"""Double listings, coordinated raters and shifts in reception, compared with brute force."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date
from itertools import combinations

import pytest

from ratelens import runners
from ratelens.plans.reception import film_reception_shifts

RATING = "user_id bigint, movie_id bigint, rating double, ts bigint"
DAY = 86_400


def roots(nodes, links):
    """The smallest member of each node's group."""
    root = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


# Double listings

def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def listed_twice(titles: dict[int, str]) -> set:
    keys = {i: ("".join(c for c in t.lower() if c in "0123456789"), "".join(c for c in t.lower() if c.isalpha())) for i, t in titles.items()}
    keys = {i: k for i, k in keys.items() if k != ("", "")}
    links = [(a, b) for a, b in combinations(keys, 2) if keys[a][0] == keys[b][0]
             and abs(len(keys[a][1]) - len(keys[b][1])) <= max(len(keys[a][1]), len(keys[b][1])) // 10
             and edits(keys[a][1], keys[b][1]) <= max(len(keys[a][1]), len(keys[b][1])) // 10]
    root = roots(keys, links)
    sizes = defaultdict(int)
    for x in root.values():
        sizes[x] += 1
    return {(i, titles[i], g, sizes[g]) for i, g in root.items() if sizes[g] > 1}


def test_double_listings_of_a_whole_table(spark, odd_dir, sf001):
    for folder in (odd_dir, sf001):
        titles = {r.movie_id: r.title for r in runners.films_current(spark, folder).collect()}
        assert {tuple(x) for x in runners.same_film_listings(spark, folder).collect()} == listed_twice(titles)


# Coordinated raters

def coordinated(rows, span=6 * 3600, least=5) -> set:
    own = defaultdict(lambda: defaultdict(set))
    for u, m, x, t in rows:
        if None not in (u, m, x, t):
            own[u][m].add((x, t))
    common = {}
    for a, b in combinations(own, 2):
        films = {m for m in own[a].keys() & own[b].keys()
                 if any(abs(x - y) <= 0.5 and abs(s - t) <= span for x, s in own[a][m] for y, t in own[b][m])}
        if len(films) >= least and 2 * len(films) >= max(len(own[a]), len(own[b])):
            common[a, b] = films
    nodes = {x for pair in common for x in pair}
    root = roots(nodes, common)
    return {(root[u], u, sum(root[v] == root[u] for v in nodes), len(set().union(*[f for p, f in common.items() if u in p]))) for u in nodes}


# Shifts in reception

def shifts(rows, least=20, strength=4):
    """Shifts of one film's (day, rating) rows, by the definition."""
    def search(part):
        n, mean = len(part), sum(x for _, x in part) / len(part)
        variance = sum((x - mean) ** 2 for _, x in part) / n
        best = None
        for p in range(least, n - least + 1):
            if part[p - 1][0] < part[p][0] and variance:
                gap = sum(x for _, x in part[:p]) / p - sum(x for _, x in part[p:]) / (n - p)
                weight = p * (n - p) / n * gap ** 2 / variance
                if weight >= strength ** 2 and (best is None or weight > best[0] + 1e-9):
                    best = weight, p
        return [part] if best is None else search(part[: best[1]]) + search(part[best[1]:])

    parts = search(sorted(rows))
    mean = lambda part: round(sum(x for _, x in part) / len(part), 9)
    return [(date.fromordinal(date(1970, 1, 1).toordinal() + b[0][0]), mean(a), len(a), mean(b), len(b)) for a, b in zip(parts, parts[1:])]


def test_shifts_equal_their_definition(spark):
    r = random.Random(3)
    films = {1: [(d, r.choice([3.0, 3.5, 4.0]) if d < 100 else r.choice([1.0, 1.5]) if d < 160 else 4.5) for d in range(-40, 260) for _ in range(2)],
             2: [(r.randrange(300), r.choice([2.0, 3.0, 4.0])) for _ in range(400)], 3: [(d, 3.3) for d in range(100)],
             4: [(7, float(x % 2)) for x in range(100)], 5: [(d, 1.0 if d < 20 else 5.0) for d in range(39)],
             6: [(d, 1.0 if d < 20 else 5.0) for d in range(40)], 7: [(1, 2.0)]}
    rows = [(None, f, x, d * DAY + r.randrange(DAY)) for f, xs in films.items() for d, x in xs] + [(1, None, 1.0, 1), (1, 1, None, 1), (1, 1, 1.0, None)]
    found = defaultdict(list)
    for x in film_reception_shifts(spark.createDataFrame(rows, RATING).repartition(5)).orderBy("movie_id", "first_day").collect():
        found[x.movie_id].append((x.first_day, round(x.mean_before, 9), x.n_before, round(x.mean_after, 9), x.n_after))
    want = {f: s for f, xs in films.items() if (s := sorted(shifts(xs)))}
    assert found == want and len(found[1]) == 2 and len(found[6]) == 1 and set(found) == {1, 6}


def test_whole_tables(spark, odd_dir, sf0001):
    for folder in (odd_dir, sf0001):
        rows = spark.read.parquet(f"{folder}/film_ratings.parquet").select("user_id", "movie_id", "rating", "ts").collect()
        assert {tuple(x) for x in runners.coordinated_raters(spark, folder).collect()} == coordinated(rows)
        films = defaultdict(list)
        for x in rows:
            if None not in (x.movie_id, x.rating, x.ts):
                films[x.movie_id].append((x.ts // DAY, x.rating))
        want = {(f, *s) for f, xs in films.items() if len(xs) >= 40 for s in shifts(xs)}
        found = runners.film_reception_shifts(spark, folder).collect()
        assert {(x.movie_id, x.first_day, round(x.mean_before, 9), x.n_before, round(x.mean_after, 9), x.n_after) for x in found} == want
