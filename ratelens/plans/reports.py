"""Line layouts of the text reports.

Two report families exist:

* the lenient rating reports print means as 32-bit floats (``4.1666665``) in English;
* the strict rating reports print means with two decimals, in Vietnamese.

The wording below must stay exactly as it is, since downstream readers match on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelens.functions.formats import float_text

# Lenient (English) report wording.
BEST_MOVIE_SENTENCE = "is the highest rated movie with an average rating of {m} among movies with at least {k} ratings."
NO_MOVIE_TITLE = "No movie found"
NO_MOVIE_SENTENCE = "No movie has at least {k} ratings."

# Strict (Vietnamese) report wording, in the order the lines appear:
#   heading of the list of films with at least k ratings,
#   per-film line, sentence when no film reaches the winner threshold,
#   winner line, per-genre line, per-(film, gender) line, per-(film, age group) line,
#   per-occupation line, per-year line.
MIN_RATINGS_HEADING = "Danh sách phim có ít nhất {k} lượt đánh giá:"
MIN_RATINGS_LINE = "{id}, {title}, Điểm TB = {m}, Số lượt = {n}"
NO_WINNER_SENTENCE = "Không có phim nào có ít nhất {k} lượt đánh giá."
WINNER_LINE = "Phim có điểm trung bình cao nhất (>={k} lượt): {title}, Điểm TB = {m}, Số lượt = {n}"
GENRE_MEAN_LINE = "{genre}: Điểm TB = {m}"
MOVIE_GENDER_LINE = "MovieID {id}, Gender {g}, Điểm TB = {m}"
MOVIE_AGE_GROUP_LINE = "MovieID {id}, AgeGroup {g}, Điểm TB = {m}"
OCCUPATION_LINE = "Occupation: {name}, Điểm TB = {m}, Số lượt = {n}"
YEAR_LINE = "Năm {year}: Điểm TB = {m}, Số lượt = {n}"


def fill(template: str, **parts: Column | str | int) -> Column:
    """A line built from ``template`` whose ``{name}`` slots take columns or constants."""
    import re

    pieces: list[Column] = []
    pos = 0
    for m in re.finditer(r"\{(\w+)\}", template):
        if m.start() > pos:
            pieces.append(F.lit(template[pos:m.start()]))
        value = parts[m.group(1)]
        pieces.append(value.cast("string") if isinstance(value, Column) else F.lit(str(value)))
        pos = m.end()
    if pos < len(template):
        pieces.append(F.lit(template[pos:]))
    return F.concat(*pieces)


def float_or_na(x: Column) -> Column:
    """A mean as 32-bit float text, or ``NA`` when there is none."""
    return F.coalesce(float_text(x), F.lit("NA"))

