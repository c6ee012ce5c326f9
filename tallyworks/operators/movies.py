"""Movie metadata reports.

The batch job keeps only movies with a valid rating (present, not NaN, 0..10 inclusive)
before the director, genre and year reports; the per-film and per-genre rating reports and
the SQL top-titles query read all movies. Group values compare exactly: case, spaces and
Unicode as stored, and a compound genre such as 'a/b' is one opaque value. A null key is
its own group. ``count("id")`` counts non-null ids, not distinct ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.measures import RATING_HIGH, RATING_LOW, mean, valid_rating
from tallyworks.operators.together import aggregate_together, report_of

MOVIE_COLUMNS = ("id", "title", "genre", "year", "rating", "votes", "director")


def valid_movies(movies: DataFrame, low: float = RATING_LOW, high: float = RATING_HIGH) -> DataFrame:
    """Rows whose rating is present, not NaN and within ``low..high``; rows are unchanged."""
    return movies.filter(valid_rating("rating", low, high))


def movie_rejects(movies: DataFrame, low: float = RATING_LOW, high: float = RATING_HIGH) -> DataFrame:
    """The rows :func:`valid_movies` drops, each with its reason.

    reason is 'missing' (null rating), 'not_a_number' (NaN), 'below_range' or
    'above_range'. Together with the valid movies this covers every input row once.
    """
    r = F.col("rating")
    reason = (
        F.when(r.isNull(), "missing")
        .when(F.isnan(r), "not_a_number")
        .when(r < low, "below_range")
        .when(r > high, "above_range")
    )
    return movies.select("id", "title", "rating", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def movie_export(movies: DataFrame) -> DataFrame:
    """All movies, unfiltered, in the shape of the movies_metadata table (id → movie_id)."""
    return movies.select(
        F.col("id").alias("movie_id"), "title", "genre", "year", "rating", "votes", "director"
    )


def order_director_report(report: DataFrame) -> DataFrame:
    return report.orderBy(F.desc_nulls_last("avg_rating"), F.asc_nulls_first("director"))


def order_genre_report(report: DataFrame) -> DataFrame:
    return report.orderBy(F.desc_nulls_last("avg_rating"), F.asc_nulls_first("genre"))


def order_year_report(report: DataFrame) -> DataFrame:
    return report.orderBy(F.asc_nulls_first("year"))


def director_stats(valid: DataFrame) -> DataFrame:
    """Per director over valid movies: avg_rating, movie_count, total_votes; best first."""
    return order_director_report(
        valid.groupBy("director").agg(
            mean("rating").alias("avg_rating"),
            F.count("id").alias("movie_count"),
            F.sum("votes").cast("long").alias("total_votes"),
        )
    )


def genre_stats(valid: DataFrame) -> DataFrame:
    """Per genre over valid movies: avg_rating, movie_count, avg_votes; best first."""
    return order_genre_report(
        valid.groupBy("genre").agg(
            mean("rating").alias("avg_rating"),
            F.count("id").alias("movie_count"),
            mean("votes").alias("avg_votes"),
        )
    )


def year_stats(valid: DataFrame) -> DataFrame:
    """Per release year over valid movies: avg_rating and movie_count, by year."""
    return order_year_report(
        valid.groupBy("year").agg(mean("rating").alias("avg_rating"), F.count("id").alias("movie_count"))
    )


# The three side reports of the movie job, computed together from one pass.
SIDE_GROUPINGS = {"director_stats": ["director"], "genre_stats": ["genre"], "year_stats": ["year"]}


def side_aggregate(valid: DataFrame) -> DataFrame:
    """The director, genre and year aggregates of valid movies in one aggregation."""
    return aggregate_together(
        valid,
        SIDE_GROUPINGS,
        [
            mean("rating").alias("avg_rating"),
            F.count("id").alias("movie_count"),
            F.sum("votes").cast("long").alias("total_votes"),
            mean("votes").alias("avg_votes"),
        ],
    )


def side_reports(combined: DataFrame) -> dict[str, DataFrame]:
    """director_stats, genre_stats and year_stats from :func:`side_aggregate`'s result."""
    return {
        "director_stats": order_director_report(
            report_of(combined, SIDE_GROUPINGS, "director_stats", ["avg_rating", "movie_count", "total_votes"])
        ),
        "genre_stats": order_genre_report(
            report_of(combined, SIDE_GROUPINGS, "genre_stats", ["avg_rating", "movie_count", "avg_votes"])
        ),
        "year_stats": order_year_report(report_of(combined, SIDE_GROUPINGS, "year_stats", ["avg_rating", "movie_count"])),
    }


def movie_ratings(movies: DataFrame) -> DataFrame:
    """Per (id, title) over all movies: avg_rating (NaN if any rating is NaN) and
    rating_count (non-null ratings, NaN included). NaN ranks first, null last."""
    grouped = movies.groupBy("id", "title")
    return order_movie_ratings(grouped.agg(mean("rating").alias("avg_rating"), F.count("rating").alias("rating_count")))


def order_movie_ratings(report: DataFrame) -> DataFrame:
    """Best films first, by id and title where ratings are equal."""
    return report.orderBy(F.desc_nulls_last("avg_rating"), F.asc_nulls_first("id"), F.asc_nulls_first("title"))


def top_rated_movies(movies: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of :func:`movie_ratings`: the films charted title against rating.

    ``orderBy`` next to ``limit`` plans as a top-k (each task keeps its best ``n``).
    """
    return movie_ratings(movies).limit(n)


def genre_ratings(movies: DataFrame) -> DataFrame:
    """Per genre over all movies: avg_rating and rating_count, best first."""
    return (
        movies.groupBy("genre")
        .agg(mean("rating").alias("avg_rating"), F.count("rating").alias("rating_count"))
        .orderBy(F.desc_nulls_last("avg_rating"), F.asc_nulls_first("genre"))
    )


def genre_avg_rating(movies: DataFrame) -> DataFrame:
    """Average rating per genre over all movies, unordered: the simplest per-genre view."""
    return movies.groupBy("genre").agg(mean("rating").alias("avg_rating"))


def movie_totals(movies: DataFrame) -> DataFrame:
    """One row: total_movies (all rows) and valid_movies (rows passing the rating check),
    counted in a single pass."""
    return movies.agg(
        F.count(F.lit(1)).alias("total_movies"),
        F.count_if(valid_rating("rating")).alias("valid_movies"),
    )


# The ranking query over the movies view, with its threshold and size as parameters.
TOP_TITLES_QUERY = """
SELECT title, genre, AVG(CAST(rating AS DOUBLE)) AS avg_rating, COUNT(*) AS rating_count
FROM movies_metadata
GROUP BY title, genre
HAVING COUNT(*) >= :min_count
ORDER BY avg_rating DESC NULLS LAST, title ASC NULLS FIRST, genre ASC NULLS FIRST
LIMIT :n
"""


def top_titles(spark: SparkSession, movies: DataFrame, min_count: int = 100, n: int = 10) -> DataFrame:
    """Best-rated (title, genre) groups with at least ``min_count`` rows, via Spark SQL.

    rating_count counts all rows of the group, null ratings included.
    """
    from tallyworks.operators.tables import run_sql

    return run_sql(
        spark,
        TOP_TITLES_QUERY,
        {"movies_metadata": movies},
        args={"min_count": int(min_count), "n": int(n)},
    )


# Equivalent SQL (DuckDB) for the reports above, over a view named movies.
_VALID = "rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0 AND 10"

DIRECTOR_STATS_SQL = f"""
SELECT director, AVG(rating) AS avg_rating, COUNT(id) AS movie_count,
       CAST(SUM(votes) AS BIGINT) AS total_votes
FROM movies WHERE {_VALID}
GROUP BY director
ORDER BY avg_rating DESC, director NULLS FIRST
"""

GENRE_STATS_SQL = f"""
SELECT genre, AVG(rating) AS avg_rating, COUNT(id) AS movie_count, AVG(votes) AS avg_votes
FROM movies WHERE {_VALID}
GROUP BY genre
ORDER BY avg_rating DESC, genre NULLS FIRST
"""

YEAR_STATS_SQL = f"""
SELECT year, AVG(rating) AS avg_rating, COUNT(id) AS movie_count
FROM movies WHERE {_VALID}
GROUP BY year
ORDER BY year NULLS FIRST
"""

VALID_MOVIES_SQL = f"""
SELECT id, title, genre, year, rating, votes, director FROM movies WHERE {_VALID}
"""

MOVIE_REJECTS_SQL = """
SELECT id, title, rating,
       CASE WHEN rating IS NULL THEN 'missing'
            WHEN isnan(rating) THEN 'not_a_number'
            WHEN rating < 0 THEN 'below_range'
            ELSE 'above_range' END AS reason
FROM movies
WHERE rating IS NULL OR isnan(rating) OR rating < 0 OR rating > 10
"""

MOVIE_EXPORT_SQL = """
SELECT id AS movie_id, title, genre, year, rating, votes, director FROM movies
"""

MOVIE_RATINGS_SQL = """
SELECT id, title, AVG(rating) AS avg_rating, COUNT(rating) AS rating_count
FROM movies GROUP BY id, title
ORDER BY avg_rating DESC NULLS LAST, id, title
"""

TOP_RATED_MOVIES_SQL = MOVIE_RATINGS_SQL + "LIMIT 20\n"

GENRE_RATINGS_SQL = """
SELECT genre, AVG(rating) AS avg_rating, COUNT(rating) AS rating_count
FROM movies GROUP BY genre
ORDER BY avg_rating DESC NULLS LAST, genre NULLS FIRST
"""

GENRE_AVG_RATING_SQL = """
SELECT genre, AVG(rating) AS avg_rating FROM movies GROUP BY genre
"""

MOVIE_TOTALS_SQL = f"""
SELECT COUNT(*) AS total_movies,
       CAST(COUNT(*) FILTER (WHERE {_VALID}) AS BIGINT) AS valid_movies
FROM movies
"""

TOP_TITLES_SQL = """
SELECT title, genre, AVG(rating) AS avg_rating, COUNT(*) AS rating_count
FROM movies
GROUP BY title, genre
HAVING COUNT(*) >= 100
ORDER BY avg_rating DESC NULLS LAST, title NULLS FIRST, genre NULLS FIRST
LIMIT 10
"""
