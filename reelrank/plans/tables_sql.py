"""Reference SQL (DuckDB dialect) for the shared cleaning stages, as common table expressions.

The raw tables are views under their own names. Each query's reference
SQL starts from ``WITH`` + the stages it needs; tests run it in DuckDB and
compare the result with the Spark job's.
"""

# white space at either end, Unicode separators included
_EDGE = r"'^[\s\p{Z}]+|[\s\p{Z}]+$'"

CLEAN_CATALOG = f"""
lk AS (
  SELECT movie_id, count(*) AS link_rows, any_value(imdb_id) AS imdb_id,
         any_value(tmdb_id) AS tmdb_id
  FROM (SELECT DISTINCT movie_id, imdb_id, tmdb_id FROM links) GROUP BY movie_id),
split_movies AS (
  SELECT movie_id, regexp_replace(title, {_EDGE}, '', 'g') AS title,
         list_filter(list_transform(string_split(genres, '|'),
                                    lambda x: regexp_replace(x, {_EDGE}, '', 'g')),
                     lambda x: x <> '' AND x <> '(no genres listed)') AS g
  FROM movies),
catalog AS (
  SELECT m.movie_id, m.title,
         TRY_CAST(regexp_extract(m.title, '\\((\\d{{4}})\\)$', 1) AS INTEGER) AS year,
         list_filter(m.g, lambda x, i: list_position(m.g, x) = i) AS genres,
         CASE WHEN lk.link_rows = 1 THEN lk.imdb_id END AS imdb_id,
         CASE WHEN lk.link_rows = 1 THEN lk.tmdb_id END AS tmdb_id
  FROM split_movies m LEFT JOIN lk USING (movie_id))"""

CLEAN_RATINGS = """
clean_ratings AS (
  SELECT user_id, movie_id,
         max_by(rating, rated_at * 16 + CAST(rating * 2 AS BIGINT)) FILTER (WHERE valid) AS rating,
         max(rated_at) FILTER (WHERE valid) AS rated_at, count(*) AS n_rows,
         CAST(make_timestamp(max(rated_at) FILTER (WHERE valid) * 1000000) AS DATE) AS rated_day
  FROM (SELECT *, rated_at IS NOT NULL AND rating BETWEEN 0.5 AND 5.0
                  AND rating * 2 = floor(rating * 2) AS valid FROM ratings)
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
  GROUP BY user_id, movie_id HAVING bool_or(valid))"""

DETAILS = """
good_details AS (
  SELECT tmdb_id, fetched_at, payload FROM movie_details
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND coalesce(TRY_CAST(json_extract(payload, '$.success') AS BOOLEAN), true)),
best_details AS (
  SELECT tmdb_id, max(fetched_at) AS fetched_at, arg_max(payload, fetched_at) AS payload
  FROM good_details GROUP BY tmdb_id),
detail_fetches AS (SELECT tmdb_id, count(*) AS fetches FROM movie_details GROUP BY tmdb_id),
details AS (
  SELECT b.tmdb_id, b.fetched_at,
         json_extract_string(payload, '$.title') AS title,
         json_extract_string(payload, '$.original_title') AS original_title,
         json_extract_string(payload, '$.original_language') AS original_language,
         json_extract_string(payload, '$.overview') AS overview,
         json_extract_string(payload, '$.tagline') AS tagline,
         json_extract_string(payload, '$.status') AS status,
         TRY_CAST(json_extract(payload, '$.adult') AS BOOLEAN) AS adult,
         TRY_CAST(json_extract(payload, '$.budget') AS DOUBLE) AS budget,
         TRY_CAST(json_extract(payload, '$.revenue') AS DOUBLE) AS revenue,
         TRY_CAST(json_extract(payload, '$.runtime') AS DOUBLE) AS runtime,
         TRY_CAST(json_extract(payload, '$.popularity') AS DOUBLE) AS popularity,
         TRY_CAST(json_extract(payload, '$.vote_average') AS DOUBLE) AS vote_average,
         TRY_CAST(json_extract(payload, '$.vote_count') AS BIGINT) AS vote_count,
         TRY_CAST(TRY_STRPTIME(json_extract_string(payload, '$.release_date'), '%Y-%m-%d')
                  AS DATE) AS release_date,
         CASE WHEN json_type(payload, '$.genres') = 'ARRAY'
              THEN json_extract_string(payload, '$.genres[*].name') END AS genre_names,
         f.fetches
  FROM best_details b JOIN detail_fetches f USING (tmdb_id))"""

ITEMS = """
items AS (
  SELECT c.movie_id, c.tmdb_id, c.title, d.original_title, d.overview, d.release_date,
         nullif(d.budget, 0) AS budget, nullif(d.revenue, 0) AS revenue,
         nullif(d.runtime, 0) AS runtime, c.genres
  FROM catalog c JOIN details d ON c.tmdb_id = d.tmdb_id
  WHERE c.year BETWEEN 2010 AND 2029 AND d.original_language = 'en'
    AND d.release_date BETWEEN DATE '2010-01-01' AND DATE '2022-10-16'
    AND d.status = 'Released' AND d.adult = false
    AND regexp_matches(d.overview, '[^\\s\\p{Z}]'))"""

PREPARED = """
dated AS (
  SELECT r.user_id, r.movie_id, r.rating FROM clean_ratings r JOIN items i USING (movie_id)
  WHERE r.rated_day >= i.release_date),
user_stats AS (
  SELECT user_id, count(*) AS n, count(DISTINCT rating) AS dv, avg(rating) AS mean,
         stddev_samp(rating) AS sd
  FROM dated GROUP BY user_id),
zs AS (
  SELECT d.user_id, d.movie_id, d.rating, (d.rating - u.mean) / u.sd AS z
  FROM dated d JOIN user_stats u USING (user_id) WHERE u.n >= 3 AND u.dv > 1),
thresholds AS (SELECT user_id, quantile_cont(z, 0.6) AS threshold FROM zs GROUP BY user_id),
prepared AS (
  SELECT zs.user_id, zs.movie_id, zs.rating, zs.z, t.threshold,
         CASE WHEN zs.z >= t.threshold THEN 1 ELSE 0 END AS binary,
         CASE WHEN zs.z >= t.threshold THEN 1 ELSE -1 END AS ternary
  FROM zs JOIN thresholds t USING (user_id))"""

TERMS = """
stops AS (SELECT list(word) AS words FROM stop_words),
doc_terms AS (
  SELECT i.movie_id,
         list_filter(list_transform(regexp_extract_all(i.overview, '[\\p{L}\\p{N}_]{2,}'),
                                    lambda t: lower(t)),
                     lambda t: NOT list_contains(s.words, t)) AS terms
  FROM items i, stops s),
term_rows AS (
  SELECT movie_id, CAST(u.i - 1 AS INTEGER) AS position, terms[u.i] AS term
  FROM doc_terms, LATERAL (SELECT unnest(range(1, len(terms) + 1)) AS i) u),
tf AS (SELECT movie_id, term, count(*) AS tf FROM term_rows GROUP BY movie_id, term),
dfreq AS (SELECT term, count(*) AS df, sum(tf) AS occurrences FROM tf GROUP BY term),
n_docs AS (SELECT count(*) AS n FROM doc_terms)"""


def with_stages(*stages: str) -> str:
    """``WITH`` followed by the given stages, comma separated."""
    return "WITH " + ",".join(stages) + "\n"

CREDITS = """
good_credits AS (
  SELECT tmdb_id, fetched_at, payload FROM movie_credits
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND coalesce(TRY_CAST(json_extract(payload, '$.success') AS BOOLEAN), true)),
best_credits AS (
  SELECT tmdb_id, arg_max(payload, fetched_at) AS payload FROM good_credits GROUP BY tmdb_id),
cast_lists AS (SELECT tmdb_id, json_extract(payload, '$.cast[*]') AS c FROM best_credits),
director_lists AS (
  SELECT tmdb_id,
         list_filter(json_extract(payload, '$.crew[*]'),
                     lambda e: json_extract_string(e, '$.job') = 'Director') AS d
  FROM best_credits),
credits AS (
  SELECT tmdb_id, 'cast' AS role, CAST(u.i - 1 AS INTEGER) AS slot,
         TRY_CAST(json_extract(c[u.i], '$.id') AS BIGINT) AS person_id,
         json_extract_string(c[u.i], '$.name') AS name
  FROM cast_lists, LATERAL (SELECT unnest(range(1, len(c) + 1)) AS i) u WHERE u.i <= 100
  UNION ALL
  SELECT tmdb_id, 'director', 0, TRY_CAST(json_extract(d[1], '$.id') AS BIGINT),
         json_extract_string(d[1], '$.name')
  FROM director_lists WHERE len(d) >= 1),
item_credits AS (
  SELECT * FROM credits WHERE tmdb_id IN (SELECT tmdb_id FROM items)),
appearances AS (
  SELECT role, person_id, count(*) AS appearances FROM item_credits
  WHERE person_id IS NOT NULL GROUP BY role, person_id)"""
