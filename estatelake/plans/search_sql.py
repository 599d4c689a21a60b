"""DuckDB reference SQL for the `search` queries."""

from estatelake.plans.inputs_sql import (
    CURRENT_ADVERTS,
    REQUEST_MATCH_CONDITION,
    WHITE_SPACE,
    with_title_features,
)
from estatelake.plans.search import EXAMPLE_WISH

_TOKENS = f"regexp_extract_all(lower(text), '[^{WHITE_SPACE}]+')"
_BOARD_TEXTS = """(
    SELECT row_id, concat_ws('. ', coalesce(text, 'None'), coalesce(adress, 'None'),
        coalesce(metro_dist, 'None'), coalesce(metro, 'None'), coalesce(rooms, 'None')) AS text
    FROM board_listings
)"""
_EXAMPLE_QUERY = f"(SELECT '{EXAMPLE_WISH}' AS text)"
_REQUEST_TEXTS = "(SELECT request_id, request_text AS text FROM buyer_requests)"
_UNIT_VECTORS = """(
    SELECT word, list_transform(vector, lambda x: if(norm = 0, 0, x::DOUBLE / norm)) AS vector
    FROM (
        SELECT *, sqrt(list_dot_product(vector::DOUBLE[], vector::DOUBLE[])) AS norm
        FROM word_vectors
    )
)"""
_DISTANCE = """
    CASE WHEN a.has_direction AND b.has_direction THEN
        if(1 - list_cosine_similarity(a.vector, b.vector) < 1e-9, 0,
            1 - list_cosine_similarity(a.vector, b.vector))
    END
"""


def _with_embeddings(source: str, word_vectors: str = "word_vectors") -> str:
    """Build SQL adding each text's in-vocabulary token count and mean word vector to `source`."""
    return f"""(
        SELECT * EXCLUDE (text_id) FROM {source} LEFT JOIN (
            SELECT text_id, any_value(n) AS n_known, bool_or(mean != 0) AS has_direction,
                list_transform(list_sort(list((dimension, mean))), lambda pair: pair[2]) AS vector
            FROM (
                SELECT text_id, dimension, count(*) AS n, avg(x::DOUBLE) AS mean
                FROM (
                    SELECT text_id, unnest(vector) AS x, generate_subscripts(vector, 1) AS dimension
                    FROM (
                        SELECT md5_number(text) AS text_id, unnest({_TOKENS}) AS word
                        FROM (SELECT DISTINCT text FROM {source})
                    ) JOIN {word_vectors} USING (word)
                ) GROUP BY text_id, dimension
            ) GROUP BY text_id
        ) ON text_id = md5_number(text)
    )"""


TEXT_VECTORS = f"""
    SELECT row_id, len({_TOKENS})::INT AS n_tokens, coalesce(n_known, 0)::INT AS n_known, vector
    FROM {_with_embeddings(_BOARD_TEXTS)}
"""

VOCABULARY = f"""
    SELECT word, count(*) AS occurrences, count(DISTINCT row_id) AS listings,
        word IN (SELECT word FROM word_vectors) AS has_vector
    FROM (SELECT row_id, unnest({_TOKENS}) AS word FROM {_BOARD_TEXTS}) GROUP BY word
"""

NEAREST_LISTING = f"""
    SELECT row_id, url, text, distance
    FROM (
        SELECT row_id, {_DISTANCE} AS distance
        FROM {_with_embeddings(_BOARD_TEXTS)} AS a, {_with_embeddings(_EXAMPLE_QUERY)} AS b
    ) JOIN board_listings USING (row_id)
    WHERE distance IS NOT NULL ORDER BY round(distance, 9), row_id LIMIT 1
"""

RANKED_LISTINGS = f"""
    SELECT *, row_number() OVER (ORDER BY round(distance, 9) NULLS LAST, row_id) AS place
    FROM (
        SELECT row_id, {_DISTANCE} AS distance
        FROM {_with_embeddings(_BOARD_TEXTS, _UNIT_VECTORS)} AS a, {_with_embeddings(_EXAMPLE_QUERY, _UNIT_VECTORS)} AS b
    )
"""

DESCRIPTION_CHANGES = f"""
    WITH changes AS (
        SELECT row_id, url, text, lag(row_id) OVER advert AS previous_row_id,
            lag(text) OVER advert AS previous_text
        FROM listing_history WHERE text IS NOT NULL
        WINDOW advert AS (PARTITION BY url ORDER BY datetime, row_id)
        QUALIFY text != previous_text
    )
    SELECT row_id, previous_row_id, url, {_DISTANCE} AS distance
    FROM {_with_embeddings("changes")} AS a
    JOIN {_with_embeddings("(SELECT row_id, previous_text AS text FROM changes)")} AS b USING (row_id)
"""

TEXT_SEARCH = f"""
    SELECT request_id, (row_number() OVER (
        PARTITION BY request_id ORDER BY round(distance, 9), row_id
    ))::INT AS place, row_id, distance
    FROM (
        SELECT request_id, row_id, {_DISTANCE} AS distance
        FROM {_with_embeddings(_BOARD_TEXTS)} AS a, {_with_embeddings(_REQUEST_TEXTS)} AS b
    )
    WHERE distance IS NOT NULL QUALIFY place <= 10
"""

PARAMETER_SEARCH = f"""
    SELECT request_id, (row_number() OVER (
        PARTITION BY request_id ORDER BY datetime DESC, row_id DESC
    ))::INT AS place, url, price, m2, count(*) OVER (PARTITION BY request_id) AS matches
    FROM buyer_requests AS r JOIN {with_title_features(CURRENT_ADVERTS)} AS l ON {REQUEST_MATCH_CONDITION}
    QUALIFY place <= 20
"""

TEXT_AND_PARAMETER_SEARCH = f"""
    SELECT request_id, (row_number() OVER (
        PARTITION BY request_id ORDER BY round(distance, 9), row_id
    ))::INT AS place, url, price, distance
    FROM (
        SELECT request_id, row_id, l.url, l.price, {_DISTANCE} AS distance
        FROM buyer_requests AS r
        JOIN {with_title_features(CURRENT_ADVERTS)} AS l ON {REQUEST_MATCH_CONDITION}
        JOIN {_with_embeddings(CURRENT_ADVERTS)} AS a USING (row_id)
        JOIN {_with_embeddings(_REQUEST_TEXTS)} AS b USING (request_id)
    )
    WHERE distance IS NOT NULL QUALIFY place <= 10
"""
