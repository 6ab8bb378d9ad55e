"""Reference implementations of two production queries in DuckDB SQL.

They favour brevity over scalability and serve as specifications; the tests compare Spark results against them.
"""

# Assumes equal-dimension vectors, unique ids and scores that are exactly representable as doubles.
TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

# Every ten hex digits of the SHA-1 digest encode to eight Base32 characters.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), digested AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS digest,
        min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM payloads
)
SELECT
    page_id,
    payload_bytes,
    array_to_string(list_transform(range(32), lambda place: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + ((('0x' || substr(digest, place // 8 * 10 + 1, 10))::BIGINT >> (35 - place % 8 * 5)) & 31)
    ]), '') AS payload_digest,
    if(page_id IS NOT DISTINCT FROM first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM digested
"""
