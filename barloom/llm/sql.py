"""Brute-force DuckDB reference implementations of three corpus queries, for testing. They read the tables as views."""


def _build_components_ctes(id_column: str, table_name: str) -> str:
    """Build connected-components CTEs. ``components`` maps each id to the smallest id reachable through ``links``."""
    return f"""reached (id, root) AS (
    SELECT {id_column}, {id_column} FROM {table_name}
    UNION
    SELECT other, root FROM reached JOIN links ON one = id WHERE root < other
), components AS (
    SELECT id AS {id_column}, min(root) AS component_id FROM reached GROUP BY id
)"""


EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda part: isfinite(part))) = len(embedding)
        AND len(list_filter(embedding, lambda part: part <> 0)) > 0
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), {_build_components_ctes("vec_id", "embeddings")}
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, component_id, vec_id = component_id AS kept
FROM components
"""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), referring AS (
    SELECT *,
        nullif(min(page_id) FILTER (payload_bytes >= 100) OVER (PARTITION BY payload_digest), page_id) AS first_id
    FROM payloads
)
SELECT * EXCLUDE (first_id), if(first_id IS NULL, 'response', 'revisit') AS record_type, first_id AS refers_to
FROM referring
"""

TEXT_DUPLICATES_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(1, greatest(len(words) - 2, 2)), lambda i: array_to_string(words[i:i + 3], ' ')))
            AS shingle
    FROM texts WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), {_build_components_ctes("doc_id", "documents")}
SELECT doc_id, count(shingle) AS n_shingles, component_id
FROM components LEFT JOIN shingles USING (doc_id) GROUP BY doc_id, component_id
"""
