"""DuckDB SQL reference implementations of five corpus jobs, used by tests to verify results."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', a, b, c, d, e) AS shingle
    FROM (
        SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS a,
               unnest(words[2:]) AS b, unnest(words[3:]) AS c, unnest(words[4:]) AS d,
               unnest(words[5:]) AS e
        FROM worded
    )
    WHERE place = 1 OR e IS NOT NULL
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents
    LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a
        JOIN shingles b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reached (doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id, min(member) = doc_id AS kept
FROM reached
JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q
    JOIN vectors v ON q.vec_id % 50 = 0 AND v.vec_id <> q.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY bare ORDER BY characters DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       keep_id = doc_id AS kept,
       sha256(bare) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
"""

EMBEDDING_CLUSTERS_SQL = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), components AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(vector, 1) AS axis, unnest(vector) AS x FROM vectors
), seeds AS (
    SELECT row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS cluster, vector
    FROM vectors
    QUALIFY cluster < 16
), centroids (step, cluster, axis, centre) AS (
    SELECT 0, cluster, generate_subscripts(vector, 1), unnest(vector) FROM seeds
    UNION ALL
    SELECT step + 1, cluster, axis, coalesce(mean, centre)
    FROM centroids
    LEFT JOIN (
        SELECT cluster, axis, floor(sum(x) / count(*))::BIGINT AS mean
        FROM (
            SELECT vec_id, cluster
            FROM components
            JOIN centroids USING (axis)
            GROUP BY vec_id, cluster
            QUALIFY row_number() OVER (
                PARTITION BY vec_id ORDER BY sum((x - centre) * (x - centre)), cluster
            ) = 1
        )
        JOIN components USING (vec_id)
        GROUP BY cluster, axis
    ) USING (cluster, axis)
    WHERE step < 3
), members AS (
    SELECT vec_id, cluster, sum((x - centre) * (x - centre))::BIGINT AS distance,
           sha256(string_agg(centre::TEXT, ',' ORDER BY axis)) AS centroid_sha256
    FROM components
    JOIN centroids USING (axis)
    WHERE step = 3
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster::INTEGER AS cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM members
"""

BENCHMARK_MATCHES_SQL = r"""
WITH uses AS MATERIALIZED (
    SELECT doc_id, item_id, term, count(*) AS tf
    FROM (
        SELECT doc_id, item_id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM (
            SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark
        )
    )
    GROUP BY ALL
), postings AS (
    SELECT doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df,
           sum(tf) OVER (PARTITION BY doc_id) AS doc_terms, sum(tf) OVER () AS all_terms,
           (SELECT count(DISTINCT doc_id) FROM uses) AS docs
    FROM uses
    WHERE doc_id IS NOT NULL
), scored AS (
    SELECT q.item_id, p.doc_id, sum(
        q.tf * floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * p.tf // (1000 * p.tf + 12 * (75 + 25 * doc_terms * docs // all_terms)))
    )::BIGINT AS score
    FROM uses q
    JOIN postings p USING (term)
    WHERE q.item_id IS NOT NULL
    GROUP BY ALL
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
       doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 20
"""
