-- Three rounds of Lloyd's algorithm on integer vectors, with every distance computed, and a last assignment.
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS line, vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), components AS (
    SELECT line, vec_id, generate_subscripts(vector, 1) AS place, unnest(vector) AS x FROM vectors
), seeds AS (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id), vector) - 1)::INTEGER AS cluster, vector
    FROM vectors QUALIFY cluster < 16
), centroids AS (
    SELECT 0 AS step, cluster, generate_subscripts(vector, 1) AS place, unnest(vector) AS c FROM seeds
    UNION ALL (
        WITH distances AS (
            SELECT line, cluster, sum((x - c) * (x - c)) AS distance
            FROM components JOIN centroids USING (place) GROUP BY ALL
        ), members AS (
            SELECT line, arg_min(cluster, (distance, cluster)) AS cluster FROM distances GROUP BY line
        ), sums AS (
            SELECT cluster, place, sum(x) AS total, count(*) AS size
            FROM members JOIN components USING (line) GROUP BY ALL
        )
        SELECT step + 1, cluster, place, coalesce((total - (total % size + size) % size) // size, c)::BIGINT
        FROM centroids LEFT JOIN sums USING (cluster, place)
        WHERE step < 3
    )
), assigned AS (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM components JOIN centroids USING (place)
    WHERE step = 3
    GROUP BY line, vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY distance, cluster) = 1
), digests AS (
    SELECT cluster, sha256(string_agg(c::VARCHAR, ',' ORDER BY place)) AS centroid_sha256
    FROM centroids WHERE step = 3 GROUP BY cluster
)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned JOIN digests USING (cluster)
