WITH RECURSIVE edges AS (
    SELECT src, min(dst) AS dst FROM (
        SELECT nullif(regexp_replace(source_publisher, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') AS src, nullif(regexp_replace(canonical_publisher, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') AS dst FROM publisher_aliases
    ) WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY src
),
walk AS (
    SELECT src AS publisher, [src] AS path, src AS cur FROM edges
    UNION ALL
    SELECT w.publisher, list_append(w.path, e.dst), e.dst
    FROM walk w JOIN edges e ON e.src = w.cur
    WHERE NOT list_contains(w.path, e.dst)
),
longest AS (
    SELECT publisher, path, cur FROM walk
    QUALIFY row_number() OVER (PARTITION BY publisher ORDER BY len(path) DESC) = 1
),
ends AS (
    SELECT l.publisher, l.path,
           CASE WHEN e.dst IS NULL THEN l.cur
                ELSE list_min(list_slice(l.path, list_position(l.path, e.dst), len(l.path))) END AS canonical
    FROM longest l LEFT JOIN edges e ON e.src = l.cur
),
resolved AS (
    SELECT publisher, canonical, (list_position(path, canonical) - 1)::INTEGER AS hops FROM ends
),
names AS (
    SELECT DISTINCT nullif(regexp_replace(host_organization_name, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') AS publisher FROM journal_sources
    WHERE nullif(regexp_replace(host_organization_name, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') IS NOT NULL
)
SELECT * FROM resolved
UNION ALL
SELECT publisher, publisher, 0 FROM names WHERE publisher NOT IN (SELECT publisher FROM resolved)
