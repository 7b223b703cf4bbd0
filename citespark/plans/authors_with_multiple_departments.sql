WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),
home AS (
    SELECT work_id, authorship_index, a.author.id AS author_id,
           coalesce(a.raw_affiliation_strings, []::VARCHAR[]) AS raw_affiliations,
           list_sort(list_distinct(list_filter(list_transform(a.institutions, lambda i: i.id),
               lambda x: x IN ('https://ids.example.org/I4200000001', 'https://ids.example.org/I4200000002')))) AS home_institution_ids
    FROM (
        SELECT id AS work_id, unnest(authorships) AS a, (generate_subscripts(authorships, 1) - 1)::INTEGER AS authorship_index
        FROM cw
    )
    WHERE len(list_filter(list_transform(a.institutions, lambda i: i.id),
               lambda x: x IN ('https://ids.example.org/I4200000001', 'https://ids.example.org/I4200000002'))) > 0
),
units AS (
    SELECT department, school, bool_or(coalesce(is_joint, false)) AS is_joint FROM (
        SELECT nullif(regexp_replace(department_name, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') AS department, nullif(regexp_replace(school_or_division, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') AS school, is_joint FROM unit_lookup
    ) WHERE department IS NOT NULL AND school IS NOT NULL GROUP BY 1, 2
),
pats AS (
    SELECT DISTINCT school, pattern FROM (
        SELECT nullif(regexp_replace(school_or_division, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') AS school, nullif(regexp_replace(pattern, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') AS pattern FROM school_patterns
    ) WHERE school IS NOT NULL AND pattern IS NOT NULL
),
strings AS (
    SELECT h.work_id, h.authorship_index, h.author_id, t.s, lower(t.s) AS ls
    FROM home h, unnest(h.raw_affiliations) AS t(s)
),
distinct_strings AS (SELECT DISTINCT ls FROM strings WHERE ls IS NOT NULL AND ls <> ''),
winners AS (
    SELECT ds.ls, d.department FROM distinct_strings ds
    JOIN (SELECT DISTINCT department FROM units) d ON contains(ds.ls, lower(d.department))
    QUALIFY row_number() OVER (PARTITION BY ds.ls ORDER BY length(d.department) DESC, d.department) = 1
),
md AS (
    SELECT DISTINCT s.work_id, s.authorship_index, s.author_id, w.department
    FROM strings s JOIN winners w ON w.ls = s.ls
),
ms AS (
    SELECT DISTINCT s.work_id, s.authorship_index, s.author_id, p.school
    FROM strings s JOIN pats p ON contains(s.ls, lower(p.pattern))
),
school_terms AS (
    SELECT school, lower(school) AS term FROM (SELECT school FROM units UNION SELECT school FROM pats)
    UNION SELECT school, lower(pattern) FROM pats
),
named AS (
    SELECT DISTINCT s.work_id, s.authorship_index, t.school
    FROM strings s JOIN school_terms t ON contains(s.ls, t.term)
),
cands AS (SELECT department, count(*) AS n, bool_or(is_joint) AS any_joint FROM units GROUP BY 1),
named_cands AS (
    SELECT md.work_id, md.authorship_index, md.department, count(*) AS k, min(u.school) AS school
    FROM md JOIN units u ON u.department = md.department
    JOIN named nm ON nm.work_id = md.work_id AND nm.authorship_index = md.authorship_index AND nm.school = u.school
    GROUP BY 1, 2, 3
),
resolved AS (
    SELECT md.work_id, md.authorship_index, md.author_id, md.department, u.school,
           CASE WHEN c.n = 1 THEN 'single' ELSE 'joint' END AS status
    FROM md JOIN cands c ON c.department = md.department JOIN units u ON u.department = md.department
    WHERE c.n = 1 OR c.any_joint
    UNION ALL
    SELECT md.work_id, md.authorship_index, md.author_id, md.department,
           CASE WHEN nc.k = 1 THEN nc.school END,
           CASE WHEN nc.k = 1 THEN 'disambiguated' ELSE 'ambiguous' END
    FROM md JOIN cands c ON c.department = md.department
    LEFT JOIN named_cands nc ON nc.work_id = md.work_id AND nc.authorship_index = md.authorship_index
                             AND nc.department = md.department
    WHERE c.n > 1 AND NOT c.any_joint
),
classified AS (
    SELECT work_id, authorship_index, author_id, department, school, 'department' AS method FROM resolved
    UNION ALL
    SELECT work_id, authorship_index, author_id, NULL, school, 'school' FROM ms
    WHERE (work_id, authorship_index) NOT IN (SELECT work_id, authorship_index FROM md)
    UNION ALL
    SELECT work_id, authorship_index, author_id, NULL,
           CASE WHEN list_contains(home_institution_ids, 'https://ids.example.org/I4200000002') THEN 'Medicine (unspecified)' END,
           CASE WHEN list_contains(home_institution_ids, 'https://ids.example.org/I4200000002') THEN 'health_system' ELSE 'unclassified' END
    FROM home
    WHERE (work_id, authorship_index) NOT IN (SELECT work_id, authorship_index FROM md)
      AND (work_id, authorship_index) NOT IN (SELECT work_id, authorship_index FROM ms)
),
k_dept AS (
    SELECT DISTINCT author_id, department AS unit, 'department' AS kind, work_id, authorship_index FROM classified
    WHERE method = 'department' AND author_id IS NOT NULL
),
covered AS (SELECT DISTINCT k.author_id, u.school FROM k_dept k JOIN units u ON u.department = k.unit),
k_school AS (
    SELECT DISTINCT c.author_id, c.school AS unit, 'school' AS kind, c.work_id, c.authorship_index FROM classified c
    WHERE c.method = 'school' AND c.author_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM covered v WHERE v.author_id = c.author_id AND v.school = c.school)
),
known AS (
    SELECT author_id, unit, kind, count(*)::BIGINT AS n_authorships
    FROM (SELECT * FROM k_dept UNION ALL SELECT * FROM k_school) GROUP BY 1, 2, 3
),
per_author AS (SELECT author_id, count(*) AS n_units FROM known GROUP BY 1),
unclassified AS (
    SELECT work_id, authorship_index, author_id FROM classified WHERE method = 'unclassified' AND author_id IS NOT NULL
),
ovr AS (
    SELECT author_id, min(unit) AS unit FROM (
        SELECT nullif(regexp_replace(author_id, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') AS author_id, nullif(regexp_replace(department_or_school, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') AS unit FROM author_overrides
    ) WHERE author_id IS NOT NULL AND unit IS NOT NULL GROUP BY 1
),
classification AS (
    SELECT DISTINCT c.work_id, c.authorship_index, c.author_id, o.unit, NULL::VARCHAR AS school, 'override' AS method, true AS confident
    FROM classified c JOIN ovr o ON o.author_id = c.author_id
    UNION ALL
    SELECT c.work_id, c.authorship_index, c.author_id,
           CASE WHEN c.method = 'department' THEN c.department ELSE c.school END,
           CASE WHEN c.method = 'department' THEN c.school END, c.method, true
    FROM classified c
    WHERE c.method <> 'unclassified' AND (c.author_id IS NULL OR c.author_id NOT IN (SELECT author_id FROM ovr))
    UNION ALL
    SELECT c.work_id, c.authorship_index, c.author_id, k.unit, NULL, 'propagated', true
    FROM classified c JOIN per_author p ON p.author_id = c.author_id JOIN known k ON k.author_id = c.author_id
    WHERE c.method = 'unclassified' AND p.n_units = 1 AND c.author_id NOT IN (SELECT author_id FROM ovr)
    UNION ALL
    SELECT c.work_id, c.authorship_index, c.author_id, k.unit, NULL, 'shared_appointment_unresolved', false
    FROM classified c JOIN per_author p ON p.author_id = c.author_id JOIN known k ON k.author_id = c.author_id
    WHERE c.method = 'unclassified' AND p.n_units >= 2 AND c.author_id NOT IN (SELECT author_id FROM ovr)
    UNION ALL
    SELECT c.work_id, c.authorship_index, c.author_id, NULL, NULL, 'needs_review', false
    FROM classified c
    WHERE c.method = 'unclassified'
      AND (c.author_id IS NULL OR (c.author_id NOT IN (SELECT author_id FROM ovr)
                                   AND c.author_id NOT IN (SELECT author_id FROM per_author)))
),
r AS (
    SELECT c.author_id, c.department, cw.publication_year AS y FROM classified c JOIN cw ON cw.id = c.work_id
    WHERE c.method = 'department' AND c.author_id IS NOT NULL AND cw.publication_year IS NOT NULL
),
ranges AS (SELECT author_id, department, min(y) AS y0, max(y) AS y1 FROM r GROUP BY 1, 2),
flagged AS (
    SELECT *, coalesce(y0 <= max(y1) OVER (PARTITION BY author_id ORDER BY y0, department
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS overlap
    FROM ranges
)
SELECT author_id, count(*)::BIGINT AS n_departments, list_sort(list(department)) AS departments,
       min(y0)::INTEGER AS first_year, max(y1)::INTEGER AS last_year,
       CASE WHEN bool_or(overlap) THEN 'interleaved' ELSE 'clean_split' END AS pattern
FROM flagged GROUP BY 1 HAVING count(*) >= 2
