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
terms AS (SELECT DISTINCT lower(department) AS term FROM units UNION SELECT lower(pattern) FROM pats),
flags AS (
    SELECT h.work_id, h.authorship_index,
           len(list_filter(h.raw_affiliations, lambda s: NOT (s IS NULL OR regexp_matches(s, '^\s*$')))) > 0 AS has_text,
           EXISTS (SELECT 1 FROM unnest(h.raw_affiliations) AS t(s), terms WHERE contains(lower(t.s), terms.term)) AS specific
    FROM home h
),
a AS (
    SELECT count(*)::BIGINT AS authorships, (count(*) FILTER (WHERE has_text))::BIGINT AS with_text,
           (count(*) FILTER (WHERE specific))::BIGINT AS specific
    FROM flags
)
SELECT authorships, with_text, specific, coalesce((CASE WHEN (authorships) = 0 THEN NULL ELSE (((specific) * 2000 + (authorships)) // (2 * (authorships))) / 10.0 END), 0.0) AS specific_pct FROM a
