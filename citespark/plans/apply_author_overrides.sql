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
ovr AS (
    SELECT author_id, min(unit) AS unit FROM (
        SELECT nullif(regexp_replace(author_id, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') AS author_id, nullif(regexp_replace(department_or_school, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') AS unit FROM author_overrides
    ) WHERE author_id IS NOT NULL AND unit IS NOT NULL GROUP BY 1
)
SELECT h.work_id, h.authorship_index, h.author_id, o.unit FROM home h JOIN ovr o ON o.author_id = h.author_id
