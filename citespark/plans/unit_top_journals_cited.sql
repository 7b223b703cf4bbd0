WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),
cc AS (SELECT * FROM cited_works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),
refs AS (
    SELECT DISTINCT cw.id AS citing_work_id, nullif(regexp_replace(r, '^\s+|\s+$', '', 'g'), '') AS cited_id, cw.publication_year AS citing_year,
           coalesce(cw.open_access.is_oa, false) AS citing_is_oa
    FROM cw, unnest(cw.referenced_works) AS t(r)
    WHERE nullif(regexp_replace(r, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
),
edges AS (
    SELECT refs.*, cc.id IS NOT NULL AS resolved, nullif(regexp_replace(cc.issn_l, '^\s+|\s+$', '', 'g'), '') AS cited_issn_l, cc.publication_year AS cited_year
    FROM refs LEFT JOIN cc ON cc.id = refs.cited_id
),
counted AS (SELECT * FROM edges WHERE resolved AND cited_issn_l IS NOT NULL),
wbjy AS (
    SELECT nullif(regexp_replace(primary_location.source.issn_l, '^\s+|\s+$', '', 'g'), '') AS issn_l, publication_year,
           count(*)::BIGINT AS works_total,
           (count(*) FILTER (WHERE open_access.is_oa))::BIGINT AS works_oa,
           (count(*) - count(*) FILTER (WHERE open_access.is_oa))::BIGINT AS works_non_oa
    FROM cw WHERE nullif(regexp_replace(primary_location.source.issn_l, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
    GROUP BY 1, 2
),
matrix AS (
    SELECT cited_issn_l AS issn_l, citing_year, cited_year,
           count(*)::BIGINT AS citations_total,
           (count(*) FILTER (WHERE citing_is_oa))::BIGINT AS citations_oa,
           (count(*) - count(*) FILTER (WHERE citing_is_oa))::BIGINT AS citations_non_oa
    FROM counted GROUP BY 1, 2, 3
),
wj AS (
    SELECT issn_l, sum(works_total)::BIGINT AS works_total, sum(works_oa)::BIGINT AS works_oa,
           sum(works_non_oa)::BIGINT AS works_non_oa
    FROM wbjy GROUP BY issn_l
),
cj AS (
    SELECT issn_l, sum(citations_total)::BIGINT AS citations_total, sum(citations_oa)::BIGINT AS citations_oa,
           sum(citations_non_oa)::BIGINT AS citations_non_oa
    FROM matrix GROUP BY issn_l
),
name_votes AS (
    SELECT issn_l, name, count(*) AS n FROM (
        SELECT nullif(regexp_replace(primary_location.source.issn_l, '^\s+|\s+$', '', 'g'), '') AS issn_l, nullif(regexp_replace(primary_location.source.display_name, '^\s+|\s+$', '', 'g'), '') AS name FROM cw
        UNION ALL
        SELECT nullif(regexp_replace(issn_l, '^\s+|\s+$', '', 'g'), ''), nullif(regexp_replace(source_name, '^\s+|\s+$', '', 'g'), '') FROM cc
    ) WHERE issn_l IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2
),
names AS (
    SELECT issn_l, name AS source_name FROM name_votes
    QUALIFY row_number() OVER (PARTITION BY issn_l ORDER BY n DESC, name) = 1
),
summary AS (
    SELECT coalesce(wj.issn_l, cj.issn_l) AS issn_l, names.source_name,
           coalesce(wj.works_total, 0)::BIGINT AS works_total, coalesce(wj.works_oa, 0)::BIGINT AS works_oa,
           coalesce(wj.works_non_oa, 0)::BIGINT AS works_non_oa,
           coalesce(cj.citations_total, 0)::BIGINT AS citations_total,
           coalesce(cj.citations_oa, 0)::BIGINT AS citations_oa,
           coalesce(cj.citations_non_oa, 0)::BIGINT AS citations_non_oa
    FROM wj FULL JOIN cj ON wj.issn_l = cj.issn_l
    LEFT JOIN names ON names.issn_l = coalesce(wj.issn_l, cj.issn_l)
),
js AS (SELECT * FROM journal_sources QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),
topics AS (
    SELECT id, unnest(topics) AS topic, generate_subscripts(topics, 1) AS pos FROM js
),
top_topic AS (
    SELECT id, topic FROM topics
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY coalesce(topic.count, 0) DESC, pos) = 1
),
meta AS (
    SELECT js.id AS source_id, nullif(regexp_replace(js.issn_l, '^\s+|\s+$', '', 'g'), '') AS issn_l, (CASE WHEN regexp_matches(js.display_name, '^\s*$') THEN NULL ELSE js.display_name END) AS source_name,
           (CASE WHEN regexp_matches(js.host_organization_name, '^\s*$') THEN NULL ELSE js.host_organization_name END) AS publisher, (CASE WHEN regexp_matches(js.type, '^\s*$') THEN NULL ELSE js.type END) AS source_type,
           (CASE WHEN regexp_matches(tt.topic.domain.display_name, '^\s*$') THEN NULL ELSE tt.topic.domain.display_name END) AS subject_domain,
           (CASE WHEN regexp_matches(tt.topic.field.display_name, '^\s*$') THEN NULL ELSE tt.topic.field.display_name END) AS subject_field,
           (CASE WHEN regexp_matches(tt.topic.subfield.display_name, '^\s*$') THEN NULL ELSE tt.topic.subfield.display_name END) AS subject_subfield
    FROM js LEFT JOIN top_topic tt ON tt.id = js.id
),
meta_one AS (
    SELECT issn_l, publisher, source_type, subject_domain, subject_field, subject_subfield FROM meta
    WHERE issn_l IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY issn_l ORDER BY source_id) = 1
),
merged AS (
    SELECT s.*, m.publisher, m.source_type, m.subject_domain, m.subject_field, m.subject_subfield,
           m.issn_l IS NOT NULL AS has_metadata
    FROM summary s LEFT JOIN meta_one m ON m.issn_l = s.issn_l
),
overrides AS (
    SELECT issn_l, min(title) AS title FROM (
        SELECT nullif(regexp_replace(issn_l, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') AS issn_l, nullif(regexp_replace(title, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') AS title FROM title_overrides
    ) WHERE issn_l IS NOT NULL AND title IS NOT NULL GROUP BY issn_l
),
titled AS (
    SELECT m.* REPLACE (coalesce(o.title, m.source_name) AS source_name), o.title IS NOT NULL AS overridden
    FROM merged m LEFT JOIN overrides o ON o.issn_l = m.issn_l
),
keyed AS (
    SELECT *, CASE WHEN (source_name IS NULL OR regexp_matches(source_name, '^\s*$')) THEN NULL ELSE source_name END AS _title,
           coalesce(CASE WHEN (source_name IS NULL OR regexp_matches(source_name, '^\s*$')) THEN NULL ELSE source_name END, 'MISSING_TITLE:' || issn_l) AS _key
    FROM titled
),
pubs AS (
    SELECT _key, string_agg(publisher, '; ' ORDER BY first_issn) AS publishers FROM (
        SELECT _key, publisher, min(issn_l) AS first_issn FROM keyed WHERE NOT (publisher IS NULL OR regexp_matches(publisher, '^\s*$')) GROUP BY 1, 2
    ) GROUP BY _key
),
grouped AS (
    SELECT _key, max(_title) AS source_name,
           string_agg(DISTINCT issn_l, '; ' ORDER BY issn_l) FILTER (WHERE NOT (issn_l IS NULL OR regexp_matches(issn_l, '^\s*$'))) AS issn_ls,
           first(source_type ORDER BY (works_total + citations_total) DESC, issn_l) FILTER (WHERE NOT (source_type IS NULL OR regexp_matches(source_type, '^\s*$'))) AS source_type, first(subject_domain ORDER BY (works_total + citations_total) DESC, issn_l) FILTER (WHERE NOT (subject_domain IS NULL OR regexp_matches(subject_domain, '^\s*$'))) AS subject_domain, first(subject_field ORDER BY (works_total + citations_total) DESC, issn_l) FILTER (WHERE NOT (subject_field IS NULL OR regexp_matches(subject_field, '^\s*$'))) AS subject_field, first(subject_subfield ORDER BY (works_total + citations_total) DESC, issn_l) FILTER (WHERE NOT (subject_subfield IS NULL OR regexp_matches(subject_subfield, '^\s*$'))) AS subject_subfield,
           count(DISTINCT issn_l)::BIGINT AS n_issns_merged,
           sum(works_total)::BIGINT AS works_total, sum(works_oa)::BIGINT AS works_oa,
           sum(works_non_oa)::BIGINT AS works_non_oa, sum(citations_total)::BIGINT AS citations_total,
           sum(citations_oa)::BIGINT AS citations_oa, sum(citations_non_oa)::BIGINT AS citations_non_oa
    FROM keyed GROUP BY _key
),
by_title AS (
    SELECT g.source_name, g.issn_ls, p.publishers, g.source_type, g.subject_domain, g.subject_field,
           g.subject_subfield, g.n_issns_merged, g.works_total, g.works_oa, g.works_non_oa, g.citations_total,
           g.citations_oa, g.citations_non_oa,
           (CASE WHEN (g.citations_total) = 0 THEN NULL ELSE (((g.works_total) * 200 + (g.citations_total)) // (2 * (g.citations_total))) / 100.0 END) AS works_to_citations_ratio
    FROM grouped g LEFT JOIN pubs p ON p._key = g._key
),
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
recent AS (SELECT id FROM cw WHERE publication_year BETWEEN 2017 AND 2026),
crows AS (
    SELECT work_id, nullif(regexp_replace(unit, '^\s+|\s+$', '', 'g'), '') AS unit, school, method, confident FROM classification
    WHERE unit IS NOT NULL AND work_id IN (SELECT id FROM recent)
),
per_dept AS (SELECT department, list_sort(list(school)) AS cands, bool_or(is_joint) AS joint FROM units GROUP BY 1),
tagged AS (SELECT r.*, p.department, p.cands, p.joint FROM crows r LEFT JOIN per_dept p ON p.department = r.unit),
school_credit AS (
    SELECT work_id, unnest(CASE WHEN department IS NULL THEN [unit]
                                WHEN method = 'department' THEN CASE WHEN school IS NULL THEN []::VARCHAR[] ELSE [school] END
                                WHEN len(cands) = 1 THEN cands
                                WHEN joint THEN cands
                                ELSE []::VARCHAR[] END) AS unit_name, confident
    FROM tagged
),
rollups AS (
    SELECT school, min(college) AS college FROM (
        SELECT nullif(regexp_replace(school_or_division, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') AS school, nullif(regexp_replace(college, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') AS college FROM school_rollups
    ) WHERE school IS NOT NULL AND college IS NOT NULL GROUP BY 1
),
all_credit AS (
    SELECT work_id, 'department' AS unit_kind, unit AS unit_name, confident FROM tagged WHERE department IS NOT NULL
    UNION ALL SELECT work_id, 'school', unit_name, confident FROM school_credit
    UNION ALL SELECT s.work_id, 'college', r.college, s.confident FROM school_credit s JOIN rollups r ON r.school = s.unit_name
),
credits AS (SELECT work_id, unit_kind, unit_name, bool_or(confident) AS confident FROM all_credit GROUP BY 1, 2, 3),
conf AS (SELECT work_id, unit_kind, unit_name FROM credits WHERE confident),
jmap AS (
    SELECT unnest(string_split(issn_ls, '; ')) AS issn_l, issn_ls,
           coalesce(CASE WHEN (source_name IS NULL OR regexp_matches(source_name, '^\s*$')) THEN NULL ELSE source_name END, issn_ls) AS name
    FROM by_title WHERE (source_type IS NULL OR regexp_matches(source_type, '^\s*$')) OR source_type = 'journal'
),
counted_j AS (
    SELECT c.unit_kind, c.unit_name, j.issn_ls, j.name, count(*)::BIGINT AS count
    FROM conf c JOIN counted e ON e.citing_work_id = c.work_id JOIN jmap j ON j.issn_l = e.cited_issn_l
    GROUP BY 1, 2, 3, 4
)
SELECT unit_kind, unit_name, rank, name, issn_ls, count FROM (
    SELECT *, (row_number() OVER (PARTITION BY unit_kind, unit_name ORDER BY count DESC, issn_ls))::INTEGER AS rank FROM (SELECT * FROM counted_j)
) WHERE rank <= 15
