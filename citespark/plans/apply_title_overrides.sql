WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),cc AS (SELECT * FROM cited_works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),refs AS (
    SELECT DISTINCT cw.id AS citing_work_id, nullif(regexp_replace(r, '^\s+|\s+$', '', 'g'), '') AS cited_id, cw.publication_year AS citing_year,
           coalesce(cw.open_access.is_oa, false) AS citing_is_oa
    FROM cw, unnest(cw.referenced_works) AS t(r)
    WHERE nullif(regexp_replace(r, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
),
edges AS (
    SELECT refs.*, cc.id IS NOT NULL AS resolved, nullif(regexp_replace(cc.issn_l, '^\s+|\s+$', '', 'g'), '') AS cited_issn_l, cc.publication_year AS cited_year
    FROM refs LEFT JOIN cc ON cc.id = refs.cited_id
),
counted AS (SELECT * FROM edges WHERE resolved AND cited_issn_l IS NOT NULL),wbjy AS (
    SELECT nullif(regexp_replace(primary_location.source.issn_l, '^\s+|\s+$', '', 'g'), '') AS issn_l, publication_year,
           count(*)::BIGINT AS works_total,
           (count(*) FILTER (WHERE open_access.is_oa))::BIGINT AS works_oa,
           (count(*) - count(*) FILTER (WHERE open_access.is_oa))::BIGINT AS works_non_oa
    FROM cw WHERE nullif(regexp_replace(primary_location.source.issn_l, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
    GROUP BY 1, 2
),matrix AS (
    SELECT cited_issn_l AS issn_l, citing_year, cited_year,
           count(*)::BIGINT AS citations_total,
           (count(*) FILTER (WHERE citing_is_oa))::BIGINT AS citations_oa,
           (count(*) - count(*) FILTER (WHERE citing_is_oa))::BIGINT AS citations_non_oa
    FROM counted GROUP BY 1, 2, 3
),wj AS (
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
),js AS (SELECT * FROM journal_sources QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),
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
),meta_one AS (
    SELECT issn_l, publisher, source_type, subject_domain, subject_field, subject_subfield FROM meta
    WHERE issn_l IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY issn_l ORDER BY source_id) = 1
),
merged AS (
    SELECT s.*, m.publisher, m.source_type, m.subject_domain, m.subject_field, m.subject_subfield,
           m.issn_l IS NOT NULL AS has_metadata
    FROM summary s LEFT JOIN meta_one m ON m.issn_l = s.issn_l
),overrides AS (
    SELECT issn_l, min(title) AS title FROM (
        SELECT nullif(regexp_replace(issn_l, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') AS issn_l, nullif(regexp_replace(title, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') AS title FROM title_overrides
    ) WHERE issn_l IS NOT NULL AND title IS NOT NULL GROUP BY issn_l
),
titled AS (
    SELECT m.* REPLACE (coalesce(o.title, m.source_name) AS source_name), o.title IS NOT NULL AS overridden
    FROM merged m LEFT JOIN overrides o ON o.issn_l = m.issn_l
)
SELECT issn_l, source_name, overridden FROM titled
