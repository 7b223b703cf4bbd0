WITH js AS (SELECT * FROM journal_sources QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),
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
)
SELECT * FROM meta
