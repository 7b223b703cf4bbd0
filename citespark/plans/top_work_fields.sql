WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),
f AS (SELECT (CASE WHEN regexp_matches(primary_topic.field.display_name, '^\s*$') THEN NULL ELSE primary_topic.field.display_name END) AS name FROM cw)
SELECT rank, name, count FROM (
    SELECT *, (row_number() OVER (ORDER BY count DESC, name))::INTEGER AS rank FROM (SELECT name, count(*)::BIGINT AS count FROM f WHERE name IS NOT NULL GROUP BY 1)
) WHERE rank <= 15
