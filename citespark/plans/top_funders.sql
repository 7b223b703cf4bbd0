WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),
m AS (SELECT unnest(list_filter(list_transform(funders, lambda f: coalesce((CASE WHEN regexp_matches(f.display_name, '^\s*$') THEN NULL ELSE f.display_name END), (CASE WHEN regexp_matches(f.name, '^\s*$') THEN NULL ELSE f.name END))), lambda n: n IS NOT NULL)) AS name FROM cw)
SELECT rank, name, count FROM (
    SELECT *, (row_number() OVER (ORDER BY count DESC, name))::INTEGER AS rank FROM (SELECT name, count(*)::BIGINT AS count FROM m GROUP BY 1)
) WHERE rank <= 15
