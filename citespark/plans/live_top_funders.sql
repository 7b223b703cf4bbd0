WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),
sel AS (
    SELECT * FROM cw
    WHERE publication_date BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'
      AND len(list_filter(authorships, lambda a: len(list_filter(a.institutions, lambda i: i.ror = 'https://ror.example.org/0cald0r01')) > 0)) > 0
),
m AS (SELECT unnest(list_transform(funders, lambda f: coalesce((CASE WHEN regexp_matches(f.name, '^\s*$') THEN NULL ELSE f.name END), (CASE WHEN regexp_matches(f.display_name, '^\s*$') THEN NULL ELSE f.display_name END), (CASE WHEN regexp_matches(split_part(f.id, '/', -1), '^\s*$') THEN NULL ELSE split_part(f.id, '/', -1) END), 'Unknown Funder'))) AS name FROM sel)
SELECT rank, name, count FROM (
    SELECT *, (row_number() OVER (ORDER BY count DESC, name))::INTEGER AS rank FROM (SELECT name, count(*)::BIGINT AS count FROM m GROUP BY 1)
) WHERE rank <= 10
