WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),
sel AS (
    SELECT * FROM cw
    WHERE publication_date BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'
      AND len(list_filter(authorships, lambda a: len(list_filter(a.institutions, lambda i: i.ror = 'https://ror.example.org/0cald0r01')) > 0)) > 0
),
c AS (SELECT unnest(concepts) AS c FROM sel),
n AS (SELECT c.display_name AS name FROM c WHERE c.level IN (0, 1, 2) AND c.display_name IS NOT NULL)
SELECT rank, name, count FROM (
    SELECT *, (row_number() OVER (ORDER BY count DESC, name))::INTEGER AS rank FROM (SELECT name, count(*)::BIGINT AS count FROM n GROUP BY 1)
) WHERE rank <= 10
