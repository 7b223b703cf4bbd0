WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),
sel AS (
    SELECT * FROM cw
    WHERE publication_date BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'
      AND len(list_filter(authorships, lambda a: len(list_filter(a.institutions, lambda i: i.ror = 'https://ror.example.org/0cald0r01')) > 0)) > 0
),
v AS (SELECT coalesce(nullif(primary_location.source.display_name, ''),
             nullif(substring(split_part(primary_location.source.id, '/', -1), 1, 25), ''),
             'ISSN:' || nullif(primary_location.source.issn[1], ''),
             'Topic:' || nullif(substring(concepts[1].display_name, 1, 20), ''),
             'Unknown Journal') AS name FROM sel)
SELECT rank, name, count FROM (
    SELECT *, (row_number() OVER (ORDER BY count DESC, name))::INTEGER AS rank FROM (SELECT name, count(*)::BIGINT AS count FROM v GROUP BY 1)
) WHERE rank <= 10
