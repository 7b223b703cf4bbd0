WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),
sel AS (
    SELECT * FROM cw
    WHERE publication_date BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'
      AND len(list_filter(authorships, lambda a: len(list_filter(a.institutions, lambda i: i.ror = 'https://ror.example.org/0cald0r01')) > 0)) > 0
)
SELECT id AS work_id, publication_date FROM sel
