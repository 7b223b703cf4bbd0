WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),
excl AS (SELECT DISTINCT nullif(regexp_replace(source_name, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') AS venue FROM excluded_book_sources WHERE nullif(regexp_replace(source_name, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') IS NOT NULL),
classed AS (
    SELECT cw.*, CASE WHEN type IN ('article', 'review', 'book-chapter') THEN 'Article'
                      WHEN type = 'book' AND NOT coalesce(nullif(regexp_replace(primary_location.source.display_name, '^\s+|\s+$', '', 'g'), '') IN (SELECT venue FROM excl), false) THEN 'Book'
                      ELSE 'Other' END AS work_class
    FROM cw
),
s AS (SELECT nullif(regexp_replace(primary_location.source.display_name, '^\s+|\s+$', '', 'g'), '') AS name FROM classed WHERE work_class = 'Book')
SELECT rank, name, count FROM (
    SELECT *, (row_number() OVER (ORDER BY count DESC, name))::INTEGER AS rank FROM (SELECT name, count(*)::BIGINT AS count FROM s WHERE name IS NOT NULL GROUP BY 1)
) WHERE rank <= 15
