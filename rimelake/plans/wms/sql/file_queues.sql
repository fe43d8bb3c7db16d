WITH waiting AS (
    SELECT *, if(contains(upper(path), 'SNAPSHOT'), 'snapshot', 'regular') AS file_class FROM xml_files
)
SELECT *, row_number() OVER (PARTITION BY file_class ORDER BY modified_at, path) AS queue_pos,
       (queue_pos - 1) // if(file_class = 'snapshot', 5, 10000) + 1 AS round_no
FROM waiting
