SELECT round_no, count(*) FILTER (file_class = 'regular') AS regular_files,
       count(*) FILTER (file_class = 'snapshot') AS snapshot_files, sum(octet_length(content))::BIGINT AS raw_bytes,
       min(modified_at) AS oldest, max(modified_at) AS newest
FROM {{file_queues}}
GROUP BY round_no
