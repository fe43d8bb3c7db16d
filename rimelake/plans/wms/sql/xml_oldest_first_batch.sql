SELECT path, file_class, modified_at, queue_pos FROM {{file_queues}} WHERE round_no = 1
