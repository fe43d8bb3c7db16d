SELECT *, internal_id AS hdr_internal_id,
       (epoch_us(actual_rcpt_ship_date) - epoch_us(create_date)) // 3600000000 AS lead_hours
FROM document_hdr
WHERE document_type = 'ORDER' AND day_of_ship_rcv IS NOT NULL
