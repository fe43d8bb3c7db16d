SELECT * FROM cfg_customer_settings
WHERE misc1 = 'TRUE' AND regexp_full_match(misc2, '\s*[+-]?\d+\s*') AND try_cast(misc2 AS BIGINT) <> 2
