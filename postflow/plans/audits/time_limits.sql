SELECT unnest([60, 600, 3600, 21600, 86400, 259200, 604800])::BIGINT AS limit_seconds
