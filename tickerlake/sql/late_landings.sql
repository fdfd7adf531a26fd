SELECT response_id, requested_at, landed_at, http_status,
       (epoch_us(landed_at) - epoch_us(requested_at)) / 1e6 AS delay_seconds
FROM market_responses
WHERE landed_at - requested_at > INTERVAL 1 HOUR
