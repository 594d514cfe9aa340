-- uses: valid_requests
SELECT calendar_id, start_date + days::INT AS dt, days::INT + 1 AS day_number
FROM (SELECT *, unnest(generate_series(0, end_date - start_date)) AS days FROM valid_requests)
