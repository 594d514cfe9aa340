WITH
    parsed AS (
        SELECT
            line_id,
            [regexp_replace(field, '^ +| +$', '', 'g') FOR field IN split(raw_line, '|')] AS fields,
            CASE
                WHEN fields[3] SIMILAR TO '\d{8}' THEN try_strptime(fields[3], '%Y%m%d')
                WHEN fields[3] SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_strptime(fields[3], '%Y-%m-%d')
                WHEN fields[3] SIMILAR TO '\d\d/\d\d/\d{4}' THEN try_strptime(fields[3], '%m/%d/%Y')
            END::DATE AS day
        FROM receipt_feed
    ),
    checked AS (
        SELECT
            *,
            CASE
                WHEN fields IS NULL OR len(fields) != 5 OR fields[1] = '' THEN 'malformed'
                WHEN fields[1] = 'receipt_no' THEN 'header'
                WHEN day IS NULL OR year(day) < 1 THEN 'bad_date'
                WHEN fields[4] NOT SIMILAR TO '-?\d{1,8}(\.\d\d?)?' THEN 'bad_amount'
                WHEN year(day) NOT BETWEEN 2005 AND 2034 THEN 'out_of_calendar'
            END AS problem
        FROM parsed
    ),
    ranked AS (
        SELECT
            *,
            problem IS NULL AND line_id = max(line_id) OVER (PARTITION BY problem, fields[1])
                AS loads
        FROM checked
    )
SELECT
    line_id,
    coalesce(problem, if(loads, 'loaded', 'superseded')) AS status,
    if(loads, fields[1], NULL) AS receipt_no,
    if(loads, day, NULL) AS paid_on,
    strftime(paid_on, '%Y%m%d')::INT AS date_key,
    if(loads, fields[4], NULL)::DECIMAL(10, 2) AS amount
FROM ranked
