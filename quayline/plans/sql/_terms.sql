-- Every time text of the raw tables with the instant it means, if it is readable.
raw_instants AS (
    SELECT text, try_cast(p.day AS DATE)
           + to_minutes(60 * ('0' || p.h)::INT + ('0' || p.m)::INT - if(p.sign = '-', -shift, shift))
           + to_microseconds(('0' || p.s || rpad(p.fraction, 6, '0'))::BIGINT) AS instant
    FROM (
        SELECT text,
               regexp_extract(
                   regexp_replace(trim(text, ' '), '^(\d\d)/(\d\d)/(\d{4})( \d\d:\d\d(:\d\d)?)$', '\3-\1-\2\4'),
                   '^(\d{4}-\d\d-\d\d)(?:[ T]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d{1,9}))?)?'
                       || '(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
                   ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) AS p,
               60 * ('0' || p['zone_h'])::INT + ('0' || p['zone_m'])::INT AS shift
        FROM (SELECT txn_time AS text FROM raw_transactions UNION SELECT click_time FROM raw_clickstream)
    )
    WHERE p.day[:4] BETWEEN '1678' AND '2261' AND shift <= 18 * 60
)

typed_transactions AS (
    SELECT txn_id, user_id, CASE WHEN NOT isnan(amount) THEN amount END AS amount, currency,
           instant AS txn_time, landed_on, r.txn_time AS time_text
    FROM raw_transactions r LEFT JOIN raw_instants ON r.txn_time = text
)

typed_clicks AS (
    SELECT user_id, session_id, page_url, instant AS click_time, device, location, landed_on, r.click_time AS time_text
    FROM raw_clickstream r LEFT JOIN raw_instants ON r.click_time = text
)

-- Distinct rows, each with the day it first landed.
cleaned_transactions AS (
    SELECT txn_id, user_id, amount, currency, txn_time, min(landed_on) AS landed_on FROM typed_transactions GROUP BY ALL
)

cleaned_clicks AS (
    SELECT user_id, session_id, page_url, click_time, device, location, min(landed_on) AS landed_on,
           regexp_extract(page_url, '^[^?#]*') AS page
    FROM typed_clicks GROUP BY ALL
)

timely_transactions AS (
    SELECT DISTINCT txn_id, user_id, amount, currency, txn_time FROM typed_transactions
    WHERE landed_on - txn_time::DATE BETWEEN -1 AND 3
)

timely_clicks AS (
    SELECT DISTINCT user_id, session_id, page_url, click_time, device, location FROM typed_clicks
    WHERE landed_on - click_time::DATE BETWEEN -1 AND 3
)

-- One row per raw row and source column, with the value as text. NaN is null.
raw_cells AS (
    SELECT 'transactions' AS dataset, landed_on, unnest(range(1, 6))::INT AS position,
           unnest(['txn_id', 'user_id', 'amount', 'currency', 'txn_time']) AS column_name,
           unnest(['string', 'bigint', 'double', 'string', 'string']) AS data_type,
           unnest([txn_id, user_id::VARCHAR, if(isnan(amount), NULL, if(amount = 0, 0, amount))::VARCHAR,
                   currency, txn_time]) AS value
    FROM raw_transactions
    UNION ALL
    SELECT 'clickstream', landed_on, unnest(range(1, 7))::INT,
           unnest(['user_id', 'session_id', 'page_url', 'click_time', 'device', 'location']),
           unnest(['bigint', 'string', 'string', 'string', 'string', 'string']),
           unnest([user_id::VARCHAR, session_id, page_url, click_time, device, location])
    FROM raw_clickstream
)

raw_duplicates AS (
    SELECT 'transactions' AS dataset,
           count(*) - count(DISTINCT (txn_id, user_id, if(isnan(amount), NULL, amount), currency, txn_time))
               AS duplicate_count
    FROM raw_transactions
    UNION ALL
    SELECT 'clickstream', count(*) - count(DISTINCT (user_id, session_id, page_url, click_time, device, location))
    FROM raw_clickstream
)

judged_responses AS (
    SELECT response_id, timezone('UTC', fetched_at) AS fetched_at, codes, numbers,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN http_status IS DISTINCT FROM 200 OR (document ->> 'result') IS DISTINCT FROM 'success'
                    THEN 'api_error'
                WHEN json_type(document, 'conversion_rates') IS DISTINCT FROM 'OBJECT' OR len(codes) = 0 THEN 'no_rates'
                WHEN list_unique(codes) < len(codes)
                    OR len([n FOR n IN numbers IF n > 0 AND isfinite(n)]) < len(codes) THEN 'bad_rates'
                ELSE 'ok' END AS status
    FROM (
        SELECT *, json_keys(document, 'conversion_rates') AS codes,
               [try_cast(v::VARCHAR AS DOUBLE) FOR v IN json_extract(document, '$.conversion_rates.*')] AS numbers
        FROM (SELECT *, try_cast(body AS JSON) AS document FROM rate_responses)
    )
)

good_responses AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at, response_id) AS recency FROM judged_responses WHERE status = 'ok'
)

quoted_rates AS (
    SELECT response_id, fetched_at, recency, unnest(codes) AS currency, unnest(numbers) AS rate FROM good_responses
)

current_rates AS (
    SELECT currency, rate FROM quoted_rates WHERE recency = (SELECT max(recency) FROM good_responses)
)

-- The response that holds at the end of each landing day.
responses_by_day AS (
    SELECT landed_on,
           (SELECT arg_max(response_id, recency) FROM good_responses WHERE fetched_at::DATE <= landed_on) AS response_id
    FROM (SELECT DISTINCT landed_on FROM raw_transactions)
)

usd_transactions AS (
    SELECT t.*, amount / coalesce(rate, 1) AS amount_in_usd
    FROM cleaned_transactions t LEFT JOIN current_rates USING (currency)
)

-- Each landing day cleaned on its own.
daily_transactions AS (
    SELECT DISTINCT landed_on AS ingest_date, txn_id, user_id, amount, currency, txn_time,
           amount / coalesce(rate, 1) AS amount_in_usd
    FROM typed_transactions LEFT JOIN current_rates USING (currency)
)

daily_counts AS (
    SELECT 'transactions' AS dataset, landed_on AS ingest_date, count(*) AS raw_rows,
           count(DISTINCT (txn_id, user_id, amount, currency, txn_time)) AS cleaned_rows,
           count(time_text) - count(txn_time) AS unreadable_times,
           count(*) - count(txn_id || user_id || amount || currency || time_text) AS incomplete_rows
    FROM typed_transactions GROUP BY ALL
    UNION ALL
    SELECT 'clickstream', landed_on, count(*),
           count(DISTINCT (user_id, session_id, page_url, click_time, device, location)),
           count(time_text) - count(click_time),
           count(*) - count(user_id || session_id || page_url || time_text || device || location)
    FROM typed_clicks GROUP BY ALL
)

page_moves AS (
    SELECT session_id, page AS from_page,
           lead(page) OVER (PARTITION BY session_id ORDER BY click_time, page_url) AS to_page
    FROM cleaned_clicks WHERE session_id IS NOT NULL AND page_url IS NOT NULL AND click_time IS NOT NULL
    QUALIFY to_page IS NOT NULL
)

documented_columns AS (
    SELECT 'transactions' AS dataset, unnest(['txn_id', 'user_id', 'amount', 'currency', 'txn_time']) AS column_name,
           unnest(['string', 'bigint', 'double', 'string', 'timestamp']) AS expected
    UNION ALL
    SELECT 'clickstream', unnest(['user_id', 'session_id', 'page_url', 'click_time', 'device', 'location']),
           unnest(['bigint', 'string', 'string', 'timestamp', 'string', 'string'])
)

-- A token is a field with the comma or line end that follows it.
csv_tokens AS (
    SELECT *, regexp_extract_all(text, '(?:"(?:[^"]|"")*")?(?:[^",\n][^,\n]*)?[,\n]') AS tokens
    FROM (SELECT file_path, regexp_replace(try(decode(content)), '^\x{FEFF}', '') || chr(10) AS text FROM csv_files)
)

-- Record 0 holds the headers.
csv_fields AS (
    SELECT file_path, dense_rank() OVER (PARTITION BY file_path ORDER BY line) - 1 AS record_no,
           row_number() OVER (PARTITION BY file_path, line ORDER BY place)::INT AS position,
           CASE WHEN field LIKE '"%'
                THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
                     || regexp_replace(field, '^"(?:[^"]|"")*"', '')
                ELSE field END AS text
    FROM (
        SELECT file_path, place, regexp_replace(token, '(,|\r?\n)$', '') AS field,
               count(*) FILTER (token NOT LIKE '%,') OVER earlier AS line,
               regexp_full_match(token, '\r?\n') AND coalesce(last(token) OVER earlier NOT LIKE '%,', true) AS is_blank
        FROM (SELECT file_path, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM csv_tokens)
        WINDOW earlier AS (PARTITION BY file_path ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    WHERE NOT is_blank
)

csv_headers AS (
    SELECT file_path, position, text AS header,
           replace(lower(regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), ' ', '_') AS column_name
    FROM csv_fields WHERE record_no = 0
)

csv_verdicts AS (
    SELECT file_path, dataset, landed_on, layout, record_count,
           CASE WHEN text IS NULL OR text <> array_to_string(tokens, '') OR widest > len(layout) THEN 'malformed'
                WHEN layout IS NULL THEN 'empty'
                WHEN wanted IS NULL THEN 'unknown_dataset'
                WHEN list_unique(layout) < len(layout) THEN 'name_clash'
                WHEN NOT list_has_all(layout, wanted) THEN 'missing_columns'
                ELSE 'accepted' END AS status,
           status NOT IN ('malformed', 'empty') AS is_readable,
           is_readable AND list_unique(layout) = len(layout) AS has_usable_headers,
           wanted
    FROM csv_files JOIN csv_tokens USING (file_path)
    LEFT JOIN (SELECT file_path, list(column_name ORDER BY position) AS layout FROM csv_headers GROUP BY ALL)
        USING (file_path)
    LEFT JOIN (SELECT file_path, max(position) AS widest, max(record_no) AS record_count FROM csv_fields GROUP BY ALL)
        USING (file_path)
    LEFT JOIN (SELECT dataset, list(column_name) AS wanted FROM documented_columns GROUP BY ALL) USING (dataset)
)

-- The fields of the records that are not null tokens, with what they mean as numbers.
csv_values AS (
    SELECT file_path, record_no, column_name, text,
           try_cast(regexp_extract(text, '^ *([+-]?\d+)(\.0*)? *$', 1) AS BIGINT) AS whole_number,
           try_cast(regexp_extract(text, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS number
    FROM csv_fields JOIN csv_headers USING (file_path, position)
    WHERE record_no > 0 AND text NOT IN (
        '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
        '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
)

csv_instants AS (
    SELECT text, try_cast(p.day AS DATE)
           + to_minutes(60 * ('0' || p.h)::INT + ('0' || p.m)::INT - if(p.sign = '-', -shift, shift))
           + to_microseconds(('0' || p.s || rpad(p.fraction, 6, '0'))::BIGINT) AS instant
    FROM (
        SELECT text,
               regexp_extract(
                   regexp_replace(trim(text, ' '), '^(\d\d)/(\d\d)/(\d{4})( \d\d:\d\d(:\d\d)?)$', '\3-\1-\2\4'),
                   '^(\d{4}-\d\d-\d\d)(?:[ T]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d{1,9}))?)?'
                       || '(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
                   ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) AS p,
               60 * ('0' || p['zone_h'])::INT + ('0' || p['zone_m'])::INT AS shift
        FROM (SELECT DISTINCT text FROM csv_values WHERE column_name IN ('txn_time', 'click_time'))
    )
    WHERE p.day[:4] BETWEEN '1678' AND '2261' AND shift <= 18 * 60
)

-- The records of the accepted files.
csv_records AS (
    SELECT r.*, instant AS event_time
    FROM (
        SELECT v.file_path, v.dataset, v.landed_on, v.record_no,
               max(text) FILTER (d.column_name = 'txn_id') AS txn_id,
               max(whole_number) FILTER (d.column_name = 'user_id') AS user_id,
               max(number) FILTER (d.column_name = 'amount') AS amount,
               max(text) FILTER (d.column_name = 'currency') AS currency,
               max(text) FILTER (d.column_name = 'session_id') AS session_id,
               max(text) FILTER (d.column_name = 'page_url') AS page_url,
               max(text) FILTER (d.column_name = 'device') AS device,
               max(text) FILTER (d.column_name = 'location') AS location,
               max(text) FILTER (d.expected = 'timestamp') AS time_text
        FROM (SELECT *, unnest(range(1, record_count + 1)) AS record_no FROM csv_verdicts WHERE status = 'accepted') v
        LEFT JOIN csv_values USING (file_path, record_no)
        LEFT JOIN documented_columns d USING (dataset, column_name)
        GROUP BY ALL
    ) r LEFT JOIN csv_instants ON time_text = text
)
