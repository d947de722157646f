-- DuckDB's JSON reader forgives trailing commas and NaN, so those are looked for separately, outside of strings.
WITH newest AS (
    SELECT *,
           CASE WHEN json_valid(body)
                 AND NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN json_extract(body, '$.choices[0].message.content') END AS message
    FROM endpoint_replies
    WHERE max_tokens = 900
    QUALIFY row_number() OVER (PARTITION BY llm_model, prompt ORDER BY recorded_at DESC, reply_id DESC) = 1
), calls AS (
    SELECT *,
           CASE WHEN reply_id IS NULL THEN 'not_recorded'
                WHEN elapsed_ms > 120000 THEN 'timed_out'
                WHEN http_status IS NULL THEN 'connection_lost'
                WHEN http_status // 100 != 2 THEN 'http_error'
                WHEN json_type(message) = 'VARCHAR' THEN 'ok'
                ELSE 'no_message' END AS outcome
    FROM curation_requests LEFT JOIN newest USING (llm_model, prompt)
)
SELECT request_id AS response_id, llm_model,
       requested_at + to_milliseconds(least(coalesce(elapsed_ms, 0), 120000)) AS answered_at,
       CASE WHEN outcome = 'ok' THEN message ->> '$' END AS raw, outcome, reply_id, http_status
FROM calls
