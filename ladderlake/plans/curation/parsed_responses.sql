-- Each response once, with its answer. DuckDB's JSON reader forgives trailing commas and NaN, so those are looked
-- for separately, outside of strings.
WITH spans AS (
    SELECT DISTINCT response_id, llm_model, answered_at, nullif(regexp_extract(raw, '(?s)\{.*\}'), '') AS span
    FROM model_responses
), documents AS (
    SELECT *,
           CASE WHEN json_valid(span)
                 AND NOT regexp_matches(regexp_replace(span, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN span END AS document
    FROM spans
)
SELECT response_id, llm_model, answered_at,
       CASE WHEN span IS NULL THEN 'no_object' WHEN document IS NULL THEN 'bad_json' ELSE 'ok' END AS status,
       json_extract_string(document, '$.important_countries[*]') AS important_countries,
       json_extract_string(document, '$.key_insights[*]') AS key_insights,
       CASE WHEN document IS NOT NULL THEN coalesce(json_extract_string(document, '$.reasoning'), 'N/A')
       END AS reasoning
FROM documents
