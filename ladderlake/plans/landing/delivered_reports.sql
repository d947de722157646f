-- The data rows of the accepted files as text under standard names.
-- builds on: file_lines, file_headers, landing_header_check
SELECT file_id, arrived_at, year, texts[1] AS country, texts[2] AS happiness_rank, texts[3] AS happiness_score,
       texts[4] AS gdp_per_capita, texts[5] AS social_support, texts[6] AS health, texts[7] AS freedom,
       texts[8] AS generosity, texts[9] AS corruption
FROM (
    SELECT *, list_transform(sources, lambda source: fields[list_position(names, source)]) AS texts
    FROM file_lines JOIN file_headers USING (file_id, arrived_at, year)
    WHERE line_number > 1 AND file_id IN (SELECT file_id FROM landing_header_check WHERE status = 'accepted')
)
