-- builds on: file_headers
SELECT year, header_name,
       regexp_replace(regexp_replace(header_name, '[ .]', '_', 'g'), '[(),]', '', 'g') AS safe_name,
       ['country', 'happiness_rank', 'happiness_score', 'gdp_per_capita', 'social_support', 'health', 'freedom',
        'generosity', 'corruption'][list_position(sources, lower(safe_name))] AS standard_name,
       count(DISTINCT file_id) AS n_files, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM (SELECT *, unnest(header) AS header_name FROM file_headers)
WHERE header_name IS NOT NULL
GROUP BY year, header_name, sources
