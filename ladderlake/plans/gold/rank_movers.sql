-- builds on: rank_pivot
SELECT direction,
       row_number() OVER (PARTITION BY direction ORDER BY if(direction = 'improver', -delta, delta), country)::INTEGER
           AS position,
       country, delta
FROM (SELECT country, delta, unnest(['improver', 'decliner']) AS direction FROM rank_pivot WHERE delta IS NOT NULL)
QUALIFY position <= 5
