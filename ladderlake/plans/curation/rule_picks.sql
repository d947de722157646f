-- builds on: consistent_top, rank_movers
SELECT 'leader' AS role, position, country FROM consistent_top
UNION ALL
SELECT direction, position, country FROM rank_movers
