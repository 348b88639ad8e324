-- uses: page_transitions
SELECT from_page || '-' || to_page AS page_flow, hop_count, visit_count, conversion_rate
FROM page_transitions
WHERE from_page BETWEEN 1 AND 6 AND to_page = from_page + 1
