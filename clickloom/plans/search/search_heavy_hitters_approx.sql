-- uses: searches
SELECT keyword, count(*) AS search_estimate, (sum(count(*)) OVER ())::BIGINT AS total_searches
FROM searches
GROUP BY keyword
QUALIFY search_estimate * 500 >= total_searches
