-- uses: ad_clicks
SELECT
    day, area, ad_id,
    row_number() OVER (PARTITION BY day, area ORDER BY count(*) DESC, ad_id)::INT AS ad_rank,
    count(*) AS click_count
FROM ad_clicks
GROUP BY day, area, ad_id
QUALIFY ad_rank <= 3
