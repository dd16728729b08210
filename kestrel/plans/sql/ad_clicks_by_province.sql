SELECT province, ad_id, count(*) AS cnt FROM ad_clicks GROUP BY province, ad_id
