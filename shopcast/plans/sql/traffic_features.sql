-- Previous traffic day's totals and per-source sessions with 7-row means, per sale date.
WITH d AS (
  SELECT traffic_date AS sale_date, sum(sessions) AS wt_sessions, sum(unique_visitors) AS wt_unique_visitors,
         sum(page_views) AS wt_page_views, avg(bounce_rate) AS wt_bounce_rate,
         avg(avg_session_duration_sec) AS wt_session_duration,
         sum(CASE WHEN traffic_source = 'organic_search' THEN sessions END) AS wt_src_organic_search,
         sum(CASE WHEN traffic_source = 'paid search' THEN sessions END) AS wt_src_paid_search,
         sum(CASE WHEN traffic_source = 'direct' THEN sessions END) AS wt_src_direct,
         sum(CASE WHEN traffic_source = 'social_media' THEN sessions END) AS wt_src_social_media,
         sum(CASE WHEN traffic_source = 'email_campaign' THEN sessions END) AS wt_src_email_campaign,
         sum(CASE WHEN traffic_source = 'referral' THEN sessions END) AS wt_src_referral
  FROM site_traffic GROUP BY traffic_date),
l AS (
  SELECT sale_date,
         CAST(lag(wt_sessions) OVER (ORDER BY sale_date) AS DOUBLE) AS wt_sessions,
         CAST(lag(wt_unique_visitors) OVER (ORDER BY sale_date) AS DOUBLE) AS wt_unique_visitors,
         CAST(lag(wt_page_views) OVER (ORDER BY sale_date) AS DOUBLE) AS wt_page_views,
         CAST(lag(wt_bounce_rate) OVER (ORDER BY sale_date) AS DOUBLE) AS wt_bounce_rate,
         CAST(lag(wt_session_duration) OVER (ORDER BY sale_date) AS DOUBLE) AS wt_session_duration,
         CAST(lag(wt_src_organic_search) OVER (ORDER BY sale_date) AS DOUBLE) AS wt_src_organic_search,
         CAST(lag(wt_src_paid_search) OVER (ORDER BY sale_date) AS DOUBLE) AS wt_src_paid_search,
         CAST(lag(wt_src_direct) OVER (ORDER BY sale_date) AS DOUBLE) AS wt_src_direct,
         CAST(lag(wt_src_social_media) OVER (ORDER BY sale_date) AS DOUBLE) AS wt_src_social_media,
         CAST(lag(wt_src_email_campaign) OVER (ORDER BY sale_date) AS DOUBLE) AS wt_src_email_campaign,
         CAST(lag(wt_src_referral) OVER (ORDER BY sale_date) AS DOUBLE) AS wt_src_referral
  FROM d),
r AS (
  SELECT *,
         avg(wt_sessions) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS wt_sessions_roll7,
         avg(wt_unique_visitors) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS wt_unique_visitors_roll7,
         avg(wt_page_views) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS wt_page_views_roll7,
         avg(wt_bounce_rate) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS wt_bounce_rate_roll7,
         avg(wt_session_duration) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS wt_session_duration_roll7,
         avg(wt_src_organic_search) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS wt_src_organic_search_roll7,
         avg(wt_src_paid_search) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS wt_src_paid_search_roll7,
         avg(wt_src_direct) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS wt_src_direct_roll7,
         avg(wt_src_social_media) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS wt_src_social_media_roll7,
         avg(wt_src_email_campaign) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS wt_src_email_campaign_roll7,
         avg(wt_src_referral) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS wt_src_referral_roll7
  FROM l)
SELECT t.sale_date, r.wt_sessions, r.wt_unique_visitors, r.wt_page_views, r.wt_bounce_rate, r.wt_session_duration, r.wt_src_organic_search, r.wt_src_paid_search, r.wt_src_direct, r.wt_src_social_media, r.wt_src_email_campaign, r.wt_src_referral, r.wt_sessions_roll7, r.wt_unique_visitors_roll7, r.wt_page_views_roll7, r.wt_bounce_rate_roll7, r.wt_session_duration_roll7, r.wt_src_organic_search_roll7, r.wt_src_paid_search_roll7, r.wt_src_direct_roll7, r.wt_src_social_media_roll7, r.wt_src_email_campaign_roll7, r.wt_src_referral_roll7
FROM (SELECT DISTINCT sale_date FROM daily_totals WHERE sale_date IS NOT NULL) t LEFT JOIN r ON r.sale_date = t.sale_date
