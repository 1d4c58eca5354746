-- Sessions per traffic source as one wide row per traffic day.
SELECT traffic_date,
       CAST(sum(CASE WHEN traffic_source = 'organic_search' THEN sessions END) AS BIGINT) AS sessions_organic_search,
       CAST(sum(CASE WHEN traffic_source = 'paid search' THEN sessions END) AS BIGINT) AS sessions_paid_search,
       CAST(sum(CASE WHEN traffic_source = 'direct' THEN sessions END) AS BIGINT) AS sessions_direct,
       CAST(sum(CASE WHEN traffic_source = 'social_media' THEN sessions END) AS BIGINT) AS sessions_social_media,
       CAST(sum(CASE WHEN traffic_source = 'email_campaign' THEN sessions END) AS BIGINT) AS sessions_email_campaign,
       CAST(sum(CASE WHEN traffic_source = 'referral' THEN sessions END) AS BIGINT) AS sessions_referral
FROM site_traffic GROUP BY traffic_date
