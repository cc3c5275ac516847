-- Status events per day behind a seven-day watermark per export.
WITH e AS (
  SELECT exportedAt, status, CASE WHEN regexp_full_match(updateTime, '[0-9]{2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(updateTime, '%d %b %Y %H:%M') END AS t FROM order_updates
), m AS (SELECT exportedAt, max(t) AS emax FROM e WHERE t IS NOT NULL GROUP BY exportedAt),
w AS (
  SELECT exportedAt,
         max(emax) OVER (ORDER BY exportedAt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 7 DAY AS wm
  FROM m
)
SELECT CAST(t AS DATE) AS event_day, status, count(*) AS lines
FROM e JOIN w USING (exportedAt)
WHERE t IS NOT NULL AND (wm IS NULL OR t >= wm)
GROUP BY 1, 2
