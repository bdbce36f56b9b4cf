WITH s AS ({daily_summary}),
pairs AS (
  SELECT 'pypi_downloads' AS signal_a, 'dockerhub_pulls' AS signal_b, pypi_downloads AS a, dockerhub_pulls AS b FROM s
  UNION ALL SELECT 'pypi_downloads', 'github_stars', pypi_downloads, github_stars FROM s
  UNION ALL SELECT 'pypi_downloads', 'slack_messages', pypi_downloads, slack_messages FROM s
  UNION ALL SELECT 'dockerhub_pulls', 'github_stars', dockerhub_pulls, github_stars FROM s
  UNION ALL SELECT 'dockerhub_pulls', 'slack_messages', dockerhub_pulls, slack_messages FROM s
  UNION ALL SELECT 'github_stars', 'slack_messages', github_stars, slack_messages FROM s
), k AS (SELECT signal_a, signal_b, CAST(a AS DOUBLE) AS a, CAST(b AS DOUBLE) AS b FROM pairs
         WHERE a IS NOT NULL AND b IS NOT NULL)
SELECT signal_a, signal_b, CAST(count(a) AS BIGINT) AS pairs,
       CASE WHEN count(a) >= 2 AND stddev_pop(a) > 0 AND stddev_pop(b) > 0 THEN corr(a, b) END
         AS correlation
FROM (SELECT * FROM k UNION ALL
      SELECT DISTINCT signal_a, signal_b, NULL, NULL FROM pairs) GROUP BY ALL
