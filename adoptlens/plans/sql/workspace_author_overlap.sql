WITH active AS (
  SELECT DISTINCT domain, username FROM chat_messages
  WHERE domain IS NOT NULL AND username NOT IN ('github', 'github2')
), sizes AS (SELECT domain, count(*) AS authors FROM active GROUP BY domain)
SELECT a.domain AS domain_a, b.domain AS domain_b, count(*) AS shared_authors,
       any_value(x.authors) AS authors_a, any_value(y.authors) AS authors_b
FROM active a JOIN active b ON a.username = b.username AND a.domain < b.domain
JOIN sizes x ON x.domain = a.domain JOIN sizes y ON y.domain = b.domain
GROUP BY a.domain, b.domain
