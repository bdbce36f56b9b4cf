SELECT DISTINCT 'image' AS kind, image AS name,
       'https://hub.docker.com/v2/repositories/' || image AS url
FROM pull_snapshots WHERE image IS NOT NULL
UNION ALL
SELECT DISTINCT 'repository', project, 'https://api.github.com/repos/' || project
FROM star_snapshots WHERE project IS NOT NULL
