SELECT 'download_log' AS table_name, 'timestamp' AS column_name, count(*) AS rows, count(*) - count("timestamp") AS nulls, count(DISTINCT "timestamp") AS distinct_values FROM download_log
UNION ALL SELECT 'download_log' AS table_name, 'country_code' AS column_name, count(*) AS rows, count(*) - count("country_code") AS nulls, count(DISTINCT "country_code") AS distinct_values FROM download_log
UNION ALL SELECT 'download_log' AS table_name, 'url' AS column_name, count(*) AS rows, count(*) - count("url") AS nulls, count(DISTINCT "url") AS distinct_values FROM download_log
UNION ALL SELECT 'download_log' AS table_name, 'file.project' AS column_name, count(*) AS rows, count(*) - count("file"."project") AS nulls, count(DISTINCT "file"."project") AS distinct_values FROM download_log
UNION ALL SELECT 'download_log' AS table_name, 'file.version' AS column_name, count(*) AS rows, count(*) - count("file"."version") AS nulls, count(DISTINCT "file"."version") AS distinct_values FROM download_log
UNION ALL SELECT 'download_log' AS table_name, 'file.type' AS column_name, count(*) AS rows, count(*) - count("file"."type") AS nulls, count(DISTINCT "file"."type") AS distinct_values FROM download_log
UNION ALL SELECT 'pull_snapshots' AS table_name, 'timestamp' AS column_name, count(*) AS rows, count(*) - count("timestamp") AS nulls, count(DISTINCT "timestamp") AS distinct_values FROM pull_snapshots
UNION ALL SELECT 'pull_snapshots' AS table_name, 'image' AS column_name, count(*) AS rows, count(*) - count("image") AS nulls, count(DISTINCT "image") AS distinct_values FROM pull_snapshots
UNION ALL SELECT 'pull_snapshots' AS table_name, 'pull_count' AS column_name, count(*) AS rows, count(*) - count("pull_count") AS nulls, count(DISTINCT "pull_count") AS distinct_values FROM pull_snapshots
UNION ALL SELECT 'star_snapshots' AS table_name, 'timestamp' AS column_name, count(*) AS rows, count(*) - count("timestamp") AS nulls, count(DISTINCT "timestamp") AS distinct_values FROM star_snapshots
UNION ALL SELECT 'star_snapshots' AS table_name, 'project' AS column_name, count(*) AS rows, count(*) - count("project") AS nulls, count(DISTINCT "project") AS distinct_values FROM star_snapshots
UNION ALL SELECT 'star_snapshots' AS table_name, 'stars' AS column_name, count(*) AS rows, count(*) - count("stars") AS nulls, count(DISTINCT "stars") AS distinct_values FROM star_snapshots
UNION ALL SELECT 'star_history' AS table_name, 'day' AS column_name, count(*) AS rows, count(*) - count("day") AS nulls, count(DISTINCT "day") AS distinct_values FROM star_history
UNION ALL SELECT 'star_history' AS table_name, 'project' AS column_name, count(*) AS rows, count(*) - count("project") AS nulls, count(DISTINCT "project") AS distinct_values FROM star_history
UNION ALL SELECT 'star_history' AS table_name, 'stars' AS column_name, count(*) AS rows, count(*) - count("stars") AS nulls, count(DISTINCT "stars") AS distinct_values FROM star_history
UNION ALL SELECT 'chat_messages' AS table_name, 'message_time' AS column_name, count(*) AS rows, count(*) - count("message_time") AS nulls, count(DISTINCT "message_time") AS distinct_values FROM chat_messages
UNION ALL SELECT 'chat_messages' AS table_name, 'domain' AS column_name, count(*) AS rows, count(*) - count("domain") AS nulls, count(DISTINCT "domain") AS distinct_values FROM chat_messages
UNION ALL SELECT 'chat_messages' AS table_name, 'username' AS column_name, count(*) AS rows, count(*) - count("username") AS nulls, count(DISTINCT "username") AS distinct_values FROM chat_messages
UNION ALL SELECT 'chat_history' AS table_name, 'day' AS column_name, count(*) AS rows, count(*) - count("day") AS nulls, count(DISTINCT "day") AS distinct_values FROM chat_history
UNION ALL SELECT 'chat_history' AS table_name, 'domain' AS column_name, count(*) AS rows, count(*) - count("domain") AS nulls, count(DISTINCT "domain") AS distinct_values FROM chat_history
UNION ALL SELECT 'chat_history' AS table_name, 'messages' AS column_name, count(*) AS rows, count(*) - count("messages") AS nulls, count(DISTINCT "messages") AS distinct_values FROM chat_history
