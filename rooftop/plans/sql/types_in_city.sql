SELECT DISTINCT asked.city AS asked_city, offered.ptype
FROM (SELECT DISTINCT city FROM valuations WHERE city <> '') asked
JOIN clean offered ON lower(trim(offered.city, ' ')) = lower(asked.city)
