-- uses: extract_dates
SELECT batch, field, count(*) - count(text) AS missing, count(day) AS parsed, count(text) - count(day) AS unreadable,
    min(day)::VARCHAR AS earliest, max(day)::VARCHAR AS latest
FROM extract_dates
GROUP BY ALL
