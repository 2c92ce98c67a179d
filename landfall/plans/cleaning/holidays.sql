-- The valid dates of the holiday calendar.
SELECT DISTINCT try_cast(left(holiday_date, 10) AS DATE) AS day
FROM holiday_calendar
WHERE regexp_matches(holiday_date, '^\d{4}-\d\d-\d\d') AND day >= DATE '0001-01-01'
