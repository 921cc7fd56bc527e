WITH days AS (
    SELECT CAST(d AS DATE) AS date
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) AS t(d)
),
hol AS (
    SELECT holiday_date AS date, string_agg(name, '; ' ORDER BY name) AS holiday_name
    FROM (SELECT DISTINCT holiday_date, trim(holiday_name) AS name FROM holiday_calendar) GROUP BY holiday_date
)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date, strftime(date, '%A') AS day_of_week,
       dayofmonth(date)::INT AS day_of_month, dayofyear(date)::INT AS day_of_year, weekofyear(date)::INT AS week_of_year,
       month(date)::INT AS month, strftime(date, '%B') AS month_name, quarter(date)::INT AS quarter,
       year(date)::INT AS year, hol.holiday_name IS NOT NULL AS is_holiday, hol.holiday_name,
       dayofweek(date) IN (0, 6) AS is_weekend, 'P' || lpad(CAST(month(date) AS VARCHAR), 2, '0') AS fiscal_period,
       'Q' || CAST(quarter(date) AS VARCHAR) AS fiscal_quarter, year(date)::INT AS fiscal_year
FROM days LEFT JOIN hol USING (date)
