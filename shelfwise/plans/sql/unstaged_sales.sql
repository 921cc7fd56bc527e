, arrived AS (
    SELECT DISTINCT transaction_id, recorded_at, total_amount, landed.night, transaction_date > mark_before AS staged
    FROM landed JOIN marks ON marks.night = landed.night
),
judged AS (
    SELECT *, bool_or(staged) OVER (PARTITION BY transaction_id) AS ever_staged,
           row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at) AS nth
    FROM arrived
)
SELECT marks.night AS extract_date, mark_before AS watermark,
       count(*) FILTER (WHERE NOT ever_staged AND nth = 1) AS lost_sales,
       CAST(coalesce(sum(total_amount) FILTER (WHERE NOT ever_staged AND nth = 1), 0) AS DECIMAL(18, 2)) AS lost_amount,
       count(*) FILTER (WHERE ever_staged AND NOT staged) AS lost_corrections
FROM marks LEFT JOIN judged ON judged.night = marks.night
GROUP BY 1, 2
