WITH c AS (
    SELECT *, CASE operation WHEN 'I' THEN 0 WHEN 'U' THEN 1 ELSE 2 END AS op_rank
    FROM (SELECT DISTINCT * FROM crm_change_log)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_version, changed_at, op_rank) AS first_rn,
           row_number() OVER (PARTITION BY customer_id ORDER BY change_version DESC, changed_at DESC, op_rank DESC)
               AS last_rn
    FROM c
),
net AS (
    SELECT customer_id, max(operation) FILTER (WHERE first_rn = 1) AS first_op,
           max(operation) FILTER (WHERE last_rn = 1) AS last_op,
           min(change_version) AS first_version, max(change_version) AS last_version,
           count(*)::BIGINT AS change_count
    FROM ranked GROUP BY customer_id
),
cur AS (
    SELECT customer_id, email, loyalty_tier, segment FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_modified_date DESC, first_name DESC NULLS LAST,
            last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, address DESC NULLS LAST,
            city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, country DESC NULLS LAST,
            loyalty_tier DESC NULLS LAST, loyalty_points DESC NULLS LAST, segment DESC NULLS LAST,
            created_date DESC NULLS LAST, is_active DESC NULLS LAST) AS rn
        FROM crm_customers WHERE extract_timestamp = TIMESTAMP '2024-03-31 02:00:00')
    WHERE rn = 1
)
SELECT n.customer_id,
       CASE WHEN last_op = 'D' THEN 'D' WHEN first_op = 'I' THEN 'I' ELSE 'U' END AS net_operation,
       first_version, last_version, change_count,
       CASE WHEN last_op = 'D' THEN NULL ELSE cur.email END AS email,
       CASE WHEN last_op = 'D' THEN NULL ELSE cur.loyalty_tier END AS loyalty_tier,
       CASE WHEN last_op = 'D' THEN NULL ELSE cur.segment END AS segment
FROM net AS n LEFT JOIN cur ON cur.customer_id = n.customer_id
