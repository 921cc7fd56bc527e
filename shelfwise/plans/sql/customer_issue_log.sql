, rules AS (
    SELECT * FROM (VALUES ('email_format', 1), ('phone_format', 2), ('modified_before_created', 3),
                          ('full_name_length', 4), ('name_required', 5)) AS t(issue_type, rule_order)
),
counts AS (
    SELECT issue_type, count(*)::INT AS affected_rows
    FROM (SELECT unnest(failed_rules) AS issue_type FROM marked
          WHERE extract_timestamp = TIMESTAMP '2024-03-31 02:00:00')
    GROUP BY issue_type
)
SELECT row_number() OVER (ORDER BY rules.rule_order)::BIGINT AS issue_id, 'crm_customers' AS source_table,
       counts.issue_type, 'rows failing rule ' || counts.issue_type AS issue_description, counts.affected_rows,
       TIMESTAMP '2024-04-01 02:00:00' AS identified_date
FROM counts JOIN rules ON rules.issue_type = counts.issue_type
