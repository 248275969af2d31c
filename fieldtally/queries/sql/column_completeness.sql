-- uses: answers_long
SELECT
    form_id,
    field_name AS column_name,
    count(*) AS row_count,
    count(nullif(trim(value, ' '), '')) AS filled_count,
    count(DISTINCT nullif(trim(value, ' '), '')) AS distinct_count,
    filled_count / row_count AS filled_share,
    filled_count = 0 AS no_value,
    distinct_count = 1 AS is_constant,
    filled_count * 100 < row_count * 95 AS is_sparse
FROM answers_long
GROUP BY form_id, field_name
HAVING no_value OR is_constant OR is_sparse
