WITH c AS (
    SELECT (SELECT count(*) FROM stage_sales_detail) AS staged_lines,
           (SELECT count(*) FROM orphan_sales_lines) AS orphan_lines,
           (SELECT count(*) FROM fact_salesactual) AS fact_rows,
           (SELECT count(DISTINCT salesdetailid) FROM fact_salesactual) AS distinct_line_ids
)
SELECT staged_lines, orphan_lines, fact_rows, fact_rows - (staged_lines - orphan_lines) AS extra_rows, distinct_line_ids
FROM c
