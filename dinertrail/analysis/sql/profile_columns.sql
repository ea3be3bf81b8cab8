SELECT column_name, kind, count(row_id) AS row_count, count(row_id) - count(column_value) AS missing,
       count(DISTINCT column_value) AS distinct_count, min(number) AS min_value, max(number) AS max_value,
       avg(number) AS mean, stddev_samp(number) AS stddev, quantile_cont(number, 0.25) AS p25,
       quantile_cont(number, 0.5) AS p50, quantile_cont(number, 0.75) AS p75
FROM {{column_kinds}} LEFT JOIN {{cleaned_cells}} USING (column_name, kind)
GROUP BY column_name, kind
