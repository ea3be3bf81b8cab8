SELECT step_no, base_no, process, coalesce(counts, 0) AS counts
FROM {{funnel_line_names}} LEFT JOIN {{funnel_counts}} USING (process)
