WITH lines AS {{funnel_lines}}
SELECT line.process, line.step_no, line.counts, base.counts AS base_counts,
       line.counts / nullif(base.counts, 0) AS share, CASE WHEN line.step_no <= 4 THEN 1 - share END AS attrition
FROM lines AS line LEFT JOIN lines AS base ON base.step_no = line.base_no
