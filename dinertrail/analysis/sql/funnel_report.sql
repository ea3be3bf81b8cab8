SELECT process, counts, row_number() OVER (ORDER BY counts DESC, process)::INTEGER AS report_rank FROM {{funnel_lines}}
