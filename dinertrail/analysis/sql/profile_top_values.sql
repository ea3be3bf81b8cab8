SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value)::INTEGER AS value_rank,
       column_value, count(*) AS frequency, frequency / sum(frequency) OVER (PARTITION BY column_name) AS share
FROM {{cleaned_cells}}
WHERE kind = 'text' AND column_value IS NOT NULL
GROUP BY column_name, column_value
QUALIFY value_rank <= 10
