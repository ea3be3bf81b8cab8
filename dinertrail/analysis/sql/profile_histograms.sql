WITH measures AS (
    SELECT column_name, min(number::HUGEINT) OVER each_column AS low, max(number) OVER each_column - low AS width,
           CASE WHEN width = 0 THEN 0 ELSE least(10 * (number - low) // width, 9) END AS own_bin
    FROM {{cleaned_cells}}
    WHERE number IS NOT NULL AND column_name <> 'order_id'
    WINDOW each_column AS (PARTITION BY column_name)
)
SELECT column_name, bin::INTEGER AS bin, low + bin * width / 10 AS lower_edge, low + (bin + 1) * width / 10 AS upper_edge,
       count(*) FILTER (own_bin = bin) AS frequency
FROM (SELECT *, unnest(range(10)) AS bin FROM measures)
GROUP BY column_name, bin, low, width
