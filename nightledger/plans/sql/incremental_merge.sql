-- The source-fed histories after merging the rows stamped after the mark.
WITH incoming AS (
    SELECT * FROM (${source_states}) WHERE start_dt > TIMESTAMP '2024-03-29 02:00:00'
)
SELECT * FROM (${merged_versions})
