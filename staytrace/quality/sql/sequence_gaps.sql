-- uses: messages
WITH steps AS (
    SELECT DISTINCT dcx_id,
        try_cast(split_part(seq_nb, '-', 2) AS BIGINT) AS lane, try_cast(split_part(seq_nb, '-', 1) AS BIGINT) AS step
    FROM messages
    WHERE keyed AND regexp_full_match(seq_nb, '[0-9]{1,9}-[0-9]{1,9}')
)
SELECT dcx_id, lane, below + 1 AS first_missing, step - 1 AS last_missing, step - below - 1 AS missing_steps
FROM (SELECT *, lag(step) OVER (PARTITION BY dcx_id, lane ORDER BY step) AS below FROM steps)
WHERE step - below > 1
