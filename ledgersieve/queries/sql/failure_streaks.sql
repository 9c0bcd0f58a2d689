WITH ordered AS (
    SELECT *, row_number() OVER feed AS place, lead(entry_date) OVER feed AS next_at,
           count(*) FILTER (status = 200) OVER feed AS successes
    FROM run_log
    WINDOW feed AS (PARTITION BY settings_id ORDER BY entry_date, etl_id)
), streaks AS (
    SELECT settings_id, first(etl_id ORDER BY place) AS first_etl_id, min(entry_date) AS started_at,
           count(*) AS failures, last(next_at ORDER BY place) AS recovered_at
    FROM ordered
    WHERE status <> 200
    GROUP BY settings_id, successes
)
SELECT *, (epoch_us(recovered_at) - epoch_us(started_at)) // 1000000 AS seconds_down
FROM streaks
