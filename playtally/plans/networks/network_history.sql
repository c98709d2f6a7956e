WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY effective_date) AS snapshot_nbr FROM snapshots),
runs AS (
    SELECT *, snapshot_nbr - row_number() OVER (
        PARTITION BY network_id, network_nm, parent_network_id, business_unit_nm ORDER BY effective_date
    ) AS run
    FROM numbered
    WHERE network_id IS NOT NULL
),
spans AS (
    SELECT network_id, network_nm, parent_network_id, business_unit_nm, run, min(effective_date) AS valid_from,
        max(effective_date) AS last_dt
    FROM runs
    GROUP BY ALL
),
versions AS (
    SELECT network_id, valid_from,
        (SELECT min(effective_date) FROM snapshots WHERE effective_date > last_dt) AS valid_to,
        network_nm, parent_network_id, business_unit_nm
    FROM spans
)
SELECT v.*, coalesce(sum(starts), 0)::BIGINT AS strms
FROM versions v
LEFT JOIN detail d
    ON d.network_id = v.network_id AND day_dt >= valid_from AND day_dt < coalesce(valid_to, DATE 'infinity')
GROUP BY ALL
