WITH places AS (
    SELECT snapshot_date, clv_to_date, count(*) OVER (PARTITION BY snapshot_date) AS customers,
           row_number() OVER (PARTITION BY snapshot_date ORDER BY clv_to_date) AS place
    FROM exact_snapshot
)
SELECT snapshot_date, customers,
       (min(clv_to_date) FILTER (5 * place >= customers))::DOUBLE AS low_cutoff,
       (min(clv_to_date) FILTER (5 * place >= 4 * customers))::DOUBLE AS high_cutoff
FROM places
GROUP BY snapshot_date, customers
