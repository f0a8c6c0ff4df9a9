-- uses: transit_items
SELECT country, account_id, month,
    sum(booked_then)::DECIMAL(18, 2) AS booked,
    sum(cleared_then)::DECIMAL(18, 2) AS cleared,
    sum(balance)::DECIMAL(18, 2) AS closing,
    sum(abs(balance))::DECIMAL(18, 2) AS gross_open,
    count(*) FILTER (balance <> 0) AS open_items
FROM transit_items
GROUP BY ALL
