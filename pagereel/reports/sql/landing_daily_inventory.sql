SELECT kind, stamp::DATE AS fetch_day,
       count(*) AS files,
       count(*) FILTER (name_page = 1) AS first_pages,
       max(name_page) AS highest_page,
       sum(strlen(body))::BIGINT AS bytes,
       count(*) FILTER (lag > 3600) AS late_files,
       max(lag) AS max_lag_seconds
FROM (SELECT *, floor((epoch_us(landed_at) - epoch_us(stamp)) / 1e6)::BIGINT AS lag FROM ${named_files})
GROUP BY ALL
