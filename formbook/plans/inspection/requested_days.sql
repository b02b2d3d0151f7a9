SELECT dataset, race_date, strftime(race_date, '%Y%m%d') AS day_key, count(*) AS requests FROM request_days GROUP BY ALL
