SELECT race_year, list_max([band FOR band IN [1, 2, 3, 5, 10, 20, 50, 100] IF band <= odds]) AS band_from,
    count(*) AS starts, count(*) FILTER (won) AS wins, wins / count(*) AS win_rate, avg(chance) AS mean_chance,
    coalesce(sum(odds) FILTER (won), 0) / count(*) AS return_rate
FROM priced_starts
GROUP BY race_year, band_from
