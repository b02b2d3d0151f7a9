SELECT known_jockey AS jockey_id, known_trainer AS trainer_id, count(*) AS starts, count(*) FILTER (won) AS wins,
    sum(chance) AS expected_wins, wins / expected_wins AS actual_to_expected,
    count(*) / sum(count(*)) OVER (PARTITION BY known_trainer) AS trainer_share
FROM priced_starts
WHERE known_jockey IS NOT NULL AND known_trainer IS NOT NULL
GROUP BY known_jockey, known_trainer
