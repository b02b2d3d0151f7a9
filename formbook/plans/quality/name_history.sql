WITH sighted AS (
    SELECT race_id, race_date, row_id, unnest(['horse', 'jockey', 'trainer']) AS entity,
        unnest([known_horse, known_jockey, known_trainer]) AS entity_id,
        unnest([base_name, jockey, trainer]) AS entity_name
    FROM results
),
marked AS (
    SELECT *, entity_name IS DISTINCT FROM
        lag(entity_name) OVER (PARTITION BY entity, entity_id ORDER BY race_id, row_id) AS opens
    FROM sighted WHERE entity_id IS NOT NULL AND entity_name <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY entity, entity_id ORDER BY race_id, row_id) AS version_no
    FROM marked
)
SELECT entity, entity_id, version_no::INT AS version_no, entity_name, min(race_date) AS valid_from,
    lead(min(race_date)) OVER (PARTITION BY entity, entity_id ORDER BY version_no) AS valid_to, count(*) AS sightings
FROM numbered
GROUP BY entity, entity_id, version_no, entity_name
