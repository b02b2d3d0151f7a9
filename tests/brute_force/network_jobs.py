"""Reference implementations of the rating and graph jobs, using all-pairs comparisons and dense linear algebra."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import date
from itertools import permutations

import numpy as np

from tests.brute_force.values import get_latest_rows, group_by, parse_id, parse_place
from tests.support.tables import Tables

Rows = Iterator[dict]


def _best_places_by_race(tables: Tables) -> dict[str, dict[str, int]]:
    """Map each race id to the best finishing place of each horse with a known id."""
    places_by_race = defaultdict(dict)
    for row in get_latest_rows(tables["result_rows"]):
        if parse_id(row["horse_id"]) and (finish := parse_place(row["finish"])):
            places = places_by_race[row["race_id"]]
            places[row["horse_id"]] = min(finish, places.get(row["horse_id"], finish))
    return places_by_race


def _pairwise_score(own_place: int, rival_place: int) -> float:
    return (own_place < rival_place) + (own_place == rival_place) / 2


def horse_strengths(tables: Tables) -> Rows:
    races = [
        places for places in _best_places_by_race(tables).values() if len(places) > 1
    ]
    race_counts = Counter(horse for places in races for horse in places)
    horse_index = {horse: i for i, horse in enumerate(race_counts)}
    comparisons = [
        (
            horse_index[horse],
            horse_index[rival],
            _pairwise_score(places[horse], places[rival]),
            1 / (len(places) - 1),
        )
        for places in races
        for horse, rival in permutations(places, 2)
    ]
    horses, rivals, scores, weights = np.reshape(comparisons, (-1, 4)).T
    horses = horses.astype(int)
    rivals = rivals.astype(int)
    ratings = np.zeros(len(horse_index))
    for _ in range(12):
        win_probs = 1 / (1 + np.exp(ratings[rivals] - ratings[horses]))
        gradient = -ratings
        neg_hessian = np.eye(len(horse_index))
        np.add.at(gradient, horses, weights * (scores - win_probs))
        np.add.at(neg_hessian, (horses, horses), weights * win_probs * (1 - win_probs))
        np.add.at(neg_hessian, (horses, rivals), -weights * win_probs * (1 - win_probs))
        ratings = ratings + np.linalg.solve(neg_hessian, gradient)
    return (
        dict(
            horse_id=horse, races=race_counts[horse], strength=float(np.exp(ratings[i]))
        )
        for horse, i in horse_index.items()
    )


def horse_elo_ratings(tables: Tables) -> Rows:
    races_by_quarter = defaultdict(list)
    for race_id, places in _best_places_by_race(tables).items():
        if len(places) > 1:
            races_by_quarter[
                date(int(race_id[:4]), (int(race_id[4:6]) - 1) // 3 * 3 + 1, 1)
            ].append(places)
    ratings = defaultdict(lambda: 1500.0)
    for quarter, races in sorted(races_by_quarter.items()):
        prev_ratings = ratings.copy()
        for places in races:
            for horse, rival in permutations(places, 2):
                expected = 1 / (
                    1 + 10 ** ((prev_ratings[rival] - prev_ratings[horse]) / 400)
                )
                ratings[horse] += (
                    32
                    * (_pairwise_score(places[horse], places[rival]) - expected)
                    / (len(places) - 1)
                )
        for horse, race_count in Counter(
            horse for places in races for horse in places
        ).items():
            rating_change = dict(
                rating_before=prev_ratings[horse], rating_after=ratings[horse]
            )
            yield dict(
                horse_id=horse, quarter_start=quarter, races=race_count
            ) | rating_change


def horse_jockey_effects(tables: Tables) -> Rows:
    rides = []
    finishers = (
        row
        for row in get_latest_rows(tables["result_rows"])
        if parse_place(row["finish"])
    )
    for rows in group_by(finishers, "race_id").values():
        for row in rows:
            scores = [
                _pairwise_score(
                    parse_place(row["finish"]), parse_place(rival["finish"])
                )
                for rival in rows
                if rival is not row
            ]
            if scores and parse_id(row["horse_id"]) and parse_id(row["jockey_id"]):
                rides.append(
                    (
                        np.mean(scores),
                        [("horse", row["horse_id"]), ("jockey", row["jockey_id"])],
                    )
                )
    ride_counts = Counter(entity for _, entities in rides for entity in entities)
    entity_index = {entity: i for i, entity in enumerate(ride_counts)}
    design = np.zeros((len(rides), len(entity_index)))
    for i, (_, entities) in enumerate(rides):
        design[i, [entity_index[entity] for entity in entities]] = 1
    centered_scores = np.array([score - 0.5 for score, _ in rides])
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(entity_index)), design.T @ centered_scores
    )
    for entity, i in entity_index.items():
        yield dict(
            entity=entity[0],
            entity_id=entity[1],
            row_count=ride_counts[entity],
            rating=0.5 + float(effects[i]),
        )


def form_groups(tables: Tables) -> Rows:
    rows = get_latest_rows(tables["result_rows"])
    starts = (
        row
        for row in rows
        if parse_id(row["horse_id"]) and row["finish"] not in ("取消", "除外")
    )
    for year, year_rows in group_by(
        starts, lambda row: int(row["race_id"][:4])
    ).items():
        races = [
            {row["horse_id"] for row in race_rows}
            for race_rows in group_by(year_rows, "race_id").values()
        ]
        components = []
        for horses in races:
            merged = horses.union(
                *(component for component in components if component & horses)
            )
            components = [
                component for component in components if not component & horses
            ] + [merged]
        for component in components:
            sizes = dict(
                group_horses=len(component),
                group_races=sum(horses <= component for horses in races),
            )
            yield from (
                dict(race_year=year, horse_id=horse, group_id=min(component)) | sizes
                for horse in component
            )


def form_line_distance(tables: Tables) -> Rows:
    races_by_year = defaultdict(list)
    for race_id, places in _best_places_by_race(tables).items():
        races_by_year[int(race_id[:4])].append(places)
    for year, races in races_by_year.items():
        wins = Counter(
            horse for places in races for horse in places if places[horse] == 1
        )
        edges = {
            (a, b)
            for places in races
            for a, b in permutations(places, 2)
            if places[a] < places[b]
        }
        shortest_paths = {
            horse: (0, horse) for horse in wins if wins[horse] == max(wins.values())
        }
        prev_paths = None
        while shortest_paths != prev_paths:
            prev_paths = dict(shortest_paths)
            for winner, loser in edges:
                if loser in shortest_paths:
                    candidate = (shortest_paths[loser][0] + 1, shortest_paths[loser][1])
                    shortest_paths[winner] = min(
                        shortest_paths.get(winner, candidate), candidate
                    )
        for horse in {horse for places in races for horse in places}:
            distance, champion = shortest_paths.get(horse, (None, None))
            yield dict(
                race_year=year,
                horse_id=horse,
                wins=wins[horse],
                chain_length=distance,
                champion_id=champion,
            )
